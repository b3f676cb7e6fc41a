"""Pack tokenized documents into training sequences of equal length with next to no padding.

Each document gives as many full sequences as it fills; what is left is packed by
Karmarkar-Karp differencing.  Every leftover starts as a partial partition that loads one
window.  The two partitions with the largest imbalances merge again and again, the fullest
windows of one meeting the emptiest of the other, which leaves windows of nearly equal load.
There are only as many windows as all tokens together fill; the little that exceeds a window
is cut off and moved to windows with room.

Tasks pack their own documents, so nothing is shuffled and a lost task is simply redone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.text_blocks import sliced, tidy
from claimsift.llm.tokens import encode_ending, shared_encoder

LEFTOVERS = 1024  # leftovers balanced together
ENCODED_BYTES = 2 << 20  # text encoded at once; a task holds many times as much while it does


def balanced(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size, so that the windows' sums are nearly equal."""
    if windows == 1:
        return np.zeros(len(sizes), np.int64)
    loads: list[np.ndarray] = []
    heap = []
    for i, size in enumerate(sizes):
        load = np.zeros(windows, np.int64)
        load[0] = size
        loads.append(load)  # always falling
        heap.append((-size, i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        load = loads[a] + loads[b][::-1]
        order = np.argsort(-load, kind="stable")
        load = load[order]
        place = np.empty(windows, np.int32)
        place[order] = np.arange(windows)
        merges.append((a, b, place))
        heapq.heappush(heap, (int(load[-1] - load[0]), len(loads)))
        loads[a] = loads[b] = None
        loads.append(load)
    # From the last merge back, find where each partition's windows ended up.
    final = {len(loads) - 1: np.arange(windows, dtype=np.int32)}
    for merged in range(len(merges) - 1, -1, -1):
        a, b, place = merges[merged]
        to = final.pop(len(sizes) + merged)[place]
        final[a], final[b] = to, to[::-1]
    return np.array([final[i][0] for i in range(len(sizes))], np.int64)


def windows_of(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of ``(item, start, length)`` that hold every token of the items once."""
    if not sizes:
        return []
    count = -(-sum(sizes) // capacity)
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for item, window in enumerate(balanced(sizes, count)):
        windows[window].append((item, 0, sizes[item]))
    loads = [sum(p[2] for p in w) for w in windows]
    room = [i for i in range(count) if loads[i] < capacity]
    for i in range(count):
        while loads[i] > capacity:
            item, start, length = windows[i].pop()
            to = room[-1]
            moved = min(loads[i] - capacity, length, capacity - loads[to])
            if length > moved:
                windows[i].append((item, start, length - moved))
            windows[to].append((item, start + length - moved, moved))
            loads[i] -= moved
            loads[to] += moved
            if loads[to] == capacity:
                room.pop()
    return windows


def pack(documents: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text: str = "text",
         length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` tokens.

    Returns ``(id, start, length, tokens, doc_tokens, sequence_id, offset)``: the piece holds the
    document's ids from ``start`` on, as little-endian unsigned 32-bit integers in ``tokens``, and
    stands at ``offset`` of its sequence.  ``vocabulary`` is a file of the ``tokenizers`` library that
    every executor can read.  ``end_id`` follows each document, so null and empty texts give one
    token.  Every row is packed, whether ids are null or repeated; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            ids, *numbers, tokens = zip(*pieces)
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(n, pa.int64()) for n in numbers), pa.array(tokens, pa.binary())],
                                              [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

        def settle() -> list[tuple]:
            nonlocal sequence
            pieces = []
            for window in windows_of([len(h[3]) for h in held], length):
                offset = 0
                for item, start, size in window:
                    doc, first, total, ids = held[item]
                    pieces.append((doc, first + start, size, total, sequence, offset, ids[start:start + size].tobytes()))
                    offset += size
                sequence += 1
            held.clear()
            return pieces

        encoder = shared_encoder(vocabulary)
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(id_column).type
            for part in sliced(batch, text, ENCODED_BYTES):
                ids, bounds = encode_ending(encoder, part.column(text), end_id)
                pieces = []
                for doc, lo, hi in zip(part.column(id_column).to_pylist(), bounds[:-1], bounds[1:]):
                    full = int(hi - lo) // length * length
                    for at in range(0, full, length):
                        pieces.append((doc, at, length, int(hi - lo), sequence, 0, ids[lo + at:lo + at + length].tobytes()))
                        sequence += 1
                    if full < hi - lo:
                        held.append((doc, full, int(hi - lo), ids[lo + full:hi].copy()))
                    if len(held) == LEFTOVERS:
                        pieces += settle()
                if pieces:
                    yield rows(pieces)
        if held:
            yield rows(settle())

    kind = documents.schema[id_column].dataType.simpleString()
    packed = documents.select(id_column, text).mapInArrow(
        tidy(run), f"`{id_column}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
    return packed.select(id_column, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")
