"""Write tokenized documents as compressed files of token ids, and read them back in parallel.

Ids are coded with the static range variant of asymmetric numeral systems.  A segment holds
some whole documents and one frequency table that all its blocks share.  Each block
interleaves 32 streams and starts from checkpoints of its own (the streams' first states
and its place among the code words), so blocks decode independently, here all at once with
numpy.  Every block has a checksum of its ids.  The segments are rows of Parquet files,
which Spark commits, splits and prunes like any table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsift.llm.text_blocks import sliced, tidy
from claimsift.llm.tokens import encode_ending, shared_encoder

LANES = 32  # interleaved streams of a block
BLOCK_IDS = 1 << 14
SEGMENT_IDS = 1 << 21
SCALE_BITS = 21  # frequencies of a segment add up to 2 ** SCALE_BITS
ENCODED_BYTES = 8 << 20
_LEAST = np.uint64(1 << 31)  # states stay at or above this, below 2 ** 63


def shared_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to ``2 ** SCALE_BITS``, none of them 0."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError("more distinct ids than the frequency scale has room for")
    scaled = np.maximum(1, counts * total // counts.sum())
    surplus = int(scaled.sum()) - total
    while surplus > 0:  # only where a segment has more ids than the scale
        spare = np.minimum(scaled - 1, -(-scaled * surplus // scaled.sum()))
        spare = np.minimum(spare, np.maximum(0, surplus - (np.cumsum(spare) - spare)))
        scaled -= spare
        surplus -= int(spare.sum())
    scaled[np.argmax(scaled)] -= surplus
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def _layout(n: int) -> tuple[int, int]:
    """Blocks and steps of a segment of ``n`` ids."""
    blocks = max(1, n // BLOCK_IDS)
    return blocks, -(-n // (blocks * LANES))


def encode_segment(ids: np.ndarray) -> dict:
    """A segment's frequency table, code words, and per block the checkpoint and checksum."""
    symbols, scaled = shared_frequencies(ids)
    freq = scaled.astype(np.uint64)
    low = np.cumsum(freq) - freq
    blocks, steps = _layout(len(ids))
    slot = np.full(blocks * steps * LANES, np.argmax(scaled), np.int32)
    slot[:len(ids)] = np.searchsorted(symbols, ids)
    slot = slot.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), _LEAST, np.uint64)
    words = np.zeros((blocks, steps, LANES), np.uint32)
    written = np.zeros((blocks, steps, LANES), bool)
    for step in range(steps - 1, -1, -1):
        f, c = freq[slot[:, step]], low[slot[:, step]]
        full = state >= f << np.uint64(63 - SCALE_BITS)
        words[:, step], written[:, step] = state.astype(np.uint32), full
        state = np.where(full, state >> np.uint64(32), state)
        quotient = state // f
        state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * f) + c
    begins = np.cumsum(written.sum((1, 2))) - written.sum((1, 2))
    per_block = steps * LANES
    return {"n_ids": len(ids), "symbols": symbols.tobytes(), "frequencies": scaled.tobytes(), "words": words[written].tobytes(),
            "states": state.tobytes(), "begins": begins.tolist(),
            "checksums": [zlib.crc32(ids[b * per_block:(b + 1) * per_block].tobytes()) for b in range(blocks)]}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; ``ValueError`` if a block's checksum does not fit."""
    symbols = np.frombuffer(segment["symbols"], np.uint32)
    freq = np.frombuffer(segment["frequencies"], np.uint32).astype(np.uint64)
    low = np.cumsum(freq) - freq
    owner = np.repeat(np.arange(len(symbols), dtype=np.int32), freq.astype(np.int64))
    blocks, steps = _layout(segment["n_ids"])
    words = np.append(np.frombuffer(segment["words"], np.uint32), np.uint32(0)).astype(np.uint64)
    state = np.frombuffer(segment["states"], np.uint64).reshape(blocks, LANES)
    at = np.array(segment["begins"], np.int64)[:, None]
    slot = np.zeros((blocks, steps, LANES), np.int32)
    for step in range(steps):
        rest = state & np.uint64((1 << SCALE_BITS) - 1)
        slot[:, step] = found = owner[rest.astype(np.int64)]
        state = freq[found] * (state >> np.uint64(SCALE_BITS)) + rest - low[found]
        short = state < _LEAST
        count = np.cumsum(short, 1)
        place = np.minimum(at + count - 1, len(words) - 1)
        state = np.where(short, state << np.uint64(32) | words[place], state)
        at = at + count[:, -1:]
    ids = symbols[slot.reshape(-1)[:segment["n_ids"]]]
    for b, checksum in enumerate(segment["checksums"]):
        if zlib.crc32(ids[b * steps * LANES:(b + 1) * steps * LANES].tobytes()) != checksum:
            raise ValueError(f"block {b} of part {segment.get('part')}, segment {segment.get('segment')} is damaged")
    return ids


def write_token_files(documents: DataFrame, path: str, vocabulary: str, *, id_column: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Encode every document and write the new folder ``path``, documents in ascending order of their ids.

    ``end_id`` follows each document, so null and empty texts have one id.  Null ids come first; rows
    with equal ids stand side by side in no certain order.  A document is never split between segments.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    schema = (f"part int, segment int, doc_ids array<{kind}>, doc_lengths array<long>, n_ids long, symbols binary, frequencies binary, "
              "words binary, states binary, begins array<long>, checksums array<long>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "doc_ids": docs, "doc_lengths": [len(x) for x in held]} | encode_segment(np.concatenate(held))
            types = {"doc_ids": pa.list_(id_type), "doc_lengths": pa.list_(pa.int64()), "begins": pa.list_(pa.int64()), "checksums": pa.list_(pa.int64()),
                     "part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64()}
            return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.binary())) for k, v in row.items()], list(row))

        encoder = shared_encoder(vocabulary)
        for batch in batches:
            id_type = batch.schema.field("id").type
            for some in sliced(batch, "text", ENCODED_BYTES):
                ids, bounds = encode_ending(encoder, some.column("text"), end_id)
                for doc, lo, hi in zip(some.column("id").to_pylist(), bounds[:-1], bounds[1:]):
                    if size and size + hi - lo > SEGMENT_IDS:
                        yield finished()
                        segment, docs, held, size = segment + 1, [], [], 0
                    docs.append(doc)
                    held.append(ids[lo:hi])
                    size += hi - lo
        if size:
            yield finished()

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(tidy(encode), schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, tokens)`` of every document: how many ids stand before it, and its own as little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(path)
    # One row for each segment, some megabytes of text: sums by part first, then over the parts.
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    within = sizes.select("part", "segment", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")).alias("before"))
    places = within.join(earlier, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("first"))
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, ends = decode_segment(row), np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[i].values, pa.array(starts + row["first"]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["id", "start", "tokens"])

    return segments.join(F.broadcast(places), ["part", "segment"]).mapInArrow(tidy(decode), f"id {kind}, start long, tokens binary")
