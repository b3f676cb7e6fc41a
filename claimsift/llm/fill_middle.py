"""Rearrange documents for fill-in-the-middle training, and restore them.

A document is a piece table: a list of descriptors ``(buffer, start, length)`` over two buffers that never
change, its own text and the three sentinels.  It begins as one descriptor.  Cutting splits that into
prefix, middle and suffix; an arrangement permutes these among the sentinels; the inverse permutation
restores the order.  Text is copied only when a table is written out, and hashes read it piece by piece.

Cuts fall between words, at places drawn from a hash of the document's id, so every run draws alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.text_blocks import NON_SPACE, sliced, tidy

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
_MARKED = "|".join(s.decode() for s in (PREFIX, SUFFIX, MIDDLE))
TEXT, MARKS = 0, 1  # the buffers of a piece table

#: The order of the pieces in each form; 0 to 2 are the sentinels as above, 3 to 5 prefix, middle and suffix.
ARRANGEMENTS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
SHARE, SUFFIX_FIRST = 50, 80  # per cent of documents rearranged, and of those with the suffix first

Piece = tuple[int, int, int]
_MARK_PIECES: list[Piece] = [(MARKS, 3 * k, 3) for k in range(3)]

RESULT = "struct<form: string, units: long, prefix_chars: long, middle_chars: long, pieces: array<struct<buffer: int, start: long, length: long>>, text: string, sha256: string>"


def cut(piece: Piece, at: Iterable[int]) -> list[Piece]:
    """Split a descriptor at offsets in rising order; pieces may be empty."""
    buffer, start, length = piece
    edges = [0, *at, length]
    return [(buffer, start + lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    pieces = _MARK_PIECES + parts
    return [pieces[k] for k in ARRANGEMENTS[form]]


def original_order(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix out of an arrangement."""
    order = ARRANGEMENTS[form]
    return [pieces[order.index(k)] for k in (3, 4, 5)]


def parse(text: bytes, form: str) -> list[Piece]:
    """The arrangement that a rearranged text was written from, as descriptors over that text."""
    marks = [SENTINELS[3 * k:3 * k + 3] for k in ARRANGEMENTS[form][::2]]
    starts = [text.index(m) for m in marks]
    edges = [x for s in starts for x in (s, s + 3)] + [len(text)]
    return [(TEXT, lo, hi - lo) for lo, hi in zip(edges, edges[1:])]


def stream(pieces: Iterable[Piece], text: memoryview) -> Iterator[memoryview]:
    """The bytes that the descriptors name, in order and without copies."""
    buffers = (text, memoryview(SENTINELS))
    for buffer, start, length in pieces:
        yield buffers[buffer][start:start + length]


def digest(pieces: Iterable[Piece], text: memoryview) -> str:
    sha = hashlib.sha256()
    for part in stream(pieces, text):
        sha.update(part)
    return sha.hexdigest()


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and ends; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


class Units:
    """Where the units of a batch of texts end: a word with the space before it, or space at the end."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        word = NON_SPACE[data]
        last = word.copy()
        last[:-1] &= ~word[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        last[inner - 1] = word[inner - 1]
        self._ends = np.flatnonzero(last) + 1
        self._first = np.searchsorted(self._ends, bounds[:-1], "right")
        self._words = np.searchsorted(self._ends, bounds[1:], "right") - self._first
        self._bounds = bounds
        filled = np.flatnonzero(np.diff(bounds))
        trailing = np.zeros(len(bounds) - 1, np.int64)
        trailing[filled] = ~word[bounds[filled + 1] - 1]
        self.count = self._words + trailing

    def end(self, row: int, unit: int) -> int:
        """Bytes of the text before the end of its first ``unit`` units."""
        if unit > self._words[row]:
            return int(self._bounds[row + 1] - self._bounds[row])
        return int(self._ends[self._first[row] + unit - 1] - self._bounds[row]) if unit else 0


def _draws(keys: pa.Array) -> np.ndarray:
    """Four numbers for each key, from the first 16 bytes of its hash."""
    return np.array([np.frombuffer(k, ">u4", 4) for k in keys.to_pylist()], np.int64).reshape(-1, 4)


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _rearranged(texts: pa.Array, keys: pa.Array, share: int, suffix_first: int) -> pa.Array:
    data, bounds = _bytes_of(texts)
    whole, units, draws = memoryview(data), Units(data, bounds), _draws(keys)
    marked = pc.fill_null(pc.match_substring_regex(texts, _MARKED), False).to_numpy(zero_copy_only=False)
    rows = []
    for row, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        h, count, text = draws[row], int(units.count[row]), whole[lo:hi]
        table, form, sizes = [(TEXT, 0, hi - lo)], "plain", (None, None)
        if hi > lo and not marked[row] and h[2] % 100 < share:
            form = "spm" if h[3] % 100 < suffix_first else "psm"
            first, second = (units.end(row, int(u)) for u in sorted(h[:2] % (count + 1)))
            table = arrange(cut(table[0], (first, second)), form)
            sizes = _characters(data[lo:lo + first]), _characters(data[lo + first:lo + second])
        rows.append((form, count, *sizes, table, b"".join(stream(table, text)), digest(table, text)))
    form, count, prefix, middle, tables, output, sha = zip(*rows) if rows else ((),) * 7
    flat = np.array([p for table in tables for p in table], np.int64).reshape(-1, 3)
    pieces = pa.StructArray.from_arrays([pa.array(flat[:, 0], pa.int32()), pa.array(flat[:, 1]), pa.array(flat[:, 2])], ["buffer", "start", "length"])
    ends = np.cumsum([0, *map(len, tables)])
    return pa.StructArray.from_arrays(
        [pa.array(form, pa.string()), *(pa.array(x, pa.int64()) for x in (count, prefix, middle)),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), pa.array(output, pa.binary()).cast(pa.string()), pa.array(sha, pa.string())],
        ["form", "units", "prefix_chars", "middle_chars", "pieces", "text", "sha256"])


def _restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    rows = []
    for value, form in zip(texts.cast(pa.large_binary()), forms.to_pylist()):
        written = value.as_py()
        if form in ARRANGEMENTS and written is not None:
            written = b"".join(stream(original_order(parse(written, form), form), memoryview(written)))
        rows.append(written)
    return pa.array(rows, pa.binary()).cast(pa.string())


def _in_slices(batches: Iterator[tuple[pa.Array, pa.Array]], run: Callable[[pa.Array, pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """Apply ``run`` to a few megabytes of text at once, and hand memory back at the end of the task."""
    def results(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            for part in sliced(pa.RecordBatch.from_arrays(list(pair), ["text", "other"]), "text"):
                yield run(part.column("text"), part.column("other"))

    return tidy(results)(batches)


def rearrange(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", result: str = "rearranged",
              seed: int = 42, share: int = SHARE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Documents with a struct ``result``, replacing any column of that name.

    It holds the ``form`` (``psm``, ``spm`` or ``plain``), the number of ``units`` that cuts may fall between, the
    characters of prefix and middle (null if plain), the piece table with byte offsets, the text written out
    from it and that text's SHA-256.  ``share`` per cent of documents are rearranged, ``suffix_first`` per cent of those
    with the suffix first.  Null and empty texts and texts that already hold a sentinel stay plain.  Rows with
    equal ids are cut by the same draws, and so are all rows with a null id.
    """
    @F.arrow_udf(RESULT)
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        yield from _in_slices(batches, lambda texts, keys: _rearranged(texts, keys, share, suffix_first))

    documents = documents.drop(result)
    key = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256))
    return documents.withColumn(result, rearranged(F.col(text), key))


def restored(text: str | Column, form: str | Column) -> Column:
    """The original text of a rearranged one, given its form; null where the text is null."""
    @F.arrow_udf("string")
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        yield from _in_slices(batches, _restored)

    return restore(text, form)
