"""Find passages of test items in documents by a Wu-Manber search over words.

A pattern is a window of consecutive item words (a shorter item is one pattern).
Patterns of equal length share a shift table: the last two words under the search
position say how far it may move on without missing an occurrence, so most words
are never looked at.  Where the table says zero, the hash of those two words picks
the few patterns that end so, and comparing them word by word confirms.

Patterns are searched in blocks of bounded size, each sent to the tasks in turn, so
a test collection of any size works.  Documents are neither shuffled nor grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsift.llm.text_blocks import ALPHANUMERIC, Words, mix, sliced, tidy, words_of

LANE = 512  # search positions that one of many searches advancing together covers
_PAIR = np.uint64(0xD6E8FEB86659FD93)

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


class Patterns(NamedTuple):
    """Distinct patterns of one length, ordered by the hash of their last block."""

    words: np.ndarray
    suffix: np.ndarray
    shift: np.ndarray
    items: list[list[str]]


def _block(key: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the last ``min(size, 2)`` words up to each position."""
    return mix(key[end - 1] * _PAIR + key[end]) if size > 1 else key[end]


def build_patterns(texts: list[str | None], ids: list[str | None], window: int) -> list[Patterns]:
    """Search tables for all windows of the items, one for each pattern length."""
    found = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict[int, dict[bytes, set[str]]] = {}
    for i, (lo, hi) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        size = min(window, hi - lo)
        for at in range(lo, hi - size + 1) if size else ():
            owners = by_length.setdefault(int(size), {}).setdefault(found.key[at:at + size].tobytes(), set())
            if ids[i] is not None:
                owners.add(ids[i])
    tables = []
    for size, owners in sorted(by_length.items()):
        words = np.frombuffer(b"".join(owners), np.uint64).reshape(-1, size)
        block = min(size, 2)
        suffix = _block(words.T, np.int64(size - 1), size)
        order = np.argsort(suffix, kind="stable")
        bits = max(12, int(len(words) * size).bit_length() + 2)
        shift = np.full(1 << bits, size - block + 1, np.int64)
        for end in range(block - 1, size):
            slot = _block(words.T, np.int64(end), size) >> np.uint64(64 - bits)
            np.minimum.at(shift, slot, size - 1 - end)
        lists = [sorted(x) for x in owners.values()]
        tables.append(Patterns(words[order], suffix[order], shift, [lists[i] for i in order]))
    return tables


def search(words: Words, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences within single texts: the position of their first word and the pattern's number."""
    n, size = len(words.key), patterns.words.shape[1]
    bits = np.uint64(65 - len(patterns.shift).bit_length())
    at = np.arange(size - 1, n, LANE)
    stop = np.minimum(at + LANE, n)
    ends, blocks = [], []
    while len(at):
        block = _block(words.key, at, size)
        shift = patterns.shift[block >> bits]
        ends.append(at[shift == 0])
        blocks.append(block[shift == 0])
        at = at + np.maximum(shift, 1)
        more = at < stop
        at, stop = at[more], stop[more]
    end = np.concatenate([*ends, np.zeros(0, np.int64)])
    block = np.concatenate([*blocks, np.zeros(0, np.uint64)])
    first, last = np.searchsorted(patterns.suffix, block), np.searchsorted(patterns.suffix, block, "right")
    count = last - first
    begin = np.repeat(end - size + 1, count)
    which = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    same = words.row[begin] == words.row[begin + size - 1]
    for i in range(size):
        same &= words.key[begin + i] == patterns.words[which, i]
    return begin[same], which[same]


def _merge_hits(words: Words, tables: list[Patterns], before: list[dict | None]) -> Iterator[dict]:
    """Per text the hits of these patterns together with those already known."""
    edge = np.zeros(len(words.key) + 1, np.int64)
    items: list[set[str]] = [set() for _ in before]
    for table in tables:
        begin, which = search(words, table)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + table.words.shape[1], -1)
        rows = words.row[begin]
        for pair in np.unique(rows * len(table.items) + which) if len(begin) else ():
            items[pair // len(table.items)].update(table.items[pair % len(table.items)])
    for row, known in enumerate(before):
        if known:
            items[row].update(known["item_ids"])
            for lo, hi in known["hit_words"]:
                edge[words.bounds[row] + lo] += 1
                edge[words.bounds[row] + hi] -= 1
    covered = np.cumsum(edge)[:-1] > 0
    for row, (lo, hi) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        hit = covered[lo:hi]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        yield {"n_words": int(hi - lo), "n_hit": int(hit.sum()), "hit_words": turns.reshape(-1, 2).tolist(),
               "item_ids": sorted(items[row])}


def _item_blocks(items: DataFrame, id_column: str, text_column: str, limit: int) -> Iterator[tuple[list, list]]:
    texts, ids, size = [], [], 0
    for item, text in items.select(F.col(id_column).cast("string"), F.col(text_column)).toLocalIterator():
        texts.append(text)
        ids.append(item)
        size += len(text or "")
        if size >= limit:
            yield texts, ids
            texts, ids, size = [], [], 0
    yield texts, ids


def find_items(documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, block_chars: int = 8_000_000,
               result: str = "hits") -> DataFrame:
    """Documents with a struct column ``result`` that tells which words lie in passages of the items.

    The struct holds ``n_words``, ``n_hit`` (words inside any occurring window),
    ``hit_words`` (their merged ranges, as word numbers, end exclusive) and ``item_ids``
    (distinct ids, as sorted strings, of items with an occurring window).  A column that is
    already called ``result`` is replaced; all others pass through.  Null and empty texts have
    no words; an item without words matches nothing; one without id marks words only.
    Repeated documents are each searched.  ``block_chars`` bounds the item text sent to the tasks at once.
    """
    spark = documents.sparkSession
    found = documents.drop(result).withColumn(result, F.lit(None).cast(HITS))
    for texts, ids in _item_blocks(items, item_id, item_text, block_chars):
        shared = spark.sparkContext.broadcast(build_patterns(texts, ids, window))

        def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index(result)
                for part in sliced(batch, text):
                    words = words_of(part.column(text), ALPHANUMERIC)
                    hits = list(_merge_hits(words, shared.value, part.column(at).to_pylist()))
                    yield part.set_column(at, part.schema.field(at), pa.array(hits, part.schema.field(at).type))

        found = found.mapInArrow(tidy(add), found.schema)
    return found


def without_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that share no window with any item, with their own columns."""
    found = find_items(documents, items, result="__hits", **options)
    return found.where(F.col("__hits.n_hit") == 0).drop("__hits")
