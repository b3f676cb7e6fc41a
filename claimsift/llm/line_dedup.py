"""Remove lines that repeat an earlier line, word for word or with one word changed.

Equal lines are one key, found by aggregation.  For near copies every line of enough words
gives its deletion neighbourhood: a hashed key for the line without each of its words.  Lines
that lack the same word position and agree otherwise differ in one word at most, so comparing
each with the group's earliest line is enough; a line that equals another's variant differs by
one added word.  No pairs within a group are built, however many lines share a variant.

One changed word leaves the first or the last half of a line intact, a little less than half being compared.  Only lines that share
a half with another one give their variants; most lines never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimsift.llm.filters import filter_bits, passes, spot
from claimsift.llm.graph import saved
from claimsift.llm.text_blocks import ALPHANUMERIC, Words, mix, powers, sliced, tidy, words_of

STEP = 2  # words by which the size of a half grows
VARIED_WORDS = 100_000  # words whose variants a task makes at once, or those of one line
_SIDES = np.array([0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F], np.uint64)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number of line breaks before, first word and end word of every line that has words."""
    breaks = np.flatnonzero(words.text == 10)
    line = np.searchsorted(breaks, words.start)
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(line) != 0) | (np.diff(words.row) != 0)])) if len(line) else line
    return words.row[starts], line[starts], starts, np.append(starts[1:], len(line)).astype(np.int64)[:len(starts)]


def _keys(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``lo:hi``, from prefix sums."""
    _, down = powers(len(sums))
    return mix((sums[hi] - sums[lo]) * down[lo] + (hi - lo).astype(np.uint64))


def _sums(key: np.ndarray) -> np.ndarray:
    up, _ = powers(len(key) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(key * up[:-1], dtype=np.uint64)])


def _worded_lines(part: pa.RecordBatch, min_words: int = 1):
    """Words of the texts, and of each line of at least ``min_words`` words: row, number in its text, word range and key."""
    words = words_of(part.column("text"), ALPHANUMERIC, split_unspaced=True)
    row, line, lo, hi = _lines(words)
    # Line breaks before a text belong to earlier texts of the slice.
    sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    line = line - np.searchsorted(np.flatnonzero(words.text == 10), offsets[row])
    long = hi - lo >= min_words
    row, line, lo, hi = row[long], line[long], lo[long], hi[long]
    sums = _sums(words.key)
    return words, sums, row, line, lo, hi, _keys(sums, lo, hi)


def _describe(near_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, "text"):
                _, sums, row, line, lo, hi, key = _worded_lines(part)
                n, halves = hi - lo, []
                # Lines that differ in length by one must agree on where a half ends, so its size goes in steps.
                for half in (n // (2 * STEP) * STEP, (n - 1) // (2 * STEP) * STEP):
                    for side, at in zip(_SIDES, (lo, hi - half)):
                        halves.append(mix(_keys(sums, at, at + half) + side).view(np.int64))
                count = np.where(n < near_words, 0, np.where(n % (2 * STEP) == 0, 4, 2))
                offsets = np.concatenate([[0], np.cumsum(count)])
                flat = np.stack(halves, 1)[np.arange(4)[None, :] < count[:, None]]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(row)), pa.array(line.astype(np.int32)), pa.array(key.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))], ["id", "line", "key", "halves"])
    return run


def _word_lists(docs: DataFrame, wanted: DataFrame, near_words: int) -> DataFrame:
    """``(key, first, words)`` of the wanted lines ``(key, first)``, read where each first stands."""
    bits = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted.select("first.id"), "id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(bits.value, batch.column("spot").to_numpy())))
            for part in sliced(batch, "text"):
                words, _, row, line, lo, hi, key = _worded_lines(part, near_words)
                lists = [words.key[a:b].view(np.int64) for a, b in zip(lo, hi)]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(row)), pa.array(line.astype(np.int32)), pa.array(key.view(np.int64)),
                    pa.array(lists, pa.list_(pa.int64()))], ["id", "line", "key", "words"])

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "text", spot("id").alias("spot")).mapInArrow(tidy(read), f"id {kind}, line int, key long, words array<long>")
    return (found.join(wanted, "key").where(F.struct("id", "line").eqNullSafe(F.col("first")))
            .select("key", "first", "words").dropDuplicates(["key"]))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed keys of each line without one word: with the gap's position, and as a plain sequence."""
    for batch in batches:
        sizes = np.diff(batch.column("words").offsets.to_numpy())
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // VARIED_WORDS)) + 1):
            if len(rows):
                yield _variants_of(batch.slice(rows[0], len(rows)))


def _variants_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    owners, variants, kinds = [], [], []
    for i, words in enumerate(batch.column("words")):
        key = words.values.to_numpy().view(np.uint64)
        n, sums = len(key), _sums(key)
        _, down = powers(2)
        rest = sums[:-1] + (sums[-1] - sums[1:]) * down[1]
        gap = mix(mix(rest + np.uint64(n)) + np.arange(n, dtype=np.uint64))
        variants += [gap, mix(rest + np.uint64(n - 1)), mix(sums[-1:] + np.uint64(n))]
        kinds.append(np.repeat(np.array([0, 1, 2], np.int8), (n, n, 1)))
        owners.append(np.full(2 * n + 1, i))
    owner = pa.array(np.concatenate(owners))
    return pa.RecordBatch.from_arrays([
        batch.column("key").take(owner), batch.column("first").take(owner),
        pa.array(np.concatenate(variants).view(np.int64)), pa.array(np.concatenate(kinds))], ["key", "first", "variant", "kind"])


def _within_one(a: list[int], b: list[int]) -> bool:
    """True if adding, removing or replacing one word makes the sequences equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _near_copies(docs: DataFrame, lines: DataFrame, near_words: int) -> DataFrame:
    """Keys of lines that differ in one word from an earlier line."""
    halves = lines.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")  # a line has each of its halves once
    candidates = saved(halves.join(shared, "half", "left_semi").select("key").distinct().join(lines, "key").select("key", "first"), "candidates")
    words = saved(_word_lists(docs, candidates, near_words), "line-words")
    first = words.schema["first"].dataType.simpleString()
    variants = saved(words.mapInArrow(tidy(_variants), f"key long, first {first}, variant long, kind byte"), "variants")
    line = F.struct("first", "key")
    groups = (variants.groupBy("variant")
              .agg(F.min(F.when(F.col("kind") < 2, line)).alias("least"), F.min(F.when(F.col("kind") == 2, line)).alias("whole"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    earlier = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("least"))
    pairs = (variants.join(groups, "variant").withColumn("earlier", earlier).where("earlier.first < first")
             .select(F.col("key").alias("a"), F.col("earlier.key").alias("b")).distinct())
    close = F.udf(_within_one, "boolean", useArrow=False)
    return (pairs.join(words.select(F.col("key").alias("a"), F.col("words").alias("in_a")), "a")
            .join(words.select(F.col("key").alias("b"), F.col("words").alias("in_b")), "b")
            .where(close("in_a", "in_b")).select(F.col("a").alias("key")).distinct())


def repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", near_words: int = 5) -> DataFrame:
    """``(id, lines)``: per document the numbers, from 0, of its lines that repeat an earlier line.

    Lines end at a line feed and are compared by their words: runs of ASCII digits, letters in
    either case and characters beyond ASCII, or one character of a script written without spaces.
    Lines of any length count as repeated if all words agree, those without words never; from
    ``near_words`` words on, one added, removed or replaced word makes no difference.
    Earlier means a smaller id, then a smaller line number; a null id comes before all others,
    and rows with equal ids are one document.  Null and empty texts have no lines.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(tidy(_describe(near_words)), f"id {kind}, line int, key long, halves array<long>")
    lines = saved(found.groupBy("key").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("times"),
                                           F.first("halves").alias("halves")), "lines")
    near = _near_copies(docs, lines, near_words).withColumn("near", F.lit(True))
    marked = lines.select("key", "first", "times").join(near, "key", "left").where("times > 1 or near")
    return (found.select("id", "line", "key").join(marked, "key")
            .where(F.col("near").isNotNull() | ~F.struct("id", "line").eqNullSafe(F.col("first")))
            .groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines")).withColumnRenamed("id", id_column))


def without_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                           removed: str | None = None, **options) -> DataFrame:
    """The documents without their repeated lines (see :func:`repeated_lines`), all columns kept.

    Other lines stay as they are.  With ``removed``, a column of that name, replacing any other,
    counts the lines taken out.  Each text without an id is a document of its own, before all with one.
    """
    # Documents without an id are told apart by their texts.
    kind, content = documents.schema[id_column].dataType, F.xxhash64(text)
    own = F.concat(F.lit("\0"), content.cast("string")) if isinstance(kind, StringType) else -1 - F.shiftrightunsigned(content, 1)
    key = F.coalesce(F.col(id_column), own)
    repeated = repeated_lines(documents.select(key.alias("__key"), text), id_column="__key", text=text, **options).toDF("__id", "__lines")

    @F.pandas_udf("string")
    def rest(texts: pd.Series, lines: pd.Series) -> pd.Series:
        def keep(whole, drop):
            if drop is None:
                return whole
            drop = set(drop)
            return "\n".join(x for i, x in enumerate(whole.split("\n")) if i not in drop)
        return texts.combine(lines, keep)

    joined = documents.join(repeated, key == F.col("__id"), "left")
    joined = joined.withColumn(text, rest(F.col(text), F.col("__lines")))
    if removed:
        joined = joined.withColumn(removed, F.coalesce(F.size("__lines"), F.lit(0)).cast("long"))
    return joined.drop("__id", "__lines")
