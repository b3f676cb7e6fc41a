"""I-Match fingerprints: hashes of the telling words that two texts have in common.

The lexicon holds the words whose inverse document frequency lies within a band: neither so
common that they say nothing, nor so rare that they are mostly typing errors.  A fingerprint
hashes a document's sorted distinct lexicon words, once for each of several random subsets of
the lexicon.  An edit changes only the hashes of subsets that hold an added or removed word.
Subsets come in several sizes, so that short and long texts both have some that survive.

A fingerprint is a plain column expression over the text: nothing is exploded, joined or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.graph import saved

LEAST_SHARE, MOST_SHARE = 0.002, 0.2  # of all documents, that hold a word of the band
SUBSET_SHARES = (8, 16, 32, 64, 128, 256)  # one word in so many belongs to a subset of the size
SUBSETS_PER_SHARE = 8


def words(text: Column) -> Column:
    """Hashes of the distinct words of a text, a word being a run of letters and digits in any case."""
    found = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(documents: DataFrame, *, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[int]:
    """Hashes of the words within the band, counted over all documents; at least two documents must hold a word.

    There are at most as many as a document has distinct words on average, divided by ``least``.
    """
    total = documents.count()
    found = documents.select(F.explode(words(F.col(text))).alias("word")).groupBy("word").count()
    band = found.where(F.col("count").between(max(2.0, least * total), max(2.0, most * total)))
    chosen = saved(band, "lexicon")  # also frees what the counting shuffled
    return sorted(r["word"] for r in chosen.collect())


def with_fingerprint(documents: DataFrame, band: list[int], *, text: str = "text", result: str = "fingerprint") -> DataFrame:
    """Documents with an array column ``result`` of one hash for each lexicon subset, replacing any column of that name.

    Equal texts have equal fingerprints.  A text without lexicon words is hashed by all its words; a
    null or empty text, or one without any word, has the hash of an empty subset throughout.
    """
    kept = [c for c in documents.columns if c != result]
    in_band = F.expr(f"filter(__words, w -> w in ({', '.join(f'{w}L' for w in band)}))") if band else F.expr("filter(__words, w -> false)")
    # Separate steps, so that each list is made once, however many subsets read it.
    steps = documents.withColumn("__words", words(F.col(text))).withColumn("__band", in_band)
    steps = steps.withColumn("__chosen", F.array_sort(F.when(F.size("__band") > 0, F.col("__band")).otherwise(F.col("__words"))))
    hashes = [F.expr(f"xxhash64(filter(__chosen, w -> (shiftright(w, {8 * k}) & {share - 1}) = 0))")
              for share in SUBSET_SHARES for k in range(SUBSETS_PER_SHARE)]
    return steps.select(*kept, F.array(*hashes).alias(result))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes, from 0 to 1, among the subsets that have a word of either text."""
    empty = "xxhash64(array_remove(array(0L), 0L))"
    same = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y and x <> {empty}), z -> z))")
    either = F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x <> {empty} or y <> {empty}), z -> z))")
    return F.when(either > 0, same / either).otherwise(F.lit(1.0))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.hex(h))), "-")
