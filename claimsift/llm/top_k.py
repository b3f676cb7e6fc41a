"""Exact search for the vectors with the largest inner products, bucket by bucket of vector length.

Vectors are sorted by length and cut into buckets of neighbours.  A first look at the longest vectors gives every query
a score that its results must reach.  Divided by the query's length and the greatest length in a bucket, that score
becomes the bucket's own cosine threshold.  Above 1 the bucket holds no result, and the query never visits it.
A high threshold confines the direction of results, so that vectors are ruled out by the query's strongest coordinates;
at a low one, only those too short for the score are.  All products that remain are computed, so results are exact.

Queries and vectors travel in blocks, as matrices: a task handles one pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.llm.graph import saved
from claimsift.llm.text_blocks import tidy

SCALE = 1024
BLOCK_ROWS = 4096  # vectors in a block
QUERY_ROWS = 512  # queries in a block
STEEP = 0.8  # cosine threshold from which coordinates rule out more than lengths do
FOCUS = 4  # strongest coordinates looked at
SLACK = 1e-6  # keeps rounding from ruling out a tie
LONGEST = 2.0 ** 31  # so that every score fits 64 bits

BLOCK = "ids binary, vectors binary, width long"


def quantized(embeddings: DataFrame, *, id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(id, vector, norm)`` with whole-number components, ``floor(scale * x)``.

    Rows whose id or vector is null, or whose vector has a null or non-finite component, are left out, as are vectors of
    length 2**31 or more after scaling, whose scores would not fit 64 bits.
    """
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    squares = F.aggregate(F.col(vector), F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col(id_column).isNotNull() & finite).select(F.col(id_column).cast("long").alias("id"), F.sqrt(squares).alias("norm"), numbers.alias("vector"))
    return rows.where(F.col("norm") < LONGEST)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    matrix = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack(ids: np.ndarray, matrix: np.ndarray) -> tuple[bytes, bytes, int]:
    return ids.astype("<i8").tobytes(), matrix.astype("<i8").tobytes(), matrix.shape[1]


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<i8").reshape(len(ids), width)


def _blocks(rows: int):
    """A task function that packs its vectors, longest first, into blocks of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
            norms = table.column("norm").to_numpy()
            packed = _pack(table.column("id").to_numpy(), _matrix(table.column("vector")))
            return pa.RecordBatch.from_pylist([dict(zip(("bucket", "longest", "ids", "vectors", "width"), (table.column("bucket")[0].as_py(), norms.max(), *packed)))])

        count = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, rows - count)
                held.append(part)
                count += part.num_rows
                batch = batch.slice(part.num_rows)
                if count == rows:
                    yield block(held)
                    held, count = [], 0
        if held:
            yield block(held)

    return tidy(run)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    reach = np.linalg.norm(a.astype(float), axis=1).max(initial=0) * np.linalg.norm(b.astype(float), axis=1).max(initial=0)
    if reach < 2 ** 52:  # floating-point sums of whole numbers below 2**53 are exact
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _common_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices without the columns that only one of them has, whose products are zero."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


def _best(query: int, ids: np.ndarray, scores: np.ndarray, least: int | None, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` highest scores of other vectors from ``least`` on, ties to smaller ids."""
    open_to = ids != query
    if least is not None:
        open_to &= scores >= least
    ids, scores = ids[open_to], scores[open_to]
    if len(ids) > k:
        reached = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[reached], scores[reached]
    order = np.lexsort((ids, -scores))[:k]
    return [(query, int(ids[i]), int(scores[i])) for i in order]


def _possible(query: np.ndarray, length: float, vectors: np.ndarray, norms: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors may reach the cosine with the query, judging by its strongest coordinates."""
    possible = np.ones(len(vectors), bool)
    for at in np.argsort(-np.abs(query), kind="stable")[:FOCUS]:
        strong = query[at] / length
        middle, spread = strong * cosine, np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - strong ** 2)))
        # Within this distance of the threshold's cone; a direction nearer to the query than the cone also qualifies.
        low = -1.0 if strong < -cosine else middle - spread
        high = 1.0 if strong > cosine else middle + spread
        share = vectors[:, at] / np.maximum(norms, 1e-300)
        possible &= (share >= low - SLACK) & (share <= high + SLACK)
    return possible


def _search(queries: tuple[np.ndarray, np.ndarray], least: np.ndarray, bucket: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, int, int]]:
    """The best results of each query in one block of vectors, none below its ``least`` score."""
    (names, wanted), (ids, vectors) = queries, bucket
    lengths, norms = (np.linalg.norm(x.astype(float), axis=1) for x in (wanted, vectors))
    wanted, vectors = _common_width(wanted, vectors)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (lengths * norms.max(initial=0)), -1.0)
    steep = (cosine >= STEEP) & (cosine <= 1 + SLACK)
    for i in np.flatnonzero(steep):
        at = np.flatnonzero(_possible(wanted[i], lengths[i], vectors, norms, min(1.0, cosine[i])))
        yield from _best(int(names[i]), ids[at], _products(wanted[i:i + 1], vectors[at])[0], least[i], k)
    flat = np.flatnonzero(cosine < STEEP)
    if len(flat):
        # The shortest vector that can still reach the lowest threshold of these queries.
        shortest = np.min(np.where(least[flat] > 0, least[flat] / np.maximum(lengths[flat], 1e-300), 0.0))
        at = np.flatnonzero(norms >= shortest * (1 - SLACK))
        for i, scores in zip(flat, _products(wanted[flat], vectors[at])):
            yield from _best(int(names[i]), ids[at], scores, least[i], k)


def top_k(vectors: DataFrame, queries: DataFrame, *, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` vectors with the highest inner products for each query, ties to smaller ids.

    Both tables are ``(id, vector, norm)`` as from :func:`quantized`.  A vector with the query's own id is no result.  Queries
    with equal ids count as one, the one with the greatest vector; vectors with equal ids are each results of their own.
    Vectors of unequal size are compared as if the shorter ended in zeros.  With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id in the sort order lets vectors of equal length spread over several buckets.
    by_length = vectors.repartitionByRange(buckets, F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    blocks = saved(by_length.select("id", "norm", "vector", F.spark_partition_id().alias("bucket"))
                   .mapInArrow(_blocks(block_rows), f"bucket long, longest double, {BLOCK}"), "vector-blocks")
    bounds = {r["bucket"]: r["longest"] for r in blocks.groupBy("bucket").agg(F.max("longest").alias("longest")).collect()}  # one for each bucket
    longest = max(bounds, key=bounds.get, default=None)
    head = blocks.where((F.col("bucket") == longest) & (F.col("longest") == bounds.get(longest))).select("ids", "vectors", "width").first()  # one block
    unique = queries.groupBy("id").agg(F.max(F.struct("vector", "norm")).alias("q")).select("id", "q.vector", "q.norm", F.lit(0).alias("bucket"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries once for every bucket that may hold results, with the scores to reach."""
        first = _unpack(*head)
        for batch in batches:
            for packed in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "width"))):
                ids, matrix = _unpack(*packed)
                lengths = np.linalg.norm(matrix.astype(float), axis=1)
                least = np.full(len(ids), np.iinfo(np.int64).min)
                for i, scores in enumerate(_products(*_common_width(matrix, first[1]))):
                    others = scores[first[0] != ids[i]]
                    if len(others) >= k:
                        least[i] = np.partition(others, -k)[-k]
                for bucket, longest in bounds.items():
                    near = lengths * longest * (1 + SLACK) >= least
                    if near.any():
                        packed_ids, packed_vectors, width = _pack(ids[near], matrix[near])
                        yield pa.RecordBatch.from_pylist([{"bucket": bucket, "query_ids": packed_ids, "query_vectors": packed_vectors,
                                                           "query_width": width, "least": least[near].astype("<i8").tobytes()}])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = _search(_unpack(r["query_ids"], r["query_vectors"], r["query_width"]), np.frombuffer(r["least"], "<i8"),
                                _unpack(r["ids"], r["vectors"], r["width"]), k)
                rows = np.array(list(found), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, c]) for c in range(3)], ["query_id", "id", "score"])

    asked = (unique.mapInArrow(_blocks(QUERY_ROWS), f"bucket long, longest double, {BLOCK}")
             .mapInArrow(tidy(visit), "bucket long, query_ids binary, query_vectors binary, query_width long, least binary"))
    # Many like vectors take little room in files, yet not in memory: judging by the files, Spark would gather all blocks on the driver.
    pairs = asked.join(blocks.drop("longest").hint("merge"), "bucket").mapInArrow(tidy(match), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
