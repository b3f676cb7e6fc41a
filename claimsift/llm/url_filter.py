"""Judge URLs by host and path rules with a sort-merge range join.

A host written from its top-level label down puts a domain and all its subdomains into one
interval of the sort order.  URLs and rules are dealt to cells of that order, cut where the
URLs' own quantiles lie; a rule goes to every cell that its interval meets.  Within a cell a
sorted sweep keeps the stack of rules whose intervals enclose the current URL.  A host with very
many URLs spans several quantiles, and its URLs are spread over all cells between them.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLES_PER_CELL = 16
LAST = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with ASCII letters lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 2), F.lit(""))


def sort_key(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``, which every subdomain's key begins with."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(default: str):
    """Judge rows sorted by cell, key and kind, rules before URLs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, stack = None, []
        for batch in batches:
            keep, rules, verdicts = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("__cell", "__key", "__kind", "path", "rule", "verdict")]
            for i, (here, key, is_url, path, rule, verdict) in enumerate(zip(*columns)):
                if here != cell:
                    cell, stack = here, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    stack[-1][1].setdefault(len(path), {})[path] = min((rule, verdict), stack[-1][1].get(len(path), {}).get(path, (rule, verdict)),
                                                                      key=lambda x: (x[1] != "block", x[0]))
                    continue
                found = [(len(prefix) + n, len(prefix), paths[path[:n]]) for prefix, by_size in stack for n, paths in by_size.items()
                         if len(path) >= n and path[:n] in paths]
                best = max(found)[2] if found else (None, default)
                keep.append(i)
                rules.append(best[0])
                verdicts.append(best[1])
            names = [n for n in batch.schema.names if n not in ("__cell", "__key", "__kind", "rule", "verdict")]
            rows = batch.select(names).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], [*names, "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with the columns ``host``, ``path``, ``rule`` and ``verdict``, replacing any of these names.

    ``rules`` has ``(host, path, verdict)``, the verdict ``allow`` or ``block``.  A rule fits its host
    and all subdomains where the URL's path begins with the rule's.  Of several that fit, the longest
    wins, host and path counted together, then that with the longer host; of equal rules one that
    blocks.  ``rule`` names it as host and path.  A URL that no rule fits, and one that is null or has
    no ``://``, gets ``default`` and a null rule.  Rules with a null field or an empty host are ignored.
    """
    spark = pages.sparkSession
    cells = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*own, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumn("__key", sort_key(F.col("host")))
    # A sample of about SAMPLES_PER_CELL keys for each cell places the cuts; any cuts give the same verdicts.
    share = cells * SAMPLES_PER_CELL / max(1, pages.count())
    sample = sorted(r[0] for r in judged.select("__key").where(F.rand(7) < share).collect())
    cuts = sample[SAMPLES_PER_CELL - 1::SAMPLES_PER_CELL]
    shared = spark.sparkContext.broadcast(cuts)

    @F.udf("struct<lo: int, hi: int>", useArrow=False)
    def cells_of(first: str, last: str):
        return bisect.bisect_left(shared.value, first), bisect.bisect_right(shared.value, last)

    span = judged.withColumn("__span", cells_of("__key", "__key"))
    turn = F.pmod(F.monotonically_increasing_id(), F.col("__span.hi") - F.col("__span.lo") + 1)
    urls = span.withColumn("__cell", (F.col("__span.lo") + turn).cast("int")).withColumn("__kind", F.lit(True)).drop("__span")
    known = (rules.where("host <> '' and path is not null and verdict is not null")
             .select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").withColumn("__key", sort_key(F.col("host")))
             .withColumn("rule", F.concat("host", "path")).withColumn("__span", cells_of(F.col("__key"), F.concat("__key", F.lit(LAST))))
             .withColumn("__cell", F.explode(F.sequence("__span.lo", "__span.hi"))).withColumn("__kind", F.lit(False)).drop("__span", "host"))
    both = urls.unionByName(known, allowMissingColumns=True)
    result = urls.drop("__key", "__cell", "__kind").withColumn("rule", F.lit("")).withColumn("verdict", F.lit("")).schema
    for field in result:
        field.nullable = True
    return (both.repartition("__cell").sortWithinPartitions("__cell", "__key", "__kind").mapInArrow(_sweep(default), result))
