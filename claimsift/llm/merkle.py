"""A Merkle manifest of a dataset: one root digest for all rows, and for each row the proof that it belongs to it.

Rows are leaves, in order within their group.  Every ``FANOUT`` neighbouring nodes hash to a parent until one
is left for each group; the groups' last nodes then form a tree of their own, whose last node is the root.

Nodes lie in stretches of ``FANOUT ** LEVELS`` neighbours.  Within one, a node of level ``k`` stands in the row of its first
leaf, so its siblings are always ``FANOUT ** k`` or twice as many rows away: lag and lead columns fetch them, masked by the
node's place among its siblings.  One sort serves all levels of a stretch, and no task holds more than stretches,
however large a group is.  The last nodes of the stretches are the leaves of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.llm.graph import saved

FANOUT = 3
LEVELS = 7  # levels climbed in one pass
_STRETCH = FANOUT ** LEVELS

STEP = "struct<before: string, after: string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: str | Column) -> Column:
    """Digest of a row's fields, each with its length, so that no two rows read alike; a null is told from an empty text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Rows with their ``slot`` in their group, from 0 and by ``order``, and the group's size ``total``.

    Rows are sorted across partitions, so that a group may span many; only one count for each partition and
    group is summed over a group's partitions.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = saved(spread.withColumn("__row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("__row", 33)
    counts = rows.groupBy(group, part.alias("__part")).agg(F.min("__row").alias("__first"), F.count("*").alias("__count"))
    group_rows = Window.partitionBy(group)
    before = F.sum("__count").over(group_rows.orderBy("__part")) - F.col("__count")
    counts = counts.select(group, "__part", (before - F.col("__first")).alias("__shift"), F.sum("__count").over(group_rows).alias("total"))
    placed = rows.withColumn("__part", part).join(counts, [group, "__part"])
    return placed.withColumn("slot", F.col("__row") + F.col("__shift")).drop("__row", "__part", "__shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Nodes with ``top``, the last digest of their stretch, and ``steps``, their siblings on the way there."""
    nodes = nodes.withColumn("stretch", F.floor(F.col("slot") / _STRETCH))
    stretch = Window.partitionBy("group", "stretch").orderBy("slot")
    steps, kept = [], nodes.columns
    nodes = nodes.withColumn("__0", F.col("digest"))
    for level in range(LEVELS):
        width, node = FANOUT ** level, f"__{level}"
        child = F.floor(F.col("slot") / width) % FANOUT
        here = F.col("slot") % width == 0
        merges = F.col("total") > width  # the group still has several nodes
        near = {k: (F.lag if k < 0 else F.lead)(node, abs(k) * width).over(stretch) for k in range(1 - FANOUT, FANOUT) if k}
        # Beyond the end of the last run there is no node: the text is then empty.
        side = lambda ks: F.concat(*(F.coalesce(F.when(child.between(max(0, -k), min(FANOUT - 1, FANOUT - 1 - k)), near[k]), F.lit("")) for k in ks))
        nodes = nodes.withColumn(f"__step{level}", F.when(here & merges, F.struct(side(range(1 - FANOUT, 0)).alias("before"), side(range(1, FANOUT)).alias("after"))))
        parent = F.when(merges, digest(F.col(node), F.col(f"__step{level}.after"))).otherwise(F.col(node))
        nodes = nodes.withColumn(f"__{level + 1}", F.when(here & (child == 0), parent))
        steps.append(f"__step{level}")
    above = stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A leaf's node of a level stands in the nearest row at or before it that has one.
    latest = [F.last(s, ignorenulls=True).over(above) for s in steps]
    return nodes.select(*kept, F.first(f"__{LEVELS}").over(above).alias("top"), F.array_compact(F.array(*latest)).alias("steps"))


def _proven(nodes: DataFrame, largest: int, crown) -> DataFrame:
    """``nodes(group, slot, total, digest, ...)`` with ``subroot``, ``root`` and ``proof``, all siblings from a node up to the root.

    ``largest`` is the size of the largest group; ``crown`` gives the same columns for the groups' last nodes.
    """
    climbed = _climbed(nodes)
    tops = climbed.where(F.col("slot") % _STRETCH == 0).select(
        "group", F.col("stretch").alias("slot"), F.ceil(F.col("total") / _STRETCH).alias("total"), F.col("top").alias("digest"))
    tops = saved(tops, "nodes")
    upper = _proven(tops, -(-largest // _STRETCH), crown) if largest > _STRETCH else crown(tops)
    upper = upper.select("group", F.col("slot").alias("stretch"), "subroot", "root", F.col("proof").alias("__upper"))
    return (climbed.join(upper, ["group", "stretch"]).withColumn("proof", F.concat("steps", "__upper"))
            .drop("stretch", "top", "steps", "__upper"))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 0


def _crown(subroots: DataFrame) -> DataFrame:
    """The tree over the groups' last nodes, in the groups' order."""
    one = subroots.select(F.lit("").alias("all"), "group", "digest")
    nodes = numbered(one, "all", "group").withColumnsRenamed({"group": "__group", "all": "group"})
    end = lambda tops: tops.withColumns({"subroot": F.lit(""), "root": F.col("digest"), "proof": F.array().cast(f"array<{STEP}>")})
    proven = _proven(nodes, _largest(nodes), end)
    return proven.select(F.col("__group").alias("group"), F.lit(0).cast("long").alias("slot"), F.col("digest").alias("subroot"), "root", "proof")


def manifest(leaves: DataFrame, *, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Rows with their group's ``subroot``, the ``root`` of all, and their ``proof``, replacing any columns of these names.

    ``leaf`` is a column with each row's digest.  Rows stand by ``order`` within their ``group``, nulls first, rows with
    equal order by their digests; groups stand by their text's bytes, the null group first.  A proof lists for every
    level the digests ``before`` and ``after`` the row's own node, joined.  All other columns are kept; an empty table gives no rows.
    """
    results = ["subroot", "root", "proof"]
    kept = [c for c in leaves.columns if c not in results]
    # An empty text for the null group and a mark before others keep groups apart and in order.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(key.alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    nodes = saved(numbered(nodes, "group", "order", "digest").drop("order"), "leaves")
    return _proven(nodes, _largest(nodes), _crown).select("row.*", *results)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to; another than the manifest's if the row has changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: str | Column) -> Column:
    """All digests of a proof, joined from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
