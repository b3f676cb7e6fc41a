"""Exact medians of groups of any size, from counts of equal values and their running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.sources.storage import saved

STRETCHES = 256  # parts of a group's values, each summed up by itself


def medians(rows: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """``by`` and ``median``: the middle value of each group, or the mean of the two middle ones.

    Rows are counted per value before anything is sorted.  A group's distinct values are then cut into stretches of about equal
    number, whose totals tell how many rows lie below each, so that no task sorts a whole group.  Null and NaN values count for nothing.
    """
    counts = saved(rows.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(*by, F.col(value).cast("double").alias("__value"))
                   .agg(F.count("*").alias("__n")), "value-counts")
    shares = [k / STRETCHES for k in range(1, STRETCHES)]
    edges = counts.groupBy(*by).agg(F.array_distinct(F.percentile_approx("__value", shares, 10 * STRETCHES)).alias("__edges"))
    stretch = F.size(F.filter("__edges", lambda edge: edge <= F.col("__value")))
    placed = counts.join(edges, by).withColumn("__stretch", stretch).drop("__edges")

    group = Window.partitionBy(*by)
    totals = placed.groupBy(*by, "__stretch").agg(F.sum("__n").alias("__in"))
    totals = totals.select(*by, "__stretch", (F.sum("__in").over(group.orderBy("__stretch")) - F.col("__in")).alias("__below"), F.sum("__in").over(group).alias("__total"))
    upto = F.col("__below") + F.sum("__n").over(Window.partitionBy(*by, "__stretch").orderBy("__value"))
    ranked = placed.join(totals, [*by, "__stretch"]).withColumn("__upto", upto)
    # The value that holds a rank is the first whose running total reaches it.
    at = lambda rank: F.min(F.when(F.col("__upto") >= rank, F.col("__value")))
    lower, upper = F.floor((F.col("__total") + 1) / 2), F.floor(F.col("__total") / 2) + 1
    return ranked.groupBy(*by).agg(((at(lower) + at(upper)) / 2).alias("median"))
