"""When a provider's billing rose most above its usual rate, be it a short burst or a lasting change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.curate import UNIFIED_CLAIMS_SQL


def billing_surges(unified: DataFrame) -> DataFrame:
    """Per provider, the period of whole days whose lines exceed the provider's usual rate by most.

    The usual rate is taken over all days from the provider's first to its last.  Running totals of lines minus expected
    lines turn the search into one pass: the best period that ends on a day starts where the total before it was least.
    Totals are multiplied by the days of the span and so are whole numbers, which makes ties exact; they go to the earliest
    start, then the earliest end.  Lines are counted per day first, so a provider has at most one row for each day.
    """
    days = (unified.dropna(subset=["claimid", "provider", "claimstartdt"])
            .groupBy("provider", F.unix_date("claimstartdt").cast("long").alias("day")).agg(F.count("*").alias("lines")))
    whole = Window.partitionBy("provider")
    upto = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = days.select("*", F.min("day").over(whole).alias("first"), (F.max("day").over(whole) - F.min("day").over(whole) + 1).alias("span"),
                        F.sum("lines").over(whole).alias("total"), F.sum("lines").over(upto).alias("so_far"))
    # A period that starts or ends on a day without lines is never the best, so only days with lines are looked at.
    before = (F.col("so_far") - F.col("lines")) * F.col("span") - (F.col("day") - F.col("first")) * F.col("total")
    after = F.col("so_far") * F.col("span") - (F.col("day") - F.col("first") + 1) * F.col("total")
    start = F.struct(before.alias("level"), "day", (F.col("so_far") - F.col("lines")).alias("earlier"))
    periods = spans.withColumn("start", F.min(start).over(upto)).withColumn("excess", after - F.col("start.level"))
    best = periods.groupBy("provider", "span", "total").agg(F.min(F.struct(
        (-F.col("excess")).alias("rank"), F.col("start.day").alias("start"), F.col("day").alias("end"),
        (F.col("so_far") - F.col("start.earlier")).alias("lines"))).alias("p")).where("p.rank < 0")
    date = lambda day: F.date_from_unix_date(F.col(day).cast("int"))
    return best.select(
        "provider", date("p.start").alias("surge_start"), date("p.end").alias("surge_end"), F.col("p.lines").alias("surge_claims"),
        (F.col("total") * (F.col("p.end") - F.col("p.start") + 1) / F.col("span")).alias("expected_claims"),
        (-F.col("p.rank") / F.col("span") / F.sqrt("total")).alias("strength"))


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operator above: it tries every period. ---

BILLING_SURGES_SQL = f"""
WITH d AS (SELECT provider, claimstartdt AS day, COUNT(*) AS n FROM ({UNIFIED_CLAIMS_SQL}) u
           WHERE claimid IS NOT NULL AND provider IS NOT NULL AND claimstartdt IS NOT NULL GROUP BY ALL),
s AS (SELECT provider, SUM(n) AS total, max(day) - min(day) + 1 AS span FROM d GROUP BY provider),
r AS (SELECT *, SUM(n) OVER (PARTITION BY provider ORDER BY day) AS upto FROM d),
p AS (SELECT a.provider, a.day AS surge_start, b.day AS surge_end, b.upto - a.upto + a.n AS surge_claims, total, span, b.day - a.day + 1 AS days,
             (b.upto - a.upto + a.n) * span - total * (b.day - a.day + 1) AS excess
      FROM r a JOIN r b ON a.provider = b.provider AND a.day <= b.day JOIN s ON s.provider = a.provider)
SELECT provider, surge_start, surge_end, CAST(surge_claims AS BIGINT) AS surge_claims,
       CAST(total AS DOUBLE) * days / span AS expected_claims, CAST(excess AS DOUBLE) / span / sqrt(total) AS strength
FROM p WHERE excess > 0
QUALIFY row_number() OVER (PARTITION BY provider ORDER BY excess DESC, surge_start, surge_end) = 1
"""
