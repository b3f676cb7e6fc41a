"""Monthly limits for usual claim amounts that outliers cannot distort, kept without rereading old claims.

Each delivery of lines adds one small summary per service month, claim type and specialty.  Summaries merge, so the
limits of any twelve months follow from the stored summaries alone, late lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["claim_month", "claim_type", "specialty"]
SUMMARIES = "claim_month date, claim_type string, specialty string, line_count long, sketch binary"

MONTHS = 12
SKETCH_SIZE = 4000  # keeps the rank of a quantile within about 0.2% of the lines, at most some 100 KB a summary


def summarise_amounts(unified: DataFrame, providers: DataFrame) -> DataFrame:
    """One summary per service month, claim type and specialty: the lines and a quantile sketch of their amounts.

    Specialties are compared without surrounding spaces and in upper case; lines of providers without one form a group
    of their own.  Lines without a start date and amounts that are not numbers count for nothing.
    """
    specialty = F.upper(F.trim("specialty"))
    known = providers.select("provider", F.when(specialty != "", specialty).alias("specialty"))
    amount = F.col("inscclaimamtreimbursed")
    lines = unified.where(F.col("claimstartdt").isNotNull() & ~F.isnan(amount)).select("provider", "claim_type", F.trunc("claimstartdt", "month").alias("claim_month"), amount.alias("amount"))
    return lines.join(known, "provider", "left").groupBy(*GROUP).agg(
        F.count("*").alias("line_count"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch"))


def append_summaries(summaries: DataFrame, path: str) -> None:
    """Add the summaries of newly delivered lines to those stored in ``path``."""
    summaries.write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def amount_limits(summaries: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per month with lines, claim type and specialty: quartiles of the amounts of the ``months`` months up to it, and a limit.

    The limit lies three times the distance between the outer quartiles above the upper one.
    """
    present = summaries.select(*GROUP).distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reached = summaries.withColumn("__later", later).withColumn("claim_month", F.add_months("claim_month", F.col("__later")))
    merged = reached.groupBy(*GROUP).agg(F.sum("line_count").alias("line_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"p.{c}")) for c in GROUP]
    merged = merged.alias("m").join(present.alias("p"), same, "left_semi")
    at = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return (merged.select(*GROUP, "line_count", at(0.25).alias("q1_amt"), at(0.5).alias("median_amt"), at(0.75).alias("q3_amt"))
            .withColumn("upper_limit", F.col("q3_amt") + 3 * (F.col("q3_amt") - F.col("q1_amt"))))
