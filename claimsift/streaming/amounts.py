"""Abnormal-amount flags kept up to date as claim lines arrive, and withdrawn when they no longer hold.

What counts as abnormal moves with every arrival: a claim once flagged may turn out usual, and one long passed over unusual.
Each micro-batch leaves two things in its own folder, replaced if the batch is run again:

* its lines, sorted by claim type and amount, so that a reader looking for amounts beyond a limit skips the rest of each file;
* per claim type the number, mean and squared deviations of its amounts.  These can be merged, so no earlier line is reread.

The flags at any batch are then the lines beyond the limits that all statistics up to it give.  The change feed of a batch
compares these flags with those before, so that consumers can add and withdraw flags in their own tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimsift.operators.rules import ABNORMAL_AMOUNT, AMOUNT, abnormal_risk, z_score
from claimsift.sources.storage import has_data_files

LINE = f"claimid string, provider string, beneid string, claim_type string, claimstartdt date, {AMOUNT} double"
STATISTICS = "claim_type string, lines long, mean double, squares double"
CHANGES = "claimid string, change string, z_score double"
LIMIT = 3.0
_SLACK = 1e-9  # widens the limits that files are searched by; the score itself decides


def _batches(spark: SparkSession, path: str, schema: str, upto: int | None) -> DataFrame:
    """Rows that batches left under ``path``, up to a given one."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], f"{schema}, batch long")
    rows = spark.read.schema(f"{schema}, batch long").parquet(path)
    return rows if upto is None else rows.where(F.col("batch") <= upto)


def merged_statistics(parts: DataFrame) -> DataFrame:
    """``(claim_type, mean_amt, std_amt)`` over all lines that the parts were computed from, in any order and division."""
    n = F.sum("lines").over(Window.partitionBy("claim_type"))
    mean = F.sum(F.col("lines") * F.col("mean")).over(Window.partitionBy("claim_type")) / n
    shifted = parts.where("lines > 0").withColumn("whole", mean)
    squares = F.sum(F.col("squares") + F.col("lines") * F.pow(F.col("mean") - F.col("whole"), F.lit(2.0)))
    return shifted.groupBy("claim_type").agg(F.first("whole").alias("mean_amt"), F.sqrt(F.try_divide(squares, F.sum("lines") - 1)).alias("std_amt"))


def read_abnormal_amounts(spark: SparkSession, root: str, upto: int | None = None, limit: float = LIMIT) -> DataFrame:
    """The flags as they stand, or as they stood after batch ``upto``: one row per claim."""
    statistics = merged_statistics(_batches(spark, f"{root}/statistics", STATISTICS, upto)).collect()  # one row for each claim type
    known = [r for r in statistics if r["std_amt"]]
    lines = _batches(spark, f"{root}/lines", LINE, upto).where(F.col("claimid").isNotNull())
    if not known:
        lines = lines.where(F.lit(False))
    else:
        beyond = []
        for r in known:
            reach = r["std_amt"] * limit - _SLACK * (abs(r["mean_amt"]) + r["std_amt"])
            beyond.append((F.col("claim_type") == r["claim_type"]) & ((F.col(AMOUNT) > r["mean_amt"] + reach) | (F.col(AMOUNT) < r["mean_amt"] - reach)))
        lines = lines.where(reduce(lambda a, b: a | b, beyond))
    limits = spark.createDataFrame([tuple(r) for r in known], "claim_type string, mean_amt double, std_amt double")
    scored = lines.join(F.broadcast(limits), "claim_type").withColumn("z_score", z_score()).where(F.col("z_score") > limit)
    return scored.dropDuplicates(["claimid"]).select(
        "claimid", "provider", "beneid", "claim_type", "claimstartdt", AMOUNT, F.lit(ABNORMAL_AMOUNT).alias("flag_type"),
        abnormal_risk().alias("risk_score"), "z_score")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Claims whose flag a batch added or withdrew, with the score that an added flag has."""
    both = after.select("claimid", "z_score").join(before.select("claimid", F.lit(True).alias("stood")), "claimid", "full")
    change = F.when(F.col("stood").isNull(), "ADDED").when(F.col("z_score").isNull(), "WITHDRAWN")
    return both.select("claimid", change.alias("change"), "z_score").where("change is not null")


def track_abnormal_amounts(claims: DataFrame, root: str, on_demand: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Take in arriving unified claim lines under ``root``; a restart goes on where the last run stopped.

    NaN amounts enter no statistic and are never flagged.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = f"{root}/lines/batch={batch_id}"
        (batch.where(~F.isnan(AMOUNT)).select("claimid", "provider", "beneid", "claim_type", "claimstartdt", AMOUNT)
         .repartitionByRange("claim_type", AMOUNT).sortWithinPartitions("claim_type", AMOUNT).write.mode("overwrite").parquet(lines))
        (spark.read.schema(LINE).parquet(lines).groupBy("claim_type")
         .agg(F.count("*").alias("lines"), F.avg(AMOUNT).alias("mean"), (F.var_pop(AMOUNT) * F.count("*")).alias("squares"))
         .write.mode("overwrite").parquet(f"{root}/statistics/batch={batch_id}"))
        changes = _changes(read_abnormal_amounts(spark, root, batch_id - 1), read_abnormal_amounts(spark, root, batch_id))
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    writer = claims.writeStream.option("checkpointLocation", f"{root}/_checkpoints/amounts").foreachBatch(take)
    writer = writer.trigger(availableNow=True) if on_demand else writer.trigger(processingTime=interval)
    return writer.start()


def read_flag_changes(spark: SparkSession, root: str) -> DataFrame:
    """``(claimid, change, z_score, batch)``: every flag that a batch added or withdrew."""
    return _batches(spark, f"{root}/changes", CHANGES, None)
