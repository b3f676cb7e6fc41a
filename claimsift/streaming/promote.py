"""Promotion of staged alerts into the alerts table, and running per-rule totals.

The staging table is append-only Parquet, so a file stream over it sees each
new staging file exactly once; the checkpoint records which files were
consumed and the Parquet sink's commit log makes the alerts table exactly-once
across stops and restarts.  A run with no new staged files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimsift import schemas
from claimsift.operators.alerts import MIN_FRAUD_SCORE
from claimsift.sources.layers import conform
from claimsift.sources.storage import has_data_files

PROMOTION_INTERVAL = "10 minutes"


def stage_changes(spark: SparkSession, stage_path: str) -> DataFrame:
    """Insert-only stream of staging rows not yet consumed (declared schema; every row is an insert)."""
    return spark.readStream.schema(schemas.STAGED_ALERTS).parquet(stage_path)


def promote_alerts(changes: DataFrame, alerts_path: str, checkpoint: str, min_fraud: float = MIN_FRAUD_SCORE,
                   interval: str | None = PROMOTION_INTERVAL, on_demand: bool = False) -> StreamingQuery:
    """Append each new staged row with ``fraud_score`` > ``min_fraud`` to the alerts table once.

    ``processed_at`` (the micro-batch time) replaces ``loaded_at``.  Rows are
    neither deduplicated nor rechecked for risk.  The query triggers every
    ``interval``, or, ``on_demand``, processes everything available and stops.
    """
    promoted = (changes.where(F.col("fraud_score") > F.lit(min_fraud))
                .withColumn("processed_at", F.current_timestamp()))
    writer = (conform(promoted, schemas.PROMOTED_ALERTS).writeStream
              .format("parquet")
              .outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if on_demand else writer.trigger(processingTime=interval)
    return writer.start(alerts_path)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts table (committed files only), empty if nothing was promoted yet."""
    if not has_data_files(spark, alerts_path):
        return spark.createDataFrame([], schemas.PROMOTED_ALERTS)
    return conform(spark.read.schema(schemas.PROMOTED_ALERTS).parquet(alerts_path), schemas.PROMOTED_ALERTS)


def running_rule_totals(alerts_stream: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per rule running totals over a stream of promoted alerts.

    Keeps the alert count, the fraud-score sum and the confirmed-fraud count
    (NULL label counting as 0) in the state store; with ``approx_rsd`` also a
    HyperLogLog++ provider estimate, plus the amount sum for the mean.
    """
    aggs = [
        F.count(F.lit(1)).alias("flagged_count"),
        F.sum(F.col("fraud_score").cast("double")).alias("fraud_score_sum"),
        F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("confirmed_fraud_count"),
        F.sum("inscclaimamtreimbursed").alias("amount_sum"),
    ]
    if approx_rsd is not None:
        aggs.append(F.approx_count_distinct("provider", approx_rsd).cast("long").alias("unique_providers"))
    return alerts_stream.groupBy("flag_type").agg(*aggs)


def write_totals(totals: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table_path`` equal to the latest totals: each micro-batch rewrites the small per-rule table.

    The running state lives in the checkpoint; the table is a snapshot of it,
    replaced atomically per batch, so a re-executed batch writes the same rows.
    """
    def replace_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return (totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(replace_snapshot)
            .trigger(availableNow=True)
            .start())


def read_latest_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The most recent snapshot written by :func:`write_totals`."""
    snapshots = spark.read.parquet(table_path)
    latest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(latest, "batch", "left_semi").drop("batch")
