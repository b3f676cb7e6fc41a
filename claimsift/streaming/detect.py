"""Screening rules kept up to date from arriving claim lines.

* Duplicate claims: a streaming aggregation keyed by (provider, patient,
  amount, start date) keeps only each key's line count as state.  A key is
  recorded once it holds two or more lines.  The claims' lines are landed
  beside the keys, so all claims of a recorded key are flagged, the earlier
  twin included, however long ago it arrived.  A key that very many claims
  share still has one small state row.
* Busy provider windows: a streaming aggregation keyed by (provider, fixed
  window of the service date).  Windows are placed by service date, not
  arrival, so lines arriving months late still count, and no window is
  closed early (there is no watermark).  Distinct patients are counted from
  a streaming deduplication keyed by (provider, window, patient), whose state
  is spread over the cluster by patient rather than held per window.

State covers all history, so it is kept in RocksDB on the executors' disks, not in their memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsift.functions.dates import fixed_window_start
from claimsift.operators.rules import DUPLICATE_CLAIM, DUPLICATE_KEYS, DUPLICATE_RISK

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter, on_demand: bool, interval: str, path: str | None = None) -> StreamingQuery:
    """Start a stateful query with its state on disk; the session's own setting stays as it was."""
    writer = writer.trigger(availableNow=True) if on_demand else writer.trigger(processingTime=interval)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start(path)
    finally:
        spark.conf.set(STATE_STORE, before)


def duplicate_candidates(claims: DataFrame) -> DataFrame:
    """Lines that can be duplicates: the claim id and all duplicate keys are present."""
    return claims.dropna(subset=["claimid", *DUPLICATE_KEYS]).select("claimid", "claim_type", *DUPLICATE_KEYS)


def window_totals_stream(claims: DataFrame, days: int = 30) -> DataFrame:
    """Running per (provider, window) claim count (non-NULL ids), amount sum and line count."""
    return (claims.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull())
            .groupBy("provider", fixed_window_start("claimstartdt", days).alias("window_start"))
            .agg(F.count("claimid").alias("claims_in_window"),
                 F.sum("inscclaimamtreimbursed").alias("amount_sum"),
                 F.count("inscclaimamtreimbursed").alias("amount_lines")))


def window_patients_stream(claims: DataFrame, days: int = 30) -> DataFrame:
    """Each (provider, window, patient) once, as it is first seen."""
    return (claims.where(F.col("provider").isNotNull() & F.col("claimstartdt").isNotNull()
                         & F.col("beneid").isNotNull())
            .select("provider", fixed_window_start("claimstartdt", days).alias("window_start"), "beneid")
            .dropDuplicates(["provider", "window_start", "beneid"]))


def track_busy_windows(totals: DataFrame, snapshots_path: str, checkpoint: str, threshold: int = 50,
                       on_demand: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Record, per micro-batch, every window updated in it that is above ``threshold``.

    A window first appears in the batch where it turns busy; later batches
    record its new totals.  Each batch writes its own folder (replaced if the
    batch is re-executed), so recovery never duplicates a snapshot.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("claims_in_window") > F.lit(threshold))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{snapshots_path}/batch={batch_id}"))

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(record))
    return _start(totals.sparkSession, writer, on_demand, interval)


def busy_windows(spark: SparkSession, snapshots_path: str, patients_path: str, days: int = 30) -> DataFrame:
    """Current busy windows: the latest snapshot of each, with its distinct-patient count.

    ``first_busy_batch`` is the micro-batch in which the window turned busy.
    """
    snaps = spark.read.parquet(snapshots_path)
    latest = (snaps.groupBy("provider", "window_start")
              .agg(F.max_by(F.struct("claims_in_window", "amount_sum", "amount_lines"), "batch_id").alias("s"),
                   F.min("batch_id").alias("first_busy_batch")))
    patients = (spark.read.parquet(patients_path).groupBy("provider", "window_start")
                .agg(F.count(F.lit(1)).alias("unique_patients")))
    return (latest.join(patients, ["provider", "window_start"], "left")
            .select("provider", "window_start", F.date_add("window_start", days).alias("window_end"),
                    F.col("s.claims_in_window").cast("long").alias("claims_in_window"),
                    F.coalesce("unique_patients", F.lit(0)).cast("long").alias("unique_patients"),
                    (F.col("s.amount_sum") / F.col("s.amount_lines")).alias("avg_claim_amt"),
                    "first_busy_batch"))


def run_duplicate_detection(claims_stream: Callable[[], DataFrame], root: str, on_demand: bool = True,
                            interval: str = "1 minute") -> list[StreamingQuery]:
    """Start the duplicate detector under ``root``: one query lands the lines, one records duplicate keys.

    ``claims_stream`` is called twice to open one source per query.  Each
    micro-batch of keys writes its own folder (replaced if the batch is
    re-executed), and the lines are landed exactly once.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        batch.where("lines > 1").write.mode("overwrite").parquet(f"{root}/duplicate_keys/batch={batch_id}")

    landing = (duplicate_candidates(claims_stream()).writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{root}/_checkpoints/lines"))
    counts = duplicate_candidates(claims_stream()).groupBy(*DUPLICATE_KEYS).agg(F.count("*").alias("lines"))
    keys = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoints/keys")
            .foreachBatch(record))
    spark = counts.sparkSession
    return [_start(spark, landing, on_demand, interval, f"{root}/lines"), _start(spark, keys, on_demand, interval)]


def read_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every claim of a recorded duplicate key, flagged once."""
    keys = spark.read.parquet(f"{root}/duplicate_keys").select(*DUPLICATE_KEYS)
    twins = spark.read.parquet(f"{root}/lines").join(keys, list(DUPLICATE_KEYS), "left_semi").dropDuplicates(["claimid"])
    return twins.select("claimid", "provider", "beneid", "claim_type", "claimstartdt", "inscclaimamtreimbursed",
                        F.lit(DUPLICATE_CLAIM).alias("flag_type"), F.lit(DUPLICATE_RISK).alias("risk_score"))


def run_window_tracking(spark: SparkSession, claims_stream, root: str, threshold: int = 50,
                        on_demand: bool = True) -> list[StreamingQuery]:
    """Start both window queries (totals and distinct patients) under ``root``.

    ``claims_stream`` is called twice to open one source per query.
    """
    totals = track_busy_windows(window_totals_stream(claims_stream()), f"{root}/busy_snapshots",
                                f"{root}/_checkpoints/totals", threshold, on_demand)
    writer = (window_patients_stream(claims_stream()).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoints/patients"))
    return [totals, _start(spark, writer, on_demand, "1 minute", f"{root}/window_patients")]


def read_busy_windows(spark: SparkSession, root: str) -> DataFrame:
    return busy_windows(spark, f"{root}/busy_snapshots", f"{root}/window_patients")
