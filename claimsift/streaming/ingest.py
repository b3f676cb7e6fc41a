"""Landing and curating claim lines as they arrive.

Both feeds are file streams with a declared schema; each new file is read
once, and the Parquet sink's commit log plus the checkpoint make every line
land exactly once across stops and restarts (progress is committed only
after the write).  Running on demand processes everything that arrived and
stops; the same queries can run on a processing-time trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimsift import schemas
from claimsift.operators.curate import beneficiary_profile, curate, encode_provider_labels, unify_claims
from claimsift.sources.feeds import ClaimTables
from claimsift.sources.layers import CURATED_PARTITIONS, conform

log = logging.getLogger(__name__)


def arriving_claims(spark: SparkSession, tables: ClaimTables, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of unified claim lines."""
    options = {"max_files_per_trigger": max_files_per_trigger} if max_files_per_trigger else {}
    return unify_claims(tables.outpatient_stream(spark, **options), tables.inpatient_stream(spark, **options))


def _start(df: DataFrame, path: str, checkpoint: str, partition_cols: tuple[str, ...] = (),
           on_demand: bool = True, interval: str = "1 minute") -> StreamingQuery:
    if partition_cols:  # rows of a partition meet in few tasks, so that each batch adds few files
        df = df.hint("rebalance", *partition_cols)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer = writer.trigger(availableNow=True) if on_demand else writer.trigger(processingTime=interval)
    return writer.start(path)


def ingest_new_claims(spark: SparkSession, tables: ClaimTables, landed_path: str, checkpoint: str,
                      on_demand: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every not-yet-landed line of both feeds, typed as unified claims, to ``landed_path``."""
    landed = conform(arriving_claims(spark, tables, max_files_per_trigger), schemas.UNIFIED_CLAIMS)
    return _start(landed, landed_path, checkpoint, on_demand=on_demand)


def stream_curate_claims(spark: SparkSession, tables: ClaimTables, curated_path: str, checkpoint: str,
                         on_demand: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Curate arriving lines against patients and labels read in full; append to the curated layer.

    The patient and label dimensions are static sides of stream-static left
    joins.  Quality rates are observed per micro-batch (see
    :func:`batch_quality`) and block nothing.
    """
    unified = arriving_claims(spark, tables, max_files_per_trigger)
    curated = curate(unified, beneficiary_profile(tables.beneficiaries_df(spark)),
                     encode_provider_labels(tables.labels_df(spark)))
    observed = curated.observe(
        "quality",
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("claimid").isNull()).alias("null_claim_id"),
        F.count_if(F.col("provider").isNull()).alias("null_provider"),
        F.count_if(F.col("inscclaimamtreimbursed") < 0).alias("negative_amount"),
    )
    return _start(conform(observed, schemas.CURATED_CLAIMS), curated_path, checkpoint, CURATED_PARTITIONS,
                  on_demand=on_demand)


def batch_quality(query: StreamingQuery) -> list[dict]:
    """Quality rates of each recent micro-batch, from the metrics the query observed."""
    out = []
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get("quality")
        if metrics is None or not metrics["rows"]:
            continue
        rows = metrics["rows"]
        out.append({
            "batch_id": progress.batchId,
            "rows": rows,
            "null_claim_id_pct": metrics["null_claim_id"] / rows,
            "null_provider_pct": metrics["null_provider"] / rows,
            "negative_amount_pct": metrics["negative_amount"] / rows,
        })
    for q in out:
        log.info("batch quality: %s", q)
    return out
