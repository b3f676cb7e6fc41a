"""Alert selection and the append-only staging table.

An alert is a scored flag with both scores strictly above 0.5 and a claim id
and provider present.  The staging table is append-only Parquet; appending
skips (claimid, flag_type) pairs already staged, with a left anti join on the
staged keys, so reruns and retries add nothing and a staged alert keeps its
first scores.  Staged files are never rewritten, which is what lets the
promotion stream treat every new file as new inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators.quality import QualityGateError
from claimsift.operators.scoring import SCORED_ROWS_SQL, score_flags
from claimsift.sources.layers import conform
from claimsift.sources.storage import has_data_files

ALERT_KEYS = ["claimid", "flag_type"]
MIN_FRAUD_SCORE = 0.5
MIN_RISK_SCORE = 0.5


def alert_condition(min_fraud: float = MIN_FRAUD_SCORE, min_risk: float = MIN_RISK_SCORE) -> F.Column:
    return ((F.col("fraud_score") > F.lit(min_fraud)) & (F.col("risk_score") > F.lit(min_risk))
            & F.col("claimid").isNotNull() & F.col("provider").isNotNull())


def select_alerts(scored: DataFrame, min_fraud: float = MIN_FRAUD_SCORE, min_risk: float = MIN_RISK_SCORE) -> DataFrame:
    """Scored flags that qualify as alerts, shaped as staging rows without ``loaded_at``.

    The scored layer already holds one row per (claimid, flag_type), so no
    further deduplication (and no shuffle) is needed.
    """
    return conform(scored.where(alert_condition(min_fraud, min_risk)), schemas.SELECTED_ALERTS)


def build_alerts(flagged: DataFrame, nodes: DataFrame, model_id: str | None = None) -> DataFrame:
    """Flags to rows ready for staging: score with a stored model version, then keep qualifying alerts."""
    return select_alerts(score_flags(flagged, nodes, model_id))


def read_stage(spark: SparkSession, stage_path: str) -> DataFrame:
    """The staging table under its declared schema (empty if nothing was staged yet)."""
    if not has_data_files(spark, stage_path):
        return spark.createDataFrame([], schemas.STAGED_ALERTS)
    return conform(spark.read.schema(schemas.STAGED_ALERTS).parquet(stage_path), schemas.STAGED_ALERTS)


def append_stage(spark: SparkSession, alerts: DataFrame, stage_path: str, skip_existing: bool = True) -> None:
    """Append alerts to the staging table with ``loaded_at`` = load time.

    With ``skip_existing`` a (claimid, flag_type) already staged is not
    appended again; staged rows are never changed.
    """
    rows = conform(alerts, schemas.SELECTED_ALERTS)
    if skip_existing and has_data_files(spark, stage_path):
        staged_keys = read_stage(spark, stage_path).select(*ALERT_KEYS)
        rows = rows.join(staged_keys, ALERT_KEYS, "left_anti")
    staged = rows.withColumn("loaded_at", F.current_timestamp())
    conform(staged, schemas.STAGED_ALERTS).write.mode("append").parquet(stage_path)


def load_alerts(spark: SparkSession, scored: DataFrame, stage_path: str, skip_existing: bool = True) -> None:
    """Select alerts from the scored layer and append them to staging; fail, appending nothing, if none qualify."""
    selected = select_alerts(scored)
    if selected.isEmpty():
        raise QualityGateError("no scored flag passed both score thresholds")
    append_stage(spark, selected, stage_path, skip_existing)


# --- Expected-result SQL (DuckDB) over the raw tables. ---

SELECTED_ALERTS_SQL = f"""
SELECT claimid, beneid, provider, claim_type, claimstartdt, claimenddt, inscclaimamtreimbursed, deductibleamtpaid,
       attendingphysician, operatingphysician, patient_age, chronic_condition_count, claim_duration_days, los_days,
       is_fraud, flag_type, risk_score, CAST(fraud_score AS DOUBLE) AS fraud_score
FROM ({SCORED_ROWS_SQL}) s
WHERE fraud_score > 0.5 AND risk_score > 0.5 AND claimid IS NOT NULL AND provider IS NOT NULL
"""
