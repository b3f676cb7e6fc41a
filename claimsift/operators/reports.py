"""Per-rule, per-month and per-provider summaries of the screening layers.

All are single aggregations (partial aggregation before the shuffle), keyed
by small domains (rule, month, provider), except the per-provider profile,
which joins per-provider aggregates: each side is already one row per
provider before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.dates import utc_day
from claimsift.operators.alerts import SELECTED_ALERTS_SQL, alert_condition
from claimsift.operators.curate import CURATED_CLAIMS_SQL, PROVIDER_FRAUD_FLAGS_SQL, UNIFIED_CLAIMS_SQL
from claimsift.operators.rules import (
    ABNORMAL_AMOUNT,
    AMOUNT,
    DUPLICATE_CLAIM,
    FLAGGED_ROWS_SQL,
    HIGH_FREQ_PROVIDER,
)
from claimsift.operators.scoring import HIGH_RISK_SCORE, SCORED_ROWS_SQL


def rule_summary(flagged: DataFrame) -> DataFrame:
    """Per rule: flags with a claim id, mean risk (3 places), mean amount (2 places), providers."""
    return (flagged.groupBy("flag_type")
            .agg(F.count("claimid").alias("flagged_count"),
                 F.round(F.avg("risk_score"), 3).alias("avg_risk_score"),
                 F.round(F.avg(AMOUNT), 2).alias("avg_claim_amt"),
                 F.countDistinct("provider").alias("unique_providers"))
            .orderBy(F.desc("flagged_count"), "flag_type"))


def stage_summary(stage: DataFrame) -> DataFrame:
    """Per rule over the whole staging table: staged rows and mean fraud score (3 places), largest first."""
    return (stage.groupBy("flag_type")
            .agg(F.count(F.lit(1)).alias("stage_count"),
                 F.round(F.avg(F.col("fraud_score").cast("double")), 3).alias("avg_score"))
            .orderBy(F.desc("stage_count"), "flag_type"))


def summary_report(alerts: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per rule over the alerts table: alerts, mean fraud score, mean amount, providers, confirmed fraud.

    With ``approx_rsd`` the provider count is a HyperLogLog++ estimate, which
    a streaming aggregation can maintain (exact distinct counts cannot be).
    """
    providers = (F.approx_count_distinct("provider", approx_rsd) if approx_rsd is not None
                 else F.countDistinct("provider"))
    return (alerts.groupBy("flag_type")
            .agg(F.count(F.lit(1)).alias("flagged_count"),
                 F.round(F.avg(F.col("fraud_score").cast("double")), 3).alias("avg_fraud_score"),
                 F.round(F.avg(AMOUNT), 2).alias("avg_claim_amt"),
                 providers.cast("long").alias("unique_providers"),
                 F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).cast("long").alias("confirmed_fraud_count"))
            .orderBy(F.desc("flagged_count"), "flag_type"))


def monthly_claim_counts(curated: DataFrame) -> DataFrame:
    """Per service month and claim type (the curated layer's partitions): rows, total amount, providers."""
    return (curated.groupBy("claim_year", "claim_month", "claim_type")
            .agg(F.count(F.lit(1)).alias("claim_count"),
                 F.sum(AMOUNT).alias("total_amount"),
                 F.countDistinct("provider").alias("provider_count")))


def monthly_flag_counts(flagged: DataFrame) -> DataFrame:
    """Per service month and rule (the flagged layer's partitions): flags, providers, total amount."""
    return (flagged.groupBy("claim_year", "claim_month", "flag_type")
            .agg(F.count(F.lit(1)).alias("flagged_count"),
                 F.countDistinct("provider").alias("provider_count"),
                 F.sum(AMOUNT).alias("total_amount")))


def flag_label_confusion(flagged: DataFrame) -> DataFrame:
    """Per rule and provider label (1, 0, or NULL when unlabelled): flags and distinct providers."""
    return (flagged.groupBy("flag_type", "is_fraud")
            .agg(F.count(F.lit(1)).alias("flagged_count"),
                 F.countDistinct("provider").alias("provider_count")))


def multi_flag_claims(flagged: DataFrame) -> DataFrame:
    """Claims caught by two or more rules: how many, which (sorted), and the highest risk."""
    return (flagged.where(F.col("claimid").isNotNull())
            .groupBy("claimid")
            .agg(F.any_value("provider").alias("provider"),
                 F.count_distinct("flag_type").cast("int").alias("flag_count"),
                 F.sort_array(F.collect_set("flag_type")).alias("flag_types"),
                 F.max("risk_score").alias("max_risk_score"))
            .where(F.col("flag_count") >= 2)
            .select("claimid", "provider", "flag_count", "flag_types", "max_risk_score"))


def high_risk_count(scored: DataFrame, threshold: float = HIGH_RISK_SCORE) -> DataFrame:
    """One row: scored flags and those with a fraud score strictly above ``threshold``."""
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                      F.count_if(F.col("fraud_score") > F.lit(threshold)).alias("high_risk_rows"))


def is_rule(rule: str) -> F.Column:
    return F.col("flag_type") == F.lit(rule)


def screening_counts(curated: DataFrame, scored: DataFrame) -> DataFrame:
    """Rows at every stage, from curated claims to alerts, one row per stage.

    The flag, score and alert counts come from one aggregation over the
    scored flags (each flag is scored exactly once), the curated count from
    one over the curated claims.
    """
    counts = scored.agg(
        F.count_if(is_rule(DUPLICATE_CLAIM)).alias("duplicate"),
        F.count_if(is_rule(ABNORMAL_AMOUNT)).alias("abnormal"),
        F.count_if(is_rule(HIGH_FREQ_PROVIDER)).alias("high_frequency"),
        F.count(F.lit(1)).alias("flagged"),
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("fraud_score") > F.lit(HIGH_RISK_SCORE)).alias("high_risk"),
        F.count_if(alert_condition()).alias("alerts"),
    )
    stages = ["duplicate", "abnormal", "high_frequency", "flagged", "scored", "high_risk", "alerts"]
    per_stage = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("row_count")) for s in stages
    ])).alias("s")).select("s.stage", "s.row_count")
    curated_count = curated.agg(F.count(F.lit(1)).cast("long").alias("row_count")) \
                           .select(F.lit("curated").alias("stage"), "row_count")
    return curated_count.unionByName(per_stage)


def provider_flag_profile(curated: DataFrame, scored: DataFrame, provider_flags: DataFrame) -> DataFrame:
    """One row per flagged provider: claims, flags per rule, alerts, top fraud score and label."""
    per_provider = (scored.where(F.col("provider").isNotNull())
                    .groupBy("provider")
                    .agg(F.count_if(is_rule(DUPLICATE_CLAIM)).alias("duplicate_flags"),
                         F.count_if(is_rule(ABNORMAL_AMOUNT)).alias("abnormal_flags"),
                         F.count_if(is_rule(HIGH_FREQ_PROVIDER)).alias("high_freq_flags"),
                         F.count_if(alert_condition()).alias("alert_count"),
                         F.max("fraud_score").cast("float").alias("max_fraud_score")))
    claims = (curated.where(F.col("provider").isNotNull())
              .groupBy("provider").agg(F.count(F.lit(1)).alias("claim_count")))
    return (per_provider.join(claims, "provider", "left")
            .join(provider_flags, "provider", "left")
            .select("provider", F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
                    "duplicate_flags", "abnormal_flags", "high_freq_flags", "alert_count",
                    "max_fraud_score", "is_fraud"))


def provider_alert_ranking(selected_alerts: DataFrame, provider_flags: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` providers by alerts, then alerted amount: the investigators' queue.

    Alerts are first reduced to one row per provider; the ranking keeps only
    ``top`` rows (Spark takes the top rows of each partition, then merges),
    so only those rows meet the label table and the final numbering.
    """
    per_provider = (selected_alerts.groupBy("provider")
                    .agg(F.count(F.lit(1)).alias("alert_count"),
                         F.sort_array(F.collect_set("flag_type")).alias("flag_types"),
                         F.sum(AMOUNT).alias("total_alert_amount"),
                         F.max("fraud_score").alias("max_fraud_score")))
    order = [F.desc("alert_count"), F.desc("total_alert_amount"), F.asc("provider")]
    leaders = per_provider.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (F.broadcast(ranked).join(provider_flags, "provider", "left")
            .select("rank", "provider", "alert_count", "flag_types", "total_alert_amount", "max_fraud_score",
                    "is_fraud"))


def physician_flag_profile(scored: DataFrame) -> DataFrame:
    """Per attending physician: flags per rule, alerts, providers billed through, and top fraud score.

    A physician whose claims are flagged across several providers is a lead
    that per-provider views miss.
    """
    return (scored.where(F.col("attendingphysician").isNotNull())
            .groupBy("attendingphysician")
            .agg(F.count(F.lit(1)).alias("flag_count"),
                 F.count_if(is_rule(DUPLICATE_CLAIM)).alias("duplicate_flags"),
                 F.count_if(is_rule(ABNORMAL_AMOUNT)).alias("abnormal_flags"),
                 F.count_if(is_rule(HIGH_FREQ_PROVIDER)).alias("high_freq_flags"),
                 F.count_if(alert_condition()).alias("alert_count"),
                 F.countDistinct("provider").alias("provider_count"),
                 F.max("fraud_score").cast("float").alias("max_fraud_score")))


def late_submission_report(claims: DataFrame, late_days: int = 60) -> DataFrame:
    """Per provider: lines, lines received more than ``late_days`` after service end, their share, worst delay.

    Delays are whole days from the service end date to the UTC arrival
    day; lines without a valid end date are never late.
    """
    delay = F.datediff(utc_day("receivedat"), F.col("claimenddt"))
    return (claims.where(F.col("provider").isNotNull())
            .groupBy("provider")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(delay > F.lit(late_days)).alias("late_lines"),
                 F.max(delay).cast("int").alias("max_days_late"))
            .withColumn("late_share", (F.col("late_lines") / F.col("line_count")).cast("double"))
            .select("provider", "line_count", "late_lines", "late_share", "max_days_late"))


def provider_peer_comparison(curated: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each provider against the providers of the same claim type: how far its mean amount, claims per
    patient and flag rate lie from its peers, in peer standard deviations.

    The flag rate is the share of the provider's lines whose claim id any
    rule flagged.  Per-provider figures are aggregations over the curated
    lines; the peer statistics are one row per claim type (two rows) and
    are broadcast.
    """
    per = (curated.where(F.col("provider").isNotNull())
           .groupBy("provider", "claim_type")
           .agg(F.count(F.lit(1)).alias("claims"), F.countDistinct("beneid").alias("patients"),
                F.avg(AMOUNT).alias("mean_amount")))
    flagged_ids = flagged.where(F.col("claimid").isNotNull()).select("claimid").distinct()
    flags = (curated.where(F.col("provider").isNotNull())
             .join(flagged_ids, "claimid", "left_semi")
             .groupBy("provider", "claim_type").agg(F.count(F.lit(1)).alias("flagged_lines")))
    providers = (per.join(flags, ["provider", "claim_type"], "left")
                 .withColumn("claims_per_patient", F.try_divide(F.col("claims"), F.col("patients")).cast("double"))
                 .withColumn("flag_rate", (F.coalesce("flagged_lines", F.lit(0)) / F.col("claims")).cast("double")))
    metrics = ["mean_amount", "claims_per_patient", "flag_rate"]
    peers = providers.groupBy("claim_type").agg(
        *[F.avg(m).alias(f"peer_{m}") for m in metrics], *[F.stddev_samp(m).alias(f"peer_sd_{m}") for m in metrics])
    compared = providers.join(F.broadcast(peers), "claim_type")
    return compared.select(
        "provider", "claim_type", "claims", "patients", "mean_amount", "claims_per_patient", "flag_rate",
        *[F.try_divide(F.col(m) - F.col(f"peer_{m}"), F.col(f"peer_sd_{m}")).cast("double").alias(f"z_{m}")
          for m in metrics])


def model_drift_by_month(scored_versions: DataFrame, min_fraud: float = 0.5) -> DataFrame:
    """Per service month and model version: flags scored, mean fraud score and share above ``min_fraud``."""
    return (scored_versions.groupBy("claim_year", "claim_month", "model_id")
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.avg(F.col("fraud_score").cast("double")).alias("mean_fraud_score"),
                 F.avg(F.when(F.col("fraud_score") > F.lit(min_fraud), 1.0).otherwise(0.0)).alias("alert_share")))


def alert_latency(first_alerts: DataFrame, curated: DataFrame) -> DataFrame:
    """Per rule: alerts, and days from a claim's first arrival and from its service end to its first alert.

    The median is Spark's approximate percentile (relative error 1/10000).
    """
    claims = (curated.where(F.col("claimid").isNotNull())
              .groupBy("claimid")
              .agg(F.min(utc_day("receivedat")).alias("first_arrival"), F.min("claimenddt").alias("claimenddt")))
    timed = (first_alerts.join(claims, "claimid", "inner")
             .withColumn("from_arrival", F.datediff("first_alert_day", "first_arrival"))
             .withColumn("from_service_end", F.datediff("first_alert_day", "claimenddt")))
    return (timed.groupBy("flag_type")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.avg("from_arrival").alias("avg_days_from_arrival"),
                 F.percentile_approx("from_arrival", 0.5, 10000).cast("int").alias("median_days_from_arrival"),
                 F.max("from_arrival").cast("int").alias("max_days_from_arrival"),
                 F.avg("from_service_end").alias("avg_days_from_service_end")))


# --- Expected-result SQL (DuckDB) over the raw tables. ---

RULE_SUMMARY_SQL = f"""
SELECT flag_type, COUNT(claimid) AS flagged_count, ROUND(AVG(risk_score), 3) AS avg_risk_score,
       ROUND(AVG(inscclaimamtreimbursed), 2) AS avg_claim_amt, COUNT(DISTINCT provider) AS unique_providers
FROM ({FLAGGED_ROWS_SQL}) f GROUP BY flag_type ORDER BY flagged_count DESC
"""

MONTHLY_FLAG_COUNTS_SQL = f"""
SELECT claim_year, claim_month, flag_type, COUNT(*) AS flagged_count, COUNT(DISTINCT provider) AS provider_count,
       SUM(inscclaimamtreimbursed) AS total_amount
FROM ({FLAGGED_ROWS_SQL}) f GROUP BY claim_year, claim_month, flag_type
"""

FLAG_LABEL_CONFUSION_SQL = f"""
SELECT flag_type, is_fraud, COUNT(*) AS flagged_count, COUNT(DISTINCT provider) AS provider_count
FROM ({FLAGGED_ROWS_SQL}) f GROUP BY flag_type, is_fraud
"""

MULTI_FLAG_CLAIMS_SQL = f"""
SELECT claimid, ANY_VALUE(provider) AS provider, CAST(COUNT(DISTINCT flag_type) AS INTEGER) AS flag_count,
       list_sort(list(DISTINCT flag_type)) AS flag_types, MAX(risk_score) AS max_risk_score
FROM ({FLAGGED_ROWS_SQL}) f WHERE claimid IS NOT NULL GROUP BY claimid HAVING COUNT(DISTINCT flag_type) >= 2
"""

# Summary of alerts as one run stages and promotes them (every selected alert is promoted once).
SUMMARY_REPORT_SQL = f"""
SELECT flag_type, COUNT(*) AS flagged_count, ROUND(AVG(fraud_score), 3) AS avg_fraud_score,
       ROUND(AVG(inscclaimamtreimbursed), 2) AS avg_claim_amt, COUNT(DISTINCT provider) AS unique_providers,
       SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS confirmed_fraud_count
FROM ({SELECTED_ALERTS_SQL}) a GROUP BY flag_type ORDER BY flagged_count DESC
"""

STAGE_SUMMARY_SQL = f"""
SELECT flag_type, COUNT(*) AS stage_count, ROUND(AVG(fraud_score), 3) AS avg_score
FROM ({SELECTED_ALERTS_SQL}) a GROUP BY flag_type ORDER BY stage_count DESC
"""

SCREENING_COUNTS_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL})
SELECT 'curated' AS stage, COUNT(*) AS row_count FROM ({CURATED_CLAIMS_SQL}) c
UNION ALL SELECT 'duplicate', COUNT(*) FILTER (WHERE flag_type = 'DUPLICATE_CLAIM') FROM s
UNION ALL SELECT 'abnormal', COUNT(*) FILTER (WHERE flag_type = 'ABNORMAL_AMOUNT') FROM s
UNION ALL SELECT 'high_frequency', COUNT(*) FILTER (WHERE flag_type = 'HIGH_FREQ_PROVIDER') FROM s
UNION ALL SELECT 'flagged', COUNT(*) FROM s
UNION ALL SELECT 'scored', COUNT(*) FROM s
UNION ALL SELECT 'high_risk', COUNT(*) FILTER (WHERE fraud_score > 0.7) FROM s
UNION ALL SELECT 'alerts', COUNT(*) FILTER (WHERE fraud_score > 0.5 AND risk_score > 0.5
                                          AND claimid IS NOT NULL AND provider IS NOT NULL) FROM s
"""

PROVIDER_FLAG_PROFILE_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
p AS (SELECT provider,
             COUNT(*) FILTER (WHERE flag_type = 'DUPLICATE_CLAIM') AS duplicate_flags,
             COUNT(*) FILTER (WHERE flag_type = 'ABNORMAL_AMOUNT') AS abnormal_flags,
             COUNT(*) FILTER (WHERE flag_type = 'HIGH_FREQ_PROVIDER') AS high_freq_flags,
             COUNT(*) FILTER (WHERE fraud_score > 0.5 AND risk_score > 0.5 AND claimid IS NOT NULL) AS alert_count,
             MAX(fraud_score) AS max_fraud_score
      FROM s WHERE provider IS NOT NULL GROUP BY provider),
c AS (SELECT provider, COUNT(*) AS claim_count FROM ({CURATED_CLAIMS_SQL}) x
      WHERE provider IS NOT NULL GROUP BY provider),
l AS ({PROVIDER_FRAUD_FLAGS_SQL})
SELECT p.provider, COALESCE(c.claim_count, 0) AS claim_count, p.duplicate_flags, p.abnormal_flags,
       p.high_freq_flags, p.alert_count, p.max_fraud_score, l.is_fraud
FROM p LEFT JOIN c USING (provider) LEFT JOIN l USING (provider)
"""

# Per-rule running totals of promoted alerts (unrounded mean fraud score).
RULE_COUNTS_SQL = f"""
SELECT flag_type, COUNT(*) AS flagged_count, AVG(fraud_score) AS avg_fraud_score,
       SUM(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS confirmed_fraud_count
FROM ({SELECTED_ALERTS_SQL}) a GROUP BY flag_type
"""

PROVIDER_ALERT_RANKING_SQL = f"""
WITH p AS (SELECT provider, COUNT(*) AS alert_count, list_sort(list(DISTINCT flag_type)) AS flag_types,
                  SUM(inscclaimamtreimbursed) AS total_alert_amount, MAX(fraud_score) AS max_fraud_score
           FROM ({SELECTED_ALERTS_SQL}) a GROUP BY provider),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY alert_count DESC, total_alert_amount DESC, provider) AS INTEGER)
                AS rank FROM p)
SELECT r.rank, r.provider, r.alert_count, r.flag_types, r.total_alert_amount, CAST(r.max_fraud_score AS DOUBLE)
       AS max_fraud_score, l.is_fraud
FROM r LEFT JOIN ({PROVIDER_FRAUD_FLAGS_SQL}) l USING (provider) WHERE r.rank <= 20
"""

PHYSICIAN_FLAG_PROFILE_SQL = f"""
SELECT attendingphysician, COUNT(*) AS flag_count,
       COUNT(*) FILTER (WHERE flag_type = 'DUPLICATE_CLAIM') AS duplicate_flags,
       COUNT(*) FILTER (WHERE flag_type = 'ABNORMAL_AMOUNT') AS abnormal_flags,
       COUNT(*) FILTER (WHERE flag_type = 'HIGH_FREQ_PROVIDER') AS high_freq_flags,
       COUNT(*) FILTER (WHERE fraud_score > 0.5 AND risk_score > 0.5 AND claimid IS NOT NULL
                          AND provider IS NOT NULL) AS alert_count,
       COUNT(DISTINCT provider) AS provider_count, MAX(fraud_score) AS max_fraud_score
FROM ({SCORED_ROWS_SQL}) s WHERE attendingphysician IS NOT NULL GROUP BY attendingphysician
"""

LATE_SUBMISSION_REPORT_SQL = f"""
SELECT provider, COUNT(*) AS line_count,
       COUNT(*) FILTER (WHERE CAST(receivedat AT TIME ZONE 'UTC' AS DATE) - claimenddt > 60) AS late_lines,
       COUNT(*) FILTER (WHERE CAST(receivedat AT TIME ZONE 'UTC' AS DATE) - claimenddt > 60) / COUNT(*) AS late_share,
       CAST(MAX(CAST(receivedat AT TIME ZONE 'UTC' AS DATE) - claimenddt) AS INTEGER) AS max_days_late
FROM ({UNIFIED_CLAIMS_SQL}) u WHERE provider IS NOT NULL GROUP BY provider
"""

PROVIDER_PEER_COMPARISON_SQL = f"""
WITH per AS (SELECT provider, claim_type, COUNT(*) AS claims, COUNT(DISTINCT beneid) AS patients,
                    AVG(inscclaimamtreimbursed) AS mean_amount
             FROM ({CURATED_CLAIMS_SQL}) c WHERE provider IS NOT NULL GROUP BY provider, claim_type),
fl AS (SELECT provider, claim_type, COUNT(*) AS flagged_lines
       FROM ({CURATED_CLAIMS_SQL}) c
       WHERE provider IS NOT NULL
         AND claimid IN (SELECT claimid FROM ({FLAGGED_ROWS_SQL}) f WHERE claimid IS NOT NULL)
       GROUP BY provider, claim_type),
p AS (SELECT per.*, CAST(claims AS DOUBLE) / NULLIF(patients, 0) AS claims_per_patient,
             CAST(COALESCE(fl.flagged_lines, 0) AS DOUBLE) / claims AS flag_rate
      FROM per LEFT JOIN fl USING (provider, claim_type)),
peers AS (SELECT claim_type, AVG(mean_amount) AS pm, STDDEV_SAMP(mean_amount) AS sm,
                 AVG(claims_per_patient) AS pc, STDDEV_SAMP(claims_per_patient) AS sc,
                 AVG(flag_rate) AS pf, STDDEV_SAMP(flag_rate) AS sf FROM p GROUP BY claim_type)
SELECT provider, claim_type, claims, patients, mean_amount, claims_per_patient, flag_rate,
       (mean_amount - pm) / NULLIF(sm, 0) AS z_mean_amount,
       (claims_per_patient - pc) / NULLIF(sc, 0) AS z_claims_per_patient,
       (flag_rate - pf) / NULLIF(sf, 0) AS z_flag_rate
FROM p JOIN peers USING (claim_type)
"""
