"""One entry point per screening job or analysis, each taking a session and the folder of input tables.

The folder holds the raw tables as Parquet (``outpatient_claims``,
``inpatient_claims``, ``beneficiaries``, ``provider_labels``,
``fraud_model_nodes``, and for some jobs ``label_decisions``, ``providers``,
``claim_procedures`` and ``procedures``).  Jobs that write layers, staging, alerts or stream
checkpoints do so in a fresh run folder under the session's shared folder
(see :mod:`claimsift.config`) and return what they wrote, read back from
storage.  Analyses return lazy DataFrames that Spark plans as a whole; those
that read a layer several times take a ``workspace`` whose layers exist already,
and write their own only without one.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import schemas

from claimsift.config import new_run_dir
from claimsift.operators import curate as curate_ops
from claimsift.functions.trees import load_ensemble
from claimsift.operators import backtest, evaluation, explain, implausible, limits, procedures, replay, reports, rings, rules, stays, surges, training
from claimsift.operators import quality as quality_ops
from claimsift.operators import scoring as scoring_ops
from claimsift.operators.alerts import append_stage, read_stage
from claimsift.operators.alerts import select_alerts as select_alert_rows
from claimsift.operators.scoring import fill_features, with_fraud_score
from claimsift.plans.screening import ScreeningLayers, Workspace, daily_screening as run_daily
from claimsift.plans.screening import run_curate, run_flag, run_load, run_promote, run_score
from claimsift.sources.feeds import ClaimTables
from claimsift.sources.layers import read_curated, read_flagged, read_layer, read_scored
from claimsift.streaming import amounts, detect, ingest, promote
from claimsift.streaming.promote import read_alerts


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    return curate_ops.curated_from_tables(spark, ClaimTables(folder))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    """All flags as one lazy plan, for analyses that read them once."""
    return rules.flag_claims(_curated(spark, folder), counted=unified_claims(spark, folder))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    """All flags scored with the latest model version, as one lazy plan."""
    return scoring_ops.score_flags(_flagged(spark, folder), ClaimTables(folder).model_nodes_df(spark))


def _layers(spark: SparkSession, folder: str, label: str, gate: bool = False,
            workspace: Workspace | None = None) -> ScreeningLayers:
    """Layers for analyses that read them more than once: those of ``workspace`` if given, else written afresh."""
    return ScreeningLayers(spark, ClaimTables(folder), workspace or Workspace(new_run_dir(spark, label)), gate=gate,
                           written=workspace is not None)


# --- Inputs and curation ------------------------------------------------------------------------

def unified_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Both claim feeds under declared types, aligned into one claim table."""
    return curate_ops.unified_from_tables(spark, ClaimTables(folder))


def encode_provider_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Provider fraud label text as a 0/1 flag, one row per provider."""
    return curate_ops.encode_provider_labels(ClaimTables(folder).labels_df(spark))


def beneficiary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: parsed dates, chronic condition count and deceased flag."""
    return curate_ops.beneficiary_profile(ClaimTables(folder).beneficiaries_df(spark))


def curate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, gate on quality, overwrite the curated layer; return the layer as written."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "curate_claims"))
    run_curate(spark, tables, ws)
    return read_curated(spark, ws.curated)


def quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of curated claims with a NULL claim id, NULL provider or negative amount."""
    return quality_ops.quality_rates(unified_claims(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The three quality checks against the 2% limit; evaluation fails naming any failed check."""
    return quality_ops.quality_checks(quality_rates(spark, folder))


def monthly_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated claims, amounts and providers per service month and claim type."""
    return reports.monthly_claim_counts(unified_claims(spark, folder).withColumns({
        "claim_year": F.year("claimstartdt"), "claim_month": F.month("claimstartdt")}))


# --- Rules --------------------------------------------------------------------------------------

def quarantine_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feeds' faulty lines, with reasons, to a quarantine table; return it."""
    tables, path = ClaimTables(folder), f"{new_run_dir(spark, 'quarantine')}/claim_lines"
    faulty = implausible.faulty_lines(tables.outpatient_df(spark), tables.inpatient_df(spark))
    faulty.write.parquet(path)
    return spark.read.schema(faulty.schema).parquet(path)


def screen_impossible_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims for services after the patient's death or during a stay in another provider's hospital."""
    profile = curate_ops.beneficiary_profile(ClaimTables(folder).beneficiaries_df(spark))
    return implausible.impossible_claims(unified_claims(spark, folder), profile)


def recover_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, the money to claim back for repeated claims and impossible services."""
    return implausible.recoverable_payments(unified_claims(spark, folder), screen_impossible_claims(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of curated claims sharing provider, patient, amount and start date, billed more than once."""
    return rules.duplicate_groups(unified_claims(spark, folder))


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every curated claim in a duplicate group, flagged DUPLICATE_CLAIM once per claim id."""
    return rules.flag_duplicates(unified_claims(spark, folder))


def amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim type: rows, mean amount and its sample standard deviation over all history."""
    return rules.amount_stats(unified_claims(spark, folder))


def flag_abnormal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Claims more than three deviations from their type's mean amount, flagged ABNORMAL_AMOUNT."""
    return rules.flag_abnormal_amounts(unified_claims(spark, folder))


def provider_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, the fixed 30-day windows holding more than 50 claims."""
    return rules.provider_windows(unified_claims(spark, folder))


def approx_provider_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Busy windows with a HyperLogLog++ patient count (2% relative standard deviation)."""
    return rules.provider_windows(unified_claims(spark, folder), approx_rsd=0.02)


def flag_high_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """All claims of providers with a busy fixed window, flagged HIGH_FREQ_PROVIDER."""
    return rules.flag_high_frequency(unified_claims(spark, folder))


def flag_high_frequency_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """All claims of providers with more than 50 claims in any 30 consecutive days."""
    return rules.flag_high_frequency_rolling(unified_claims(spark, folder))


def rolling_only_busy_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Providers busy over some 30 consecutive days but in no fixed window."""
    return rules.rolling_only_busy_providers(unified_claims(spark, folder))


def flag_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curate (gated), flag, overwrite the flagged layer; return the layer as written."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "flag_claims"))
    run_curate(spark, tables, ws)
    run_flag(spark, ws)
    return read_flagged(spark, ws.flagged)


def flag_claims_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """All three rules with the rolling 30-day reading of the high-frequency rule, one row per claim and rule."""
    return rules.flag_claims(_curated(spark, folder), rolling=True, counted=unified_claims(spark, folder))


def rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule over the flagged layer: flags, mean risk, mean amount and providers."""
    return reports.rule_summary(_flagged(spark, folder))


def multi_flag_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims caught by two or more rules, with their rules and highest risk."""
    return reports.multi_flag_claims(_flagged(spark, folder))


def monthly_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flags, providers and amounts per service month and rule."""
    return reports.monthly_flag_counts(_flagged(spark, folder))


def flag_label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, flags and providers by provider fraud label (1, 0 or unlabelled)."""
    return reports.flag_label_confusion(_flagged(spark, folder))


# --- Scoring and alerts -------------------------------------------------------------------------

def score_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, flag, score with the latest model version, overwrite the scored layer; return it."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "score_flags"))
    run_curate(spark, tables, ws)
    run_flag(spark, ws)
    run_score(spark, tables, ws)
    return read_scored(spark, ws.scored)


def high_risk_count(spark: SparkSession, folder: str) -> DataFrame:
    """Scored flags, and those with a fraud score above 0.7."""
    return reports.high_risk_count(_scored(spark, folder))


def select_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored flags passing both score thresholds, shaped as staging rows; claims must pass the quality gate."""
    quality_ops.enforce_quality_gate(unified_claims(spark, folder))
    return select_alert_rows(_scored(spark, folder))


def screening_counts(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Rows at every stage, from curated claims to alerts."""
    layers = _layers(spark, folder, "screening_counts", workspace=workspace)
    scored = layers.scored()
    return reports.screening_counts(layers.curated(), scored)


def provider_flag_profile(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Per flagged provider: claims, flags per rule, alerts, top fraud score and label."""
    layers = _layers(spark, folder, "provider_flag_profile", workspace=workspace)
    scored = layers.scored()
    labels = curate_ops.encode_provider_labels(ClaimTables(folder).labels_df(spark))
    return reports.provider_flag_profile(layers.curated(), scored, labels)


def evaluate_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model version: labelled rows scored, fraud rows and exact ROC AUC."""
    tables = ClaimTables(folder)
    return evaluation.evaluate_model_versions(_curated(spark, folder), tables.model_nodes_df(spark))


def load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Screen up to staging into an empty staging table; return the staging table."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "load_alerts"))
    run_curate(spark, tables, ws)
    run_flag(spark, ws)
    run_score(spark, tables, ws)
    run_load(spark, ws)
    return read_stage(spark, ws.stage)


def stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Screen into an empty staging table, then read back per-rule staged count and mean score."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "stage_summary"))
    run_curate(spark, tables, ws)
    run_flag(spark, ws)
    run_score(spark, tables, ws)
    run_load(spark, ws)
    return reports.stage_summary(read_stage(spark, ws.stage))


def upsert_stage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the selected alerts twice into an empty staging table; the second load adds nothing."""
    layers = _layers(spark, folder, "upsert_stage_alerts", gate=True)
    selected = select_alert_rows(layers.scored())
    append_stage(spark, selected, layers.ws.stage, skip_existing=True)
    append_stage(spark, selected, layers.ws.stage, skip_existing=True)
    return read_stage(spark, layers.ws.stage)


def promote_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Screen, stage, then promote staged alerts on demand; return the alerts table."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "promote_alerts"))
    run_curate(spark, tables, ws)
    run_flag(spark, ws)
    run_score(spark, tables, ws)
    run_load(spark, ws)
    run_promote(spark, ws)
    return read_alerts(spark, ws.alerts)


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Screen and promote into empty tables, then report the alerts table by rule."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "summary_report"))
    return run_daily(spark, tables, ws)


def daily_screening(spark: SparkSession, folder: str) -> DataFrame:
    """The whole screening once into empty staging and alerts tables; the per-rule report."""
    return run_daily(spark, ClaimTables(folder), Workspace(new_run_dir(spark, "daily_screening")))


def resume_screening_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after staging, restarted, then run again in full: the report equals one clean run."""
    tables = ClaimTables(folder)
    ws = Workspace(new_run_dir(spark, "resume_screening"))
    run_daily(spark, tables, ws, stop_after="load")
    run_daily(spark, tables, ws)
    return run_daily(spark, tables, ws)


# --- Streaming ----------------------------------------------------------------------------------

def ingest_new_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Land every arrived line of both feeds once, on demand; return the landed table."""
    root = new_run_dir(spark, "ingest_new_claims")
    query = ingest.ingest_new_claims(spark, ClaimTables(folder), f"{root}/landed", f"{root}/_checkpoints/landed")
    query.awaitTermination()
    return read_layer(spark, f"{root}/landed", schemas.UNIFIED_CLAIMS)


def stream_curate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curate arriving lines into the curated layer, reporting quality per batch; return the layer."""
    root = new_run_dir(spark, "stream_curate_claims")
    query = ingest.stream_curate_claims(spark, ClaimTables(folder), f"{root}/curated", f"{root}/_checkpoints/curated")
    query.awaitTermination()
    ingest.batch_quality(query)
    return read_curated(spark, f"{root}/curated")


def stream_flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate claims as lines arrive; return the flags after both feeds are consumed."""
    root = new_run_dir(spark, "stream_flag_duplicates")
    tables = ClaimTables(folder)
    for query in detect.run_duplicate_detection(lambda: ingest.arriving_claims(spark, tables), root):
        query.awaitTermination()
    return detect.read_duplicate_flags(spark, root)


def stream_provider_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-window counts from arriving lines; return the busy windows after both feeds are consumed."""
    root = new_run_dir(spark, "stream_provider_windows")
    tables = ClaimTables(folder)
    for query in detect.run_window_tracking(spark, lambda: ingest.arriving_claims(spark, tables), root):
        query.awaitTermination()
    return detect.read_busy_windows(spark, root).drop("first_busy_batch")


def stream_abnormal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep abnormal-amount flags from arriving lines, withdrawing those that no longer hold; return the flags after both feeds are consumed."""
    root = new_run_dir(spark, "stream_abnormal_amounts")
    amounts.track_abnormal_amounts(ingest.arriving_claims(spark, ClaimTables(folder)), root).awaitTermination()
    return amounts.read_abnormal_amounts(spark, root)


def _promoted_alerts_stream(spark: SparkSession, folder: str, label: str) -> tuple[str, DataFrame]:
    ws = Workspace(new_run_dir(spark, label))
    run_daily(spark, ClaimTables(folder), ws)
    return ws.root, spark.readStream.schema(schemas.PROMOTED_ALERTS).parquet(ws.alerts)


def stream_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-rule alert totals kept from the stream of promoted alerts."""
    root, alerts_stream = _promoted_alerts_stream(spark, folder, "stream_rule_counts")
    query = promote.write_totals(promote.running_rule_totals(alerts_stream), f"{root}/rule_totals",
                                 f"{root}/_checkpoints/rule_totals")
    query.awaitTermination()
    totals = promote.read_latest_totals(spark, f"{root}/rule_totals")
    return totals.select("flag_type", F.col("flagged_count").cast("long"),
                         (F.col("fraud_score_sum") / F.col("flagged_count")).alias("avg_fraud_score"),
                         F.col("confirmed_fraud_count").cast("long"))


def approx_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-rule alert report kept from the alerts stream, with a HyperLogLog++ provider count."""
    root, alerts_stream = _promoted_alerts_stream(spark, folder, "approx_summary_report")
    query = promote.write_totals(promote.running_rule_totals(alerts_stream, approx_rsd=0.02),
                                 f"{root}/report_totals", f"{root}/_checkpoints/report_totals")
    query.awaitTermination()
    totals = promote.read_latest_totals(spark, f"{root}/report_totals")
    return (totals.select("flag_type", F.col("flagged_count").cast("long"),
                          F.round(F.col("fraud_score_sum") / F.col("flagged_count"), 3).alias("avg_fraud_score"),
                          F.round(F.col("amount_sum") / F.col("flagged_count"), 2).alias("avg_claim_amt"),
                          F.col("unique_providers").cast("long"),
                          F.col("confirmed_fraud_count").cast("long"))
            .orderBy(F.desc("flagged_count"), "flag_type"))


# --- Model training -----------------------------------------------------------------------------

def train_fraud_model(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Train on labelled curated claims split by provider, save the model; return held-out rows scored."""
    layers = _layers(spark, folder, "train_fraud_model", workspace=workspace)
    held_out, _ = training.train_and_evaluate(layers.curated(), f"{new_run_dir(spark, 'fraud_model')}/model")
    return held_out


def score_with_trained_model(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Score every flag with the model trained and saved by :func:`train_fraud_model`, reloaded from storage."""
    layers = _layers(spark, folder, "score_with_trained_model", workspace=workspace)
    model_path = f"{new_run_dir(spark, 'fraud_model')}/model"
    training.train_and_evaluate(layers.curated(), model_path)
    model = PipelineModel.load(model_path)
    flagged = fill_features(layers.flagged())
    return training.score_with_model(model, flagged).select(
        "claimid", "flag_type", "provider", *schemas.MODEL_FEATURES, "fraud_score")


def backtest_fraud_model(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Claims scored by models retrained each half-year on the labels of their day, for providers judged only later."""
    layers = _layers(spark, folder, "backtest_fraud_model", workspace=workspace)
    scored = backtest.backtest(layers.curated(), ClaimTables(folder).label_decisions_df(spark))
    return scored.drop("training_lines")


def backtest_report(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Per half-year, what its model learned from and how well it told later fraud from the rest."""
    layers = _layers(spark, folder, "backtest_report", workspace=workspace)
    return backtest.backtest_report(backtest.backtest(layers.curated(), ClaimTables(folder).label_decisions_df(spark)))


# --- Replay -------------------------------------------------------------------------------------

def replay_daily_alerts(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """For every alert the daily screening would raise on some arrival day, the first such day and its score."""
    tables = ClaimTables(folder)
    curated = _layers(spark, folder, "replay_daily_alerts", workspace=workspace).curated()
    ensemble = load_ensemble(tables.model_nodes_df(spark))
    return replay.first_alert_days(curated, lambda rows: with_fraud_score(fill_features(rows), ensemble))


# --- Investigation and monitoring ---------------------------------------------------------------

def find_provider_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Providers tied together by shared owners or payee accounts, with each ring's known fraud and billed money."""
    tables = ClaimTables(folder)
    labels = curate_ops.encode_provider_labels(tables.labels_df(spark))
    return rings.provider_rings(tables.providers_df(spark), labels, unified_claims(spark, folder))


def find_overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of claims for hospital stays of one patient that share nights."""
    return stays.overlapping_stays(unified_claims(spark, folder))


def find_unbundled_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures billed apart though a wider one, billed for the same patient and day, includes them."""
    tables = ClaimTables(folder)
    return procedures.unbundled_procedures(unified_claims(spark, folder), tables.claim_procedures_df(spark), tables.procedures_df(spark))


def find_impossible_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a physician was billed for more than 24 hours of work."""
    tables = ClaimTables(folder)
    return procedures.impossible_days(unified_claims(spark, folder), tables.claim_procedures_df(spark), tables.procedures_df(spark))


def find_billing_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, the period in which its billing rose most above its usual rate."""
    return surges.billing_surges(unified_claims(spark, folder))


def amount_limits_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of the amounts of each service month; return the monthly limits that follow from them."""
    path = f"{new_run_dir(spark, 'amount_limits')}/summaries"
    limits.append_summaries(limits.summarise_amounts(unified_claims(spark, folder), ClaimTables(folder).providers_df(spark)), path)
    return limits.amount_limits(limits.read_summaries(spark, path))


def explain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """For every alert and feature, the score that the alert would get if the feature were typical."""
    ensemble = load_ensemble(ClaimTables(folder).model_nodes_df(spark))
    return explain.explain_alerts(select_alerts(spark, folder), _curated(spark, folder), ensemble)


def provider_alert_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 providers with the most alerts (then the largest alerted amount), with their label."""
    labels = curate_ops.encode_provider_labels(ClaimTables(folder).labels_df(spark))
    return reports.provider_alert_ranking(select_alert_rows(_scored(spark, folder)), labels)


def physician_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per attending physician: flags per rule, alerts, providers and top fraud score."""
    return reports.physician_flag_profile(_scored(spark, folder))


def provider_peer_comparison(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Each provider against the providers of its claim type: mean amount, claims per patient, flag rate."""
    layers = _layers(spark, folder, "provider_peer_comparison", workspace=workspace)
    flagged = layers.flagged()
    return reports.provider_peer_comparison(layers.curated(), flagged)


def late_submission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: lines received more than 60 days after service end, their share and the worst delay."""
    return reports.late_submission_report(unified_claims(spark, folder))


def model_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per service month and stored model version: mean fraud score and alert share of the flagged claims."""
    tables = ClaimTables(folder)
    flagged = _flagged(spark, folder)
    return reports.model_drift_by_month(scoring_ops.score_all_versions(flagged, tables.model_nodes_df(spark)))


def alert_latency(spark: SparkSession, folder: str, workspace: Workspace | None = None) -> DataFrame:
    """Per rule: how many days after a claim's arrival and service end its first alert would be raised."""
    tables = ClaimTables(folder)
    curated = _layers(spark, folder, "alert_latency", workspace=workspace).curated()
    ensemble = load_ensemble(tables.model_nodes_df(spark))
    first = replay.first_alert_days(curated, lambda rows: with_fraud_score(fill_features(rows), ensemble))
    return reports.alert_latency(first, curated)
