"""Alert selection, idempotent staging, promotion across restarts, and the screening run."""

from __future__ import annotations

import datetime as dt

import pytest

from claimsift import schemas
from claimsift.operators import alerts, reports
from claimsift.plans import jobs
from claimsift.operators.quality import QualityGateError
from claimsift.operators.scoring import score_flags
from claimsift.plans.screening import Workspace, daily_screening, run_flag, run_load
from claimsift.sources.layers import write_curated, write_scored
from claimsift.sources.feeds import ClaimTables
from claimsift.streaming.promote import promote_alerts, read_alerts, stage_changes
from tests.conftest import assert_matches_sql, duck_over

NOW = dt.datetime(2024, 6, 1, 9, 0, 0)


def scored_rows(spark, data):
    """Scored flag rows from (claimid, provider, flag_type, risk, fraud); other columns filled simply."""
    out = []
    for cid, provider, flag, risk, fraud in data:
        row = dict.fromkeys(schemas.SCORED_CLAIMS.fieldNames())
        row.update(claimid=cid, provider=provider, beneid="B1", claim_type="OUTPATIENT", flag_type=flag,
                   flag_description="d", risk_score=risk, fraud_score=fraud, flagged_at=NOW, scored_at=NOW,
                   inscclaimamtreimbursed=100.0, is_fraud=1, claim_year=2024, claim_month=1)
        out.append(tuple(row[n] for n in schemas.SCORED_CLAIMS.fieldNames()))
    return spark.createDataFrame(out, schemas.SCORED_CLAIMS)


def test_alert_thresholds_are_strict_and_need_ids(spark):
    df = scored_rows(spark, [("A", "P", "R", 0.7, 0.6), ("B", "P", "R", 0.5, 0.9), ("C", "P", "R", 0.9, 0.5),
                             (None, "P", "R", 0.9, 0.9), ("E", None, "R", 0.9, 0.9), ("F", "P", "R", 0.51, 0.51)])
    got = sorted(r["claimid"] for r in alerts.select_alerts(df).collect())
    assert got == ["A", "F"]
    assert alerts.select_alerts(df).schema == schemas.SELECTED_ALERTS


def test_staging_skips_staged_pairs_and_keeps_first_scores(spark, scratch):
    stage = f"{scratch}/stage"
    first = alerts.select_alerts(scored_rows(spark, [("A", "P", "R", 0.7, 0.6), ("B", "P", "R", 0.7, 0.8)]))
    alerts.append_stage(spark, first, stage)
    alerts.append_stage(spark, first, stage)
    again = alerts.select_alerts(scored_rows(spark, [("A", "P", "R", 0.7, 0.99), ("C", "P", "R", 0.7, 0.7)]))
    alerts.append_stage(spark, again, stage)
    got = {r["claimid"]: r["fraud_score"] for r in alerts.read_stage(spark, stage).collect()}
    assert got == {"A": 0.6000000238418579, "B": 0.800000011920929, "C": 0.699999988079071}
    alerts.append_stage(spark, first, stage, skip_existing=False)
    assert alerts.read_stage(spark, stage).count() == 5


def test_promotion_delivers_each_staged_row_once_across_runs(spark, scratch):
    stage, dest, ck = f"{scratch}/stage", f"{scratch}/alerts", f"{scratch}/ck"

    def promote():
        promote_alerts(stage_changes(spark, stage), dest, ck, on_demand=True).awaitTermination()
        return read_alerts(spark, dest).count()

    batch1 = alerts.select_alerts(scored_rows(spark, [(f"A{i}", "P", "R", 0.7, 0.9) for i in range(5)]))
    alerts.append_stage(spark, batch1, stage)
    assert promote() == 5
    batch2 = alerts.select_alerts(scored_rows(spark, [(f"B{i}", "P", "R", 0.7, 0.9) for i in range(5)]))
    alerts.append_stage(spark, batch2, stage)
    assert promote() == 10
    assert promote() == 10


def test_promotion_does_not_recheck_risk(spark, scratch):
    stage, dest, ck = f"{scratch}/stage", f"{scratch}/alerts", f"{scratch}/ck"
    rows = scored_rows(spark, [("A", "P", "R", 0.3, 0.6), ("B", "P", "R", 0.9, 0.4)])
    alerts.append_stage(spark, alerts.select_alerts(rows.where("true")).unionByName(
        rows.select(*schemas.SELECTED_ALERTS.fieldNames()).where("claimid = 'A'")), stage)
    promote_alerts(stage_changes(spark, stage), dest, ck, on_demand=True).awaitTermination()
    assert [r["claimid"] for r in read_alerts(spark, dest).collect()] == ["A"]


def test_daily_screening_matches_duckdb_sql_and_survives_reruns(spark, sf001, scratch):
    con = duck_over(sf001)
    ws = Workspace(f"{scratch}/ws")
    tables = ClaimTables(sf001)
    daily_screening(spark, tables, ws, stop_after="load")
    daily_screening(spark, tables, ws, stop_after="promote")
    report = daily_screening(spark, tables, ws)
    assert_matches_sql(report, con, reports.SUMMARY_REPORT_SQL)
    promoted = read_alerts(spark, ws.alerts)
    assert promoted.count() == promoted.select("claimid", "flag_type").distinct().count()
    assert_matches_sql(reports.stage_summary(alerts.read_stage(spark, ws.stage)), con, reports.STAGE_SUMMARY_SQL)


def test_reports_match_duckdb_sql(spark, sf001):
    con = duck_over(sf001)
    assert_matches_sql(jobs.screening_counts(spark, sf001), con, reports.SCREENING_COUNTS_SQL)
    assert_matches_sql(jobs.multi_flag_claims(spark, sf001), con, reports.MULTI_FLAG_CLAIMS_SQL)


def test_flag_and_load_stages_refuse_empty_input(spark, scratch):
    ws = Workspace(f"{scratch}/empty")
    write_curated(spark.createDataFrame([], schemas.CURATED_CLAIMS), ws.curated)
    with pytest.raises(QualityGateError, match="no claim was flagged"):
        run_flag(spark, ws)
    write_scored(scored_rows(spark, [("A", "P", "R", 0.5, 0.9)]), ws.scored)
    with pytest.raises(QualityGateError):
        run_load(spark, ws)
    assert alerts.read_stage(spark, ws.stage).count() == 0


def test_build_alerts_scores_and_selects_in_one_plan(spark, sf0001):
    nodes = spark.read.parquet(f"{sf0001}/fraud_model_nodes.parquet")
    flagged = jobs.flag_claims(spark, sf0001)
    built = alerts.build_alerts(flagged, nodes).select("claimid", "flag_type", "fraud_score")
    stepwise = alerts.select_alerts(score_flags(flagged, nodes)).select("claimid", "flag_type", "fraud_score")
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, stepwise.collect()))
    assert built.count() > 0


def test_promotion_on_a_processing_time_trigger(spark, scratch):
    stage, dest, ck = f"{scratch}/stage", f"{scratch}/alerts", f"{scratch}/ck"
    alerts.append_stage(spark, alerts.select_alerts(scored_rows(spark, [("T1", "P", "R", 0.7, 0.9)])), stage)
    query = promote_alerts(stage_changes(spark, stage), dest, ck, interval="1 second")
    try:
        query.processAllAvailable()
        alerts.append_stage(spark, alerts.select_alerts(scored_rows(spark, [("T2", "P", "R", 0.7, 0.9)])), stage)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["claimid"] for r in read_alerts(spark, dest).collect()) == ["T1", "T2"]


def test_stream_kept_reports_agree_with_the_batch_report(spark, sf0001):
    batch = {r["flag_type"]: r for r in jobs.summary_report(spark, sf0001).collect()}
    running = {r["flag_type"]: r for r in jobs.stream_rule_counts(spark, sf0001).collect()}
    approx = {r["flag_type"]: r for r in jobs.approx_summary_report(spark, sf0001).collect()}
    assert batch.keys() == running.keys() == approx.keys()
    for rule, b in batch.items():
        assert running[rule]["flagged_count"] == b["flagged_count"] == approx[rule]["flagged_count"]
        assert running[rule]["confirmed_fraud_count"] == b["confirmed_fraud_count"]
        assert round(running[rule]["avg_fraud_score"], 3) == b["avg_fraud_score"] == approx[rule]["avg_fraud_score"]
        assert approx[rule]["avg_claim_amt"] == b["avg_claim_amt"]
        assert abs(approx[rule]["unique_providers"] - b["unique_providers"]) <= 0.05 * b["unique_providers"]
