"""Investigation and monitoring reports: provider ranking, model drift by month, alert latency."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsift.functions.trees import load_ensembles
from claimsift.operators import reports
from claimsift.operators.scoring import fill_features, with_fraud_score
from claimsift.plans import jobs
from tests.conftest import assert_matches_sql, duck_over


def test_provider_ranking_matches_duckdb_sql(spark, sf001):
    assert_matches_sql(jobs.provider_alert_ranking(spark, sf001), duck_over(sf001),
                       reports.PROVIDER_ALERT_RANKING_SQL)


def test_ranking_keeps_only_the_top_and_numbers_them(spark):
    rows = [(f"P{i % 30}", "R", 100.0 * i, 0.9) for i in range(90)]
    alerts = spark.createDataFrame(rows, "provider string, flag_type string, inscclaimamtreimbursed double, "
                                         "fraud_score double")
    labels = spark.createDataFrame([("P29", 1)], "provider string, is_fraud int")
    got = reports.provider_alert_ranking(alerts, labels, top=5).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["provider"] for r in got] == ["P29", "P28", "P27", "P26", "P25"]
    assert got[0]["is_fraud"] == 1 and got[1]["is_fraud"] is None


def test_drift_equals_scoring_each_version_separately(spark, sf0001):
    nodes = spark.read.parquet(f"{sf0001}/fraud_model_nodes.parquet")
    drift = {(r["claim_year"], r["claim_month"], r["model_id"]): r for r in
             jobs.model_drift_by_month(spark, sf0001).collect()}
    flagged = fill_features(jobs.flag_claims(spark, sf0001))
    for version in load_ensembles(nodes):
        scored = with_fraud_score(flagged, version)
        per_month = scored.groupBy("claim_year", "claim_month").agg(
            F.count(F.lit(1)).alias("n"), F.avg("fraud_score").alias("m")).collect()
        for r in per_month:
            d = drift[(r["claim_year"], r["claim_month"], version.model_id)]
            assert d["scored_rows"] == r["n"]
            assert abs(d["mean_fraud_score"] - r["m"]) < 1e-6


def test_latency_counts_every_replayed_alert(spark, sf0001):
    latency = {r["flag_type"]: r for r in jobs.alert_latency(spark, sf0001).collect()}
    replayed = jobs.replay_daily_alerts(spark, sf0001).groupBy("flag_type").count().collect()
    assert {r["flag_type"]: r["count"] for r in replayed} == {k: v["alerts"] for k, v in latency.items()}
    assert all(v["median_days_from_arrival"] >= 0 for v in latency.values())


def test_physician_profile_matches_duckdb_sql(spark, sf001):
    df = jobs.physician_flag_profile(spark, sf001)
    got = {r["attendingphysician"]: r for r in df.collect()}
    rel = duck_over(sf001).sql(reports.PHYSICIAN_FLAG_PROFILE_SQL)
    expected = {r[0]: dict(zip(rel.columns, r)) for r in rel.fetchall()}
    assert got.keys() == expected.keys()
    # Rows with a NULL claim id are open as to which line survives; allow one such row per physician.
    for k, e in expected.items():
        assert abs(got[k]["flag_count"] - e["flag_count"]) <= 1
        assert got[k]["alert_count"] == e["alert_count"]


def test_late_submission_report_matches_duckdb_sql(spark, sf001):
    assert_matches_sql(jobs.late_submission_report(spark, sf001), duck_over(sf001), reports.LATE_SUBMISSION_REPORT_SQL)


def test_provider_peer_comparison_matches_duckdb_sql(spark, sf001):
    assert_matches_sql(jobs.provider_peer_comparison(spark, sf001), duck_over(sf001),
                       reports.PROVIDER_PEER_COMPARISON_SQL)
