"""Replay of daily alerts against a brute-force replay that reruns the screening for every arrival day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsift.functions.dates import utc_day
from claimsift.functions.trees import load_ensemble
from claimsift.operators import curate, replay
from claimsift.operators.alerts import select_alerts
from claimsift.operators.quality import QualityGateError, enforce_quality_gate
from claimsift.operators.rules import flag_claims
from claimsift.operators.scoring import fill_features, score_flags, with_fraud_score
from claimsift.plans import jobs
from claimsift.sources.feeds import ClaimTables
from tests.builders import bene_row, in_line, out_line, write_tables

DAY0 = dt.datetime(2024, 2, 1, 10, 0, 0)


def day(k: int) -> dt.datetime:
    return DAY0 + dt.timedelta(days=k)


def build(spark, folder):
    """Made-up feeds over five arrival days: a gate failing on day 0, a busy provider from day 2,
    a duplicate completed on day 4, amount outliers, and lines without provider or claim id."""
    out = []
    for i in range(30):
        out.append(out_line(f"H{i}", f"B{i % 9}", "PH", "2024-01-20", 2000.0 + (i % 5) * 10, day(0)))
    out.append(out_line("N0", "B1", None, "2024-01-21", 2500.0, day(0)))
    for i in range(30, 51):
        out.append(out_line(f"H{i}", f"B{i % 9}", "PH", "2024-01-22", 2000.0 + (i % 5) * 10, day(2)))
    out.append(out_line("D1", "B1", "PD", "2024-01-05", 3000.0, day(1)))
    out.append(out_line("D2", "B1", "PD", "2024-01-05", 3000.0, day(4)))
    out.append(out_line("A1", "B2", "PA", "2024-01-07", 60000.0, day(1)))
    out.append(out_line("A2", "B3", "PA", "2024-01-08", 9000.0, day(0)))
    out.append(out_line("A3", "B3", "PA", "2024-01-09", 500.0, day(3)))
    out.append(out_line(None, "B4", "PA", "2024-01-09", 70000.0, day(3)))
    out.append(out_line("D1", "B1", "PD", "2024-01-05", 3000.0, day(3)))
    inp = [in_line(f"I{i}", "B5", "PI", "2024-01-10", 5000.0 + 100 * i, day(i % 5)) for i in range(8)]
    inp.append(in_line("I9", "B6", "PI", "2024-01-11", 90000.0, day(2)))
    benes = [bene_row(f"B{i}", dob="1940-01-01") for i in range(9)]
    labels = [("PH", "Yes"), ("PD", "No"), ("PA", " yes")]
    write_tables(spark, folder, out, inp, benes, labels)
    nodes = [("m1", dt.datetime(2024, 1, 1), 0, 0, "inscclaimamtreimbursed", 1000.0, 1, 2, None, 0.0),
             ("m1", dt.datetime(2024, 1, 1), 0, 1, None, None, None, None, -2.0, 0.0),
             ("m1", dt.datetime(2024, 1, 1), 0, 2, None, None, None, None, 2.0, 0.0)]
    spark.createDataFrame(nodes, "model_id string, trained_at timestamp, tree_id long, node_id long, feature string, "
                                 "threshold double, left_node long, right_node long, leaf_value double, "
                                 "base_margin double").write.parquet(f"{folder}/fraud_model_nodes.parquet")
    return ClaimTables(folder)


def received_by(df, d):
    return df.where(utc_day("receivedat") <= F.lit(d))


def brute_force(spark, tables):
    outp, inp = tables.outpatient_df(spark), tables.inpatient_df(spark)
    bene, labels = tables.beneficiaries_df(spark), tables.labels_df(spark)
    nodes = tables.model_nodes_df(spark)
    days = sorted(r[0] for r in curate.unify_claims(outp, inp).select(utc_day("receivedat")).distinct().collect())
    first = {}
    d = days[0]
    while d <= days[-1]:
        unified = curate.unify_claims(received_by(outp, d), received_by(inp, d))
        try:
            enforce_quality_gate(unified)
        except QualityGateError:
            d += dt.timedelta(days=1)
            continue
        curated = curate.curate(unified, curate.beneficiary_profile(bene), curate.encode_provider_labels(labels))
        for r in select_alerts(score_flags(flag_claims(curated), nodes)).collect():
            first.setdefault((r["claimid"], r["flag_type"]), (d, round(r["fraud_score"], 6)))
        d += dt.timedelta(days=1)
    return first


def test_replay_equals_brute_force(spark, scratch):
    tables = build(spark, scratch)
    expected = brute_force(spark, tables)
    curated = curate.curated_from_tables(spark, tables)
    ens = load_ensemble(tables.model_nodes_df(spark))
    got = {(r["claimid"], r["flag_type"]): (r["first_alert_day"], round(r["first_fraud_score"], 6))
           for r in replay.first_alert_days(curated, lambda rows: with_fraud_score(fill_features(rows), ens))
           .collect()}
    assert got == expected
    kinds = {k[1] for k in expected}
    assert kinds == {"DUPLICATE_CLAIM", "HIGH_FREQ_PROVIDER", "ABNORMAL_AMOUNT"}


def test_a_claim_whose_lines_differ_is_replayed_by_each_of_them(spark, scratch):
    """D1's first line is alone; its second one repeats another claim and makes D1 a duplicate."""
    out = [out_line("D1", "B1", "PD", "2024-01-05", 3000.0, day(0)), out_line("D2", "B1", "PD", "2024-01-06", 4000.0, day(1)),
           out_line("D1", "B1", "PD", "2024-01-06", 4000.0, day(2)), out_line("N1", "B1", "PN", "2024-01-06", float("nan"), day(2))]
    write_tables(spark, scratch, out, [], [bene_row("B1")], [("PD", "No")])
    curated = curate.curated_from_tables(spark, ClaimTables(scratch))
    first = replay.first_alert_days(curated, lambda rows: rows.withColumn("fraud_score", F.lit(0.9))).collect()
    assert {(r[0], r[1], r[2]) for r in first} == {("D1", "DUPLICATE_CLAIM", day(2).date()), ("D2", "DUPLICATE_CLAIM", day(2).date())}


def test_replay_covers_every_alert_of_the_full_run(spark, sf001):
    replayed = jobs.replay_daily_alerts(spark, sf001).select("claimid", "flag_type")
    selected = jobs.select_alerts(spark, sf001).select("claimid", "flag_type")
    assert selected.subtract(replayed).count() == 0
    assert replayed.count() == replayed.distinct().count()


def test_first_days_agree_with_reruns_on_the_test_tables(spark, sf0001):
    tables = ClaimTables(sf0001)
    first = {(r[0], r[1]): r[2] for r in jobs.replay_daily_alerts(spark, sf0001)
             .select("claimid", "flag_type", "first_alert_day").collect()}
    days = sorted(set(first.values()))
    outp, inp = tables.outpatient_df(spark), tables.inpatient_df(spark)
    bene, labels, nodes = tables.beneficiaries_df(spark), tables.labels_df(spark), tables.model_nodes_df(spark)

    def selected(d):
        unified = curate.unify_claims(received_by(outp, d), received_by(inp, d))
        try:
            enforce_quality_gate(unified)
        except QualityGateError:
            return set()
        curated = curate.curate(unified, curate.beneficiary_profile(bene), curate.encode_provider_labels(labels))
        return {(r[0], r[1]) for r in select_alerts(score_flags(flag_claims(curated), nodes))
                .select("claimid", "flag_type").collect()}

    for d in sorted({days[0], days[len(days) // 2], days[-1]}):
        today, before = selected(d), selected(d - dt.timedelta(days=1))
        raised_today = {k for k, v in first.items() if v == d}
        assert raised_today and raised_today <= today and not raised_today & before
        assert all(first.get(k) is not None and first[k] <= d for k in today)
