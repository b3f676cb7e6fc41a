"""Provider rings, overlapping stays, explained alerts and the half-yearly backtest."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.functions.trees import load_ensemble
from claimsift.operators import backtest, explain, rings, stays
from claimsift.operators.components import components
from claimsift.operators.intervals import join_within
from claimsift.operators.medians import medians
from claimsift.plans import jobs
from claimsift.sources.feeds import ClaimTables
from tests.builders import T0, in_line, out_line, write_tables
from tests.conftest import assert_matches_sql, duck_over


# --- Rings --------------------------------------------------------------------------------------

def grouped(pairs):
    """Each node's group of connected nodes, by merging sets."""
    groups = {}
    for a, b in pairs:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return groups


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(300)] + [("hub", f"s{i}") for i in range(200)]
    links += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {node: min(group) for node, group in grouped([x for x in links if x[0] != x[1]]).items()}


def test_rings_on_made_up_providers(spark, scratch):
    chain = [(f"P{i:03}", 1, None, f"own{i // 2}", f"acc{(i + 1) // 2}") for i in range(60)]  # each tied to the next by one key
    huge = [(f"Q{i:03}", 1, None, " BIG " if i % 2 else "big", None) for i in range(500)]
    alone = [("Z1", 1, None, None, None), ("Z2", 1, None, "", " "), ("Z3", 1, None, "", " "), ("Z4", 1, None, "own-z", "x"), ("Z5", 1, None, "x", "acc-z")]
    providers = spark.createDataFrame(chain + huge + alone, schemas.PROVIDERS)
    labels = spark.createDataFrame([("P000", 1), ("P001", 0), ("Q000", 1), ("Q001", 1), ("Z1", 1)], "provider string, is_fraud int")
    write_tables(spark, scratch, [out_line("C1", "B1", "P003", "2024-02-01", 10.0), out_line("C1", "B1", "P003", "2024-02-01", 10.0)],
                 [in_line("C2", "B1", "P059", "2024-02-01", 5.5), in_line("C3", "B1", "Z1", "2024-02-01", 5.5)])
    rows = rings.provider_rings(providers, labels, jobs.unified_claims(spark, scratch)).collect()
    assert sorted(r["provider"] for r in rows) == sorted(p[0] for p in chain + huge)
    by_ring = {(r["ring_id"], r["ring_size"], r["fraud_members"], r["ring_amount"]) for r in rows}
    assert by_ring == {("P000", 60, 1, 25.5), ("Q000", 500, 2, 0.0)}
    assert {r["provider"]: r["is_fraud"] for r in rows if r["is_fraud"] is not None} == {"P000": 1, "P001": 0, "Q000": 1, "Q001": 1}


def test_a_huge_owner_gives_one_link_for_each_provider(spark):
    providers = spark.createDataFrame([(f"Q{i:04}", 1, None, "big", f"a{i}") for i in range(2000)], schemas.PROVIDERS)
    assert rings.provider_links(providers).count() == 2000


def test_rings_match_sql(spark, sf001):
    con = duck_over(sf001)
    con.execute(f"CREATE VIEW providers AS SELECT * FROM '{sf001}/providers.parquet'")
    assert_matches_sql(jobs.find_provider_rings(spark, sf001), con, rings.PROVIDER_RINGS_SQL)


# --- Stays --------------------------------------------------------------------------------------

def test_points_meet_the_periods_that_hold_them(spark):
    rng = random.Random(9)
    day = lambda n: dt.date(2000, 1, 1) + dt.timedelta(days=n)
    points = [(rng.choice("ab"), i, day(rng.randrange(-3000, 3000))) for i in range(300)] + [("a", 300, None)]
    periods = [(rng.choice("ab"), i, day(s := rng.randrange(-3000, 3000)), day(s + rng.choice([-5, 0, 1, 7, 8, 9, 64, 65, 5000]))) for i in range(300)]
    periods += [("a", 300, dt.date(1, 1, 1), dt.date(9999, 12, 31)), ("b", 301, None, day(5))]
    got = join_within(spark.createDataFrame(points, "k string, p int, at date"), spark.createDataFrame(periods, "k string, q int, start date, end date"),
                      "k", "at", "start", "end")
    expected = sorted((p, q) for (a, p, at), (b, q, start, end) in itertools.product(points, periods) if a == b and at and start and start <= at < end)
    assert sorted((r["p"], r["q"]) for r in got.collect()) == expected


def test_overlapping_stays_on_made_up_claims(spark, scratch):
    stay = lambda claim, provider, admit, discharge, bene="B1": in_line(claim, bene, provider, admit, 1.0, admit=admit, discharge=discharge)
    write_tables(spark, scratch, inpatient=[
        stay("S2", "P1", "2024-02-01", "2024-02-05"), stay("S2", "P1", "2024-02-01", "2024-02-05"), stay("S1", None, "2024-02-03", "2024-02-09"),
        stay("S3", "P1", "2024-02-09", "2024-02-12"),  # a transfer on the day of discharge
        stay("S4", "P2", "2024-02-03", "2024-02-09", "B2"), stay("S5", "P2", "2024-02-12", "2024-02-12"), stay(None, "P2", "2024-02-01", "2024-02-12"),
        stay("S6", "P3", "2024-02-11", "9024-02-11")])  # a mistyped year
    got = sorted(tuple(r) for r in jobs.find_overlapping_stays(spark, scratch).collect())
    assert got == [("S1", "S2", "B1", None, "P1", dt.date(2024, 2, 3), 2), ("S3", "S6", "B1", "P1", "P3", dt.date(2024, 2, 11), 1)]


def test_overlapping_stays_match_sql(spark, sf001):
    assert_matches_sql(jobs.find_overlapping_stays(spark, sf001), duck_over(sf001), stays.OVERLAPPING_STAYS_SQL)


# --- Explained alerts ---------------------------------------------------------------------------

def test_medians_equal_sorting(spark):
    rng = random.Random(2)
    groups = {"even": [rng.random() for _ in range(2000)], "odd": [float(rng.randrange(5)) for _ in range(1001)], "one": [7.0], "two": [1.0, 2.0],
              "ties": [0.0] * 500 + [1.0] * 500, "nulls": [None, float("nan"), 3.0]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    rng.shuffle(rows)
    got = {r["g"]: r["median"] for r in medians(spark.createDataFrame(rows, "g string, value double"), ["g"]).collect()}
    assert got == {g: statistics.median([v for v in values if v is not None and v == v]) for g, values in groups.items()}


def test_explained_alerts(spark, sf001):
    ensemble = load_ensemble(ClaimTables(sf001).model_nodes_df(spark))
    alerts = {(r["claimid"], r["flag_type"]): r for r in jobs.select_alerts(spark, sf001).collect()}
    rows = jobs.explain_alerts(spark, sf001).collect()
    curated = jobs._curated(spark, sf001).collect()
    assert len(rows) == 6 * len(alerts) == 6 * len({(r["claimid"], r["flag_type"]) for r in rows if r["claimid"]}) > 0
    usual = {}
    for kind in ("INPATIENT", "OUTPATIENT"):
        for f in schemas.MODEL_FEATURES:
            values = [r[f] if r[f] is not None and r[f] == r[f] else 0 for r in curated if r["claim_type"] == kind]
            usual[kind, f] = float(statistics.median(values))
    score = ensemble.predictor(schemas.MODEL_FEATURES)
    changed = 0
    for r in rows:
        alert = alerts[r["claimid"], r["flag_type"]]
        assert (r["value"], r["fraud_score"]) == (float(alert[r["feature"]]), alert["fraud_score"])
        assert r["typical_value"] == usual[alert["claim_type"], r["feature"]]
        if r["value"] == r["typical_value"] or r["feature"] not in ensemble.features:
            assert r["typical_score"] == r["fraud_score"]
        changed += r["typical_score"] != r["fraud_score"]
    assert changed
    some = rows[::97]
    inputs = np.array([[r["typical_value"] if f == r["feature"] else float(alerts[r["claimid"], r["flag_type"]][f]) for f in schemas.MODEL_FEATURES] for r in some])
    assert [r["typical_score"] for r in some] == pytest.approx(list(score(inputs)), abs=1e-6)


# --- Backtest -----------------------------------------------------------------------------------

UTC = dt.timezone.utc


def test_half_years_cover_the_span():
    at = lambda *x: dt.datetime(*x, tzinfo=UTC).timestamp()
    starts = lambda a, b: [str(s.date()) for s in backtest.half_years(a, b)]
    assert starts(at(2023, 6, 30, 23), at(2024, 1, 1)) == ["2023-01-01", "2023-07-01", "2024-01-01"]
    assert starts(at(2023, 7, 1), at(2023, 12, 31, 23)) == ["2023-07-01"]


def test_no_label_decided_from_a_half_years_start_on_reaches_its_model(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    before, after = start - dt.timedelta(seconds=1), start
    decisions = spark.createDataFrame([
        ("early", before - dt.timedelta(days=9), "No"), ("early", before, " yes "), ("early", after, "No"), ("late", after, "Yes"), ("late", after, "Yes"),
        ("both", before, None), ("both", after, "YES")], schemas.LABEL_DECISIONS)
    lines = spark.createDataFrame([(p, p, at) for p in ("early", "late", "both", "never") for at in (before, after)], "claimid string, provider string, receivedat timestamp")
    rows = backtest.training_rows(lines, decisions, start).collect()
    assert sorted((r["provider"], r["is_fraud"]) for r in rows) == [("both", 0), ("early", 1)]
    assert all(r["receivedat"].timestamp() < start.timestamp() for r in rows)
    latest = {r["provider"]: r["is_fraud"] for r in backtest.labels_known(decisions).collect()}
    assert latest == {"early": 0, "late": 1, "both": 1}


def test_backtest_scores_lines_of_providers_judged_later(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller tables have too few fraudulent providers to judge a model by
    curated, decisions = jobs._curated(spark, folder), ClaimTables(folder).label_decisions_df(spark)
    scored = backtest.backtest(curated, decisions)
    first = {r["provider"]: r for r in backtest.labels_known(decisions).collect()}
    received = {}
    for r in curated.select("claimid", "provider", F.col("receivedat").cast("double").alias("at")).collect():
        received.setdefault((r["claimid"], r["provider"]), []).append(r["at"])
    rows = scored.collect()
    for r in rows:
        start = dt.datetime.combine(r["period_start"], dt.time(), UTC)
        assert first[r["provider"]]["first_decided"].replace(tzinfo=None) >= start.replace(tzinfo=None)
        assert first[r["provider"]]["is_fraud"] == r["is_fraud"] and 0 <= r["fraud_score"] <= 1
        assert any(0 <= at - start.timestamp() < 184.5 * 86400 for at in received[r["claimid"], r["provider"]])
    providers = {}
    for r in rows:
        providers.setdefault((r["period_start"], r["is_fraud"]), set()).add(r["provider"])
    judged = 0
    for r in backtest.backtest_report(scored).collect():
        if all(len(providers.get((r["period_start"], label), ())) >= 20 for label in (0, 1)):
            assert r["auc"] >= 0.65
            judged += 1
        assert r["training_lines"] > 0
    assert judged


def test_backtest_runs_in_a_session_that_has_observed_a_query(spark, sf0001):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert jobs.backtest_fraud_model(spark, sf0001).count()


def test_backtest_without_two_labels_gives_no_rows(spark, scratch):
    write_tables(spark, scratch, [out_line("C1", "B1", "P1", "2024-02-01", 10.0, T0)])
    decisions = spark.createDataFrame([("P1", dt.datetime(2023, 1, 1), "Yes")], schemas.LABEL_DECISIONS)
    assert backtest.backtest(jobs._curated(spark, scratch), decisions).collect() == []
