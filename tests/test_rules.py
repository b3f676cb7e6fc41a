"""Screening rules: thresholds, NULL keys, fan-out, and agreement with expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import rules
from claimsift.plans import jobs
from tests.conftest import assert_matches_sql, duck_over

CURATED_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CURATED_CLAIMS.fields)


def curated_rows(spark, rows):
    """Curated claims from (claimid, provider, beneid, claim_type, start, amount) tuples; other columns NULL."""
    full = []
    for cid, provider, bene, ctype, start, amount in rows:
        row = dict.fromkeys(schemas.CURATED_CLAIMS.fieldNames())
        row.update(claimid=cid, provider=provider, beneid=bene, claim_type=ctype, claimstartdt=start,
                   inscclaimamtreimbursed=amount, claim_year=start.year if start else None,
                   claim_month=start.month if start else None)
        full.append(tuple(row[n] for n in schemas.CURATED_CLAIMS.fieldNames()))
    return spark.createDataFrame(full, CURATED_DDL)


D = dt.date(2024, 1, 10)


def test_duplicates_flag_every_member_and_skip_null_keys(spark):
    df = curated_rows(spark, [
        ("C1", "P1", "B1", "OUTPATIENT", D, 100.0), ("C2", "P1", "B1", "INPATIENT", D, 100.0),
        ("C3", "P1", None, "OUTPATIENT", D, 100.0), ("C4", "P1", None, "OUTPATIENT", D, 100.0),
        ("C5", "P2", "B2", "OUTPATIENT", D, 5.0), ("C5", "P2", "B2", "OUTPATIENT", D, 5.0),
        ("C6", "P3", "B3", "OUTPATIENT", D, 7.0), (None, "P3", "B3", "OUTPATIENT", D, 7.0),
    ])
    flagged = sorted(r["claimid"] for r in rules.flag_duplicates(df).collect())
    assert flagged == ["C1", "C2", "C5"]
    groups = {(r["provider"], r["occurrence_count"]) for r in rules.duplicate_groups(df).collect()}
    assert groups == {("P1", 2), ("P2", 2)}


def _outlier_group(spark, n):
    rows = [("X", "P9", "B0", "OUTPATIENT", D, 10000.0)]
    rows += [(f"C{i}", "P9", f"B{i}", "OUTPATIENT", D, 100.0) for i in range(n - 1)]
    return curated_rows(spark, rows)


@pytest.mark.parametrize("n, risk", [(10, None), (11, 0.30), (27, 0.50), (28, 0.51), (122, 1.10)])
def test_abnormal_amount_threshold_and_uncapped_risk(spark, n, risk):
    got = {r["claimid"]: r["risk_score"] for r in rules.flag_abnormal_amounts(_outlier_group(spark, n)).collect()}
    assert got.get("X") == risk
    assert set(got) <= {"X"}


def test_abnormal_amount_single_row_and_constant_groups_raise_nothing(spark):
    df = curated_rows(spark, [("A", "P1", "B1", "INPATIENT", D, 5.0)]
                      + [(f"C{i}", "P1", "B1", "OUTPATIENT", D, 3.0) for i in range(5)])
    assert rules.flag_abnormal_amounts(df).count() == 0
    stats = {r["claim_type"]: r for r in rules.amount_stats(df).collect()}
    assert stats["INPATIENT"]["std_amt"] is None and stats["OUTPATIENT"]["std_amt"] == 0.0


def _busy(spark, counts_by_day, provider="P1"):
    rows, k = [], 0
    for day, n in counts_by_day.items():
        for _ in range(n):
            rows.append((f"C{k}", provider, f"B{k % 7}", "OUTPATIENT", day, 10.0))
            k += 1
    return rows


def test_high_frequency_needs_more_than_fifty_in_a_fixed_window(spark):
    fifty = curated_rows(spark, _busy(spark, {dt.date(2024, 1, 20): 50}))
    assert rules.flag_high_frequency(fifty).count() == 0
    fifty_one = curated_rows(spark, _busy(spark, {dt.date(2024, 1, 20): 51}))
    assert rules.flag_high_frequency(fifty_one).count() == 51


def test_rolling_reading_catches_a_burst_across_a_window_boundary(spark):
    df = curated_rows(spark, _busy(spark, {dt.date(2024, 1, 17): 30, dt.date(2024, 1, 18): 30}))
    assert rules.flag_high_frequency(df).count() == 0
    assert rules.flag_high_frequency_rolling(df).count() == 60
    only = rules.rolling_only_busy_providers(df).collect()
    assert [(r["provider"], r["max_rolling_count"], r["max_window_count"]) for r in only] == [("P1", 60, 30)]


def test_provider_with_two_busy_windows_flags_each_claim_once(spark):
    rows = _busy(spark, {dt.date(2024, 1, 20): 51, dt.date(2024, 3, 1): 51})
    rows.append(("CN", "P1", "B1", "OUTPATIENT", None, 10.0))
    df = curated_rows(spark, rows)
    assert rules.provider_windows(df).count() == 2
    flags = rules.flag_claims(df).where(F.col("flag_type") == rules.HIGH_FREQ_PROVIDER)
    assert flags.count() == 103
    assert flags.select("claimid").distinct().count() == 103


def test_flag_claims_keeps_one_row_per_claim_and_rule(spark):
    rows = _busy(spark, {dt.date(2024, 1, 20): 51})
    rows += [("D1", "P1", "B1", "OUTPATIENT", D, 10.0), ("D1", "P1", "B1", "OUTPATIENT", D, 10.0),
             (None, "P1", "B2", "OUTPATIENT", D, 11.0), (None, "P1", "B2", "OUTPATIENT", D, 11.0)]
    flags = rules.flag_claims(curated_rows(spark, rows)).collect()
    keys = [(r["claimid"], r["flag_type"]) for r in flags]
    assert len(keys) == len(set(keys))
    assert ("D1", rules.DUPLICATE_CLAIM) in keys and ("D1", rules.HIGH_FREQ_PROVIDER) in keys
    assert sum(1 for k in keys if k == (None, rules.HIGH_FREQ_PROVIDER)) == 1


def test_semi_join_equals_inner_join_then_dedup(spark, sf0001):
    curated = jobs._curated(spark, sf0001)
    semi = rules.high_frequency_rows(curated).select("claimid").distinct()
    windows = rules.provider_windows(curated).select("provider")
    inner = curated.join(windows, "provider").select("claimid").distinct()
    assert sorted(map(repr, semi.collect())) == sorted(map(repr, inner.collect()))


def test_rules_match_duckdb_sql(spark, sf001):
    con = duck_over(sf001)
    assert_matches_sql(jobs.duplicate_groups(spark, sf001), con, rules.DUPLICATE_GROUPS_SQL)
    assert_matches_sql(jobs.flag_duplicates(spark, sf001), con, rules.FLAG_DUPLICATES_SQL, "claimid")
    assert_matches_sql(jobs.amount_stats(spark, sf001), con, rules.AMOUNT_STATS_SQL)
    assert_matches_sql(jobs.flag_abnormal_amounts(spark, sf001), con, rules.FLAG_ABNORMAL_AMOUNTS_SQL, "claimid")
    assert_matches_sql(jobs.provider_windows(spark, sf001), con, rules.PROVIDER_WINDOWS_SQL)
    assert_matches_sql(jobs.flag_high_frequency(spark, sf001), con, rules.FLAG_HIGH_FREQUENCY_SQL, "claimid")
    assert_matches_sql(jobs.flag_high_frequency_rolling(spark, sf001), con,
                       rules.FLAG_HIGH_FREQUENCY_ROLLING_SQL, "claimid")
    assert_matches_sql(jobs.rolling_only_busy_providers(spark, sf001), con, rules.ROLLING_ONLY_BUSY_PROVIDERS_SQL)


def test_rolling_flags_include_fixed_window_flags(spark, sf001):
    curated = jobs._curated(spark, sf001)
    fixed = rules.flag_high_frequency(curated).select("claimid")
    rolling = rules.flag_high_frequency_rolling(curated).select("claimid")
    assert fixed.subtract(rolling).count() == 0


def test_approximate_patient_counts_stay_within_five_percent(spark, sf001):
    exact = {(r["provider"], r["window_start"]): r for r in jobs.provider_windows(spark, sf001).collect()}
    approx = {(r["provider"], r["window_start"]): r for r in jobs.approx_provider_windows(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[k]["unique_patients"] - exact[k]["unique_patients"]) <= 0.05 * exact[k]["unique_patients"]
                for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(approx[k]["claims_in_window"] == exact[k]["claims_in_window"] for k in exact)


def test_rolling_flag_set_swaps_only_the_high_frequency_rule(spark, sf001):
    curated = jobs._curated(spark, sf001)
    rolling = rules.flag_claims(curated, rolling=True)
    fixed = rules.flag_claims(curated)

    def ids(df, rule):
        return sorted(r[0] for r in df.where((F.col("flag_type") == rule) & F.col("claimid").isNotNull())
                      .select("claimid").collect())

    assert ids(rolling, rules.DUPLICATE_CLAIM) == ids(fixed, rules.DUPLICATE_CLAIM)
    assert ids(rolling, rules.ABNORMAL_AMOUNT) == ids(fixed, rules.ABNORMAL_AMOUNT)
    expected = sorted(r[0] for r in rules.flag_high_frequency_rolling(curated).where(F.col("claimid").isNotNull())
                      .select("claimid").collect())
    assert ids(rolling, rules.HIGH_FREQ_PROVIDER) == expected
