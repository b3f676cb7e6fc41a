"""Quality rates and the gate: exactly 2% passes, more fails, no rows fails; bad rows are kept."""

from __future__ import annotations

import pytest

from claimsift.operators import quality
from claimsift.plans import jobs


def claims(spark, n, bad):
    rows = [(None if i < bad else f"C{i}", "P1", 10.0) for i in range(n)]
    return spark.createDataFrame(rows, "claimid string, provider string, inscclaimamtreimbursed double")


def test_gate_passes_at_exactly_two_percent(spark):
    rates = quality.enforce_quality_gate(claims(spark, 100, 2))
    assert rates["null_claim_id_pct"] == 0.02
    checks = {r["check"]: r["passed"] for r in quality.quality_checks(quality.quality_rates(claims(spark, 100, 2)))
              .collect()}
    assert checks == {"null_claim_id_pct": True, "null_provider_pct": True, "negative_amount_pct": True}


def test_gate_fails_above_two_percent_naming_the_check(spark):
    with pytest.raises(quality.QualityGateError, match="null_claim_id_pct"):
        quality.enforce_quality_gate(claims(spark, 100, 3))
    with pytest.raises(Exception, match="null_claim_id_pct"):
        quality.quality_checks(quality.quality_rates(claims(spark, 100, 3))).collect()


def test_gate_fails_without_rows(spark):
    with pytest.raises(quality.QualityGateError):
        quality.enforce_quality_gate(claims(spark, 0, 0))
    with pytest.raises(Exception, match="no claim rows"):
        quality.quality_rates(claims(spark, 0, 0)).collect()


def test_negative_amounts_count_and_null_amounts_do_not(spark):
    rows = [("C1", "P1", -5.0), ("C2", None, 0.0), ("C3", "P1", 1.0), ("C4", "P1", 2.0)]
    df = spark.createDataFrame(rows, "claimid string, provider string, inscclaimamtreimbursed double")
    r = quality.quality_rates(df).collect()[0]
    assert (r["total_rows"], r["negative_amount_pct"], r["null_provider_pct"]) == (4, 0.25, 0.25)


def test_rates_of_the_test_tables(spark, sf001):
    r = jobs.quality_rates(spark, sf001).collect()[0]
    assert r["total_rows"] > 0 and all(r[c] <= 0.02 for c in quality.CHECKS)
    assert {row["check"] for row in jobs.quality_gate(spark, sf001).collect()} == set(quality.CHECKS)
