"""Reports over hand-made flags with known answers."""

from __future__ import annotations

import pytest

from claimsift.operators import reports

DUP, ABN, BUSY = "DUPLICATE_CLAIM", "ABNORMAL_AMOUNT", "HIGH_FREQ_PROVIDER"


@pytest.fixture
def flagged(spark):
    rows = [("F1", "P1", DUP, 0.7, 100.0, 2024, 1, 1), ("F2", "P1", DUP, 0.7, 200.0, 2024, 1, 1),
            ("F3", "P2", DUP, 0.7, 301.0, 2024, 2, None), (None, "P2", ABN, 0.45, 9000.0, 2024, 2, None),
            ("F4", "P3", ABN, 0.35, 8000.0, 2024, 2, 0)]
    return spark.createDataFrame(rows, "claimid string, provider string, flag_type string, risk_score double, "
                                       "inscclaimamtreimbursed double, claim_year int, claim_month int, is_fraud int")


def test_rule_summary(flagged):
    got = [tuple(r) for r in reports.rule_summary(flagged).collect()]
    assert got == [(DUP, 3, 0.7, 200.33, 2), (ABN, 1, 0.4, 8500.0, 2)]


def test_monthly_flag_counts(flagged):
    got = {tuple(r) for r in reports.monthly_flag_counts(flagged).collect()}
    assert got == {(2024, 1, DUP, 2, 1, 300.0), (2024, 2, DUP, 1, 1, 301.0), (2024, 2, ABN, 2, 2, 17000.0)}


def test_flag_label_confusion(flagged):
    got = {tuple(r) for r in reports.flag_label_confusion(flagged).collect()}
    assert got == {(DUP, 1, 2, 1), (DUP, None, 1, 1), (ABN, None, 1, 1), (ABN, 0, 1, 1)}


def test_provider_flag_profile(spark):
    scored = spark.createDataFrame(
        [("F1", "P1", DUP, 0.7, 0.75), ("F1", "P1", ABN, 0.5, 0.75), (None, "P2", BUSY, 0.8, 0.625), ("F9", None, DUP, 0.7, 0.9)],
        "claimid string, provider string, flag_type string, risk_score double, fraud_score float")
    curated = spark.createDataFrame([("P1",)] * 3 + [("P2",), ("P3",), (None,)], "provider string")
    labels = spark.createDataFrame([("P1", 1), ("P3", 0)], "provider string, is_fraud int")
    got = {tuple(r) for r in reports.provider_flag_profile(curated, scored, labels).collect()}
    assert got == {("P1", 3, 1, 1, 0, 1, 0.75, 1), ("P2", 1, 0, 0, 1, 0, 0.625, None)}
