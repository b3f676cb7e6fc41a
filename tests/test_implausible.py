"""Faulty claim lines with their reasons, and impossible services against expected-result SQL."""

from __future__ import annotations

import datetime as dt

from claimsift.operators import implausible
from claimsift.plans import jobs
from tests.builders import T0, bene_row, in_line, out_line, write_tables
from tests.conftest import assert_matches_sql, duck_over


def test_faulty_lines_are_set_aside_with_reasons(spark, scratch):
    write_tables(spark, scratch, [out_line("C1", "B1", "P1", "2024-02-30", -1.0), out_line("C2", "B1", "P1", "2024-02-01", None)],
                 [in_line(None, "B1", None, "2024-02-01", 5.0), in_line("C3", "B1", "P1", "2024-02-01", 5.0, discharge=None)])
    found = {r["claimid"]: (r["claim_type"], r["clmfromdt"], r["reasons"]) for r in jobs.quarantine_claim_lines(spark, scratch).collect()}
    assert found == {"C1": ("OUTPATIENT", "2024-02-30", ["BAD_DATE", "NEGATIVE_AMOUNT"]),
                     None: ("INPATIENT", "2024-02-01", ["MISSING_CLAIM_ID", "MISSING_PROVIDER"])}


def test_impossible_claims_on_made_up_stays(spark, scratch):
    write_tables(spark, scratch,
                 [out_line("C1", "B1", "P2", "2024-02-03", 1.0), out_line("C2", "B1", "P2", "2024-02-05", 1.0), out_line("C3", "B1", "P1", "2024-02-03", 1.0),
                  out_line("C4", "B2", "P2", "2024-02-03", 1.0), out_line("C5", "B2", "P2", "2024-02-02", 1.0)],
                 [in_line("S1", "B1", "P1", "2024-02-01", 5.0, end="2024-02-05")], [bene_row("B1"), bene_row("B2", dod="2024-02-02")])
    found = {(r["claimid"], r["reason"]): r["stay_claimids"] for r in jobs.screen_impossible_claims(spark, scratch).collect()}
    assert found == {("C1", "DURING_STAY"): ["S1"], ("C4", "AFTER_DEATH"): None}


def test_impossible_claims_match_sql(spark, sf001):
    assert_matches_sql(jobs.screen_impossible_claims(spark, sf001), duck_over(sf001), implausible.IMPOSSIBLE_CLAIM_REASONS_SQL)


def test_money_to_claim_back(spark, scratch):
    later = T0 + dt.timedelta(days=1)
    write_tables(spark, scratch,
                 [out_line("C1", "B1", "P1", "2024-02-03", 10.0), out_line("C1", "B1", "P1", "2024-02-03", 10.0, later),
                  out_line("C0", "B1", "P1", "2024-02-03", 10.0, later), out_line("C2", "B2", "P1", "2024-02-03", 7.0),
                  out_line("C3", "B2", "P1", "2024-02-03", 7.0), out_line("C4", "B2", "P2", "2024-02-03", float("nan")),
                  out_line("C5", "B1", "P3", "2024-02-03", 4.0)],
                 beneficiaries=[bene_row("B1"), bene_row("B2", dod="2024-02-02")])
    # C0 repeats C1 and C3 repeats C2, which itself comes after the patient's death.
    assert [tuple(r) for r in jobs.recover_payments(spark, scratch).collect()] == [("P1", 2, 17.0, 1, 7.0, 24.0)]
