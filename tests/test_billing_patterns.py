"""Unbundled procedures, impossible days, billing surges and amount limits.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import limits, procedures, surges
from claimsift.plans import jobs
from claimsift.sources.feeds import ClaimTables
from tests.builders import in_line, out_line, write_tables
from tests.conftest import assert_matches_sql, duck_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def duck(folder):
    con = duck_over(folder)
    for table in ("providers", "claim_procedures", "procedures"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("job, sql", [
    (jobs.find_unbundled_procedures, procedures.UNBUNDLED_PROCEDURES_SQL), (jobs.find_impossible_days, procedures.IMPOSSIBLE_DAYS_SQL),
    (jobs.find_billing_surges, surges.BILLING_SURGES_SQL)], ids=["unbundled", "days", "surges"])
def test_jobs_match_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), duck(folder), sql)


# --- Procedures ---------------------------------------------------------------------------------

def catalogue(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.PROCEDURES)


def test_covering_follows_chains_and_survives_loops(spark):
    chain = [(f"C{i}", 1, 1.0, f"C{i + 1}") for i in range(9)]
    loop = [("L1", 1, 1.0, "L2"), ("L2", 1, 1.0, "L3"), ("L3", 1, 1.0, "L1"), ("S", 1, 1.0, "S"), ("N", 1, 1.0, None)]
    got = {tuple(r) for r in procedures.covering_procedures(catalogue(spark, *chain, *loop)).collect()}
    expected = {(f"C{i}", f"C{j}") for i in range(9) for j in range(i + 1, 10)} | {(a, b) for a in ("L1", "L2", "L3") for b in ("L1", "L2", "L3") if a != b}
    assert got == expected


def test_unbundled_on_made_up_claims(spark, scratch):
    day = "2024-02-01"
    write_tables(spark, scratch, [out_line("A", "B1", "P1", day, 1.0), out_line("A", "B1", "P1", day, 1.0), out_line("B", "B1", "P1", day, 1.0),
                                  out_line("C", "B1", "P2", day, 1.0), out_line("D", None, "P1", day, 1.0), out_line("E", "B1", "P1", "2024-02-02", 1.0)])
    listed = spark.createDataFrame([("A", ["Q1", " q1", "Q2", None, " "]), ("A", ["Q1", " q1", "Q2", None, " "]), ("B", ["q1 ", "Q3"]), ("C", ["Q1"]), ("D", ["Q1", "Q3"]),
                                    ("E", None)], schemas.CLAIM_PROCEDURES)
    rows = procedures.unbundled_procedures(jobs.unified_claims(spark, scratch), listed,
                                           catalogue(spark, ("Q1", 5, 10.0, "Q2"), ("Q2", 5, None, "Q3"), ("Q3", 5, 30.0, None))).collect()
    first = dt.date(2024, 2, 1)
    assert sorted(tuple(r) for r in rows) == [("P1", "B1", first, "Q1", ["Q2", "Q3"], ["A", "B"], 3, 30.0), ("P1", "B1", first, "Q2", ["Q3"], ["A"], 1, 0.0)]


def test_a_day_is_impossible_only_beyond_its_minutes(spark, scratch):
    write_tables(spark, scratch, [out_line("A", "B1", "P1", "2024-02-01", 1.0), out_line("A", "B1", "P1", "2024-02-01", 1.0), out_line("B", "B2", None, "2024-02-01", 1.0),
                                  out_line("A", "B1", "P2", "2024-02-02", 1.0), out_line("C", "B1", "P2", "2024-02-02", 1.0, end="2024-02-03")],
                 [in_line("C", "B1", "P1", "2024-02-02", 1.0)])
    listed = spark.createDataFrame([("A", ["Q1", "q1"]), ("B", ["Q2", "Q9", "Q3"]), ("C", ["Q1"])], schemas.CLAIM_PROCEDURES)
    work = catalogue(spark, ("Q1", 720, 1.0, None), ("Q2", 1, 1.0, None), ("Q3", None, 1.0, None))
    rows = procedures.impossible_days(jobs.unified_claims(spark, scratch), listed, work).collect()
    assert [tuple(r) for r in rows] == [("PHY1", dt.date(2024, 2, 1), 1441, 2, ["P1"])]


# --- Surges -------------------------------------------------------------------------------------

def lines_by_day(spark, counts, provider="P"):
    days = [(provider, dt.date(2024, 1, 1) + dt.timedelta(days=i), str(k)) for i, n in enumerate(counts) for k in range(n)]
    return spark.createDataFrame(days, "provider string, claimstartdt date, claimid string")


@pytest.mark.parametrize("counts, period", [
    ([1] * 20 + [3] * 15, (20, 34)),  # a lasting change runs to the end
    ([1, 0, 5, 0, 1], (2, 2)), ([2, 1, 2], (0, 0)),  # the earliest of equal periods
    ([3, 3, 3], None), ([7], None)])
def test_surges(spark, counts, period):
    rows = surges.billing_surges(lines_by_day(spark, counts)).collect()
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    assert [(r["surge_start"], r["surge_end"], r["surge_claims"]) for r in rows] == (
        [(day(period[0]), day(period[1]), sum(counts[period[0]:period[1] + 1]))] if period else [])


# --- Amount limits ------------------------------------------------------------------------------

def month_index(day):
    return day.year * 12 + day.month


def assert_within_error(rows, lines):
    """Each row's quantiles against all amounts of its twelve months; ``lines`` are (day, type, specialty, amount)."""
    groups = {}
    for day, kind, specialty, amount in lines:
        groups.setdefault((kind, specialty), []).append((month_index(day), amount))
    assert {(month_index(r["claim_month"]), r["claim_type"], r["specialty"]) for r in rows} == {(m, *g) for g, values in groups.items() for m, _ in values}
    for r in rows:
        last = month_index(r["claim_month"])
        amounts = [a for m, a in groups[r["claim_type"], r["specialty"]] if last - 12 < m <= last]
        n = len(amounts)
        assert r["line_count"] == n and r["upper_limit"] == pytest.approx(4 * r["q3_amt"] - 3 * r["q1_amt"])
        for p, value in ((0.25, r["q1_amt"]), (0.5, r["median_amt"]), (0.75, r["q3_amt"])):
            assert sum(a < value for a in amounts) <= (p + 0.01) * n + 1 and sum(a <= value for a in amounts) >= (p - 0.01) * n - 1


def test_limits_lie_within_the_stated_error(spark, folder):
    specialty = {r["provider"]: (r["specialty"] or "").strip(" ").upper() or None for r in ClaimTables(folder).providers_df(spark).collect()}
    lines = [(r["claimstartdt"], r["claim_type"], specialty.get(r["provider"]), r["inscclaimamtreimbursed"]) for r in jobs.unified_claims(spark, folder).collect()
             if r["claimstartdt"] and r["inscclaimamtreimbursed"] == r["inscclaimamtreimbursed"]]
    assert_within_error(jobs.amount_limits_by_specialty(spark, folder).collect(), lines)


def test_later_deliveries_only_add_summaries(spark, scratch):
    lines = [(dt.date(2023, 1 + i % 12, 3), "OUTPATIENT", f"P{i % 2}", float(i * 37 % 1009)) for i in range(9000)]
    unified = spark.createDataFrame(lines, "claimstartdt date, claim_type string, provider string, inscclaimamtreimbursed double")
    providers = spark.createDataFrame([("P0", 1, " surgery", None, None)], schemas.PROVIDERS)
    for part in range(3):
        delivery = unified.where(F.pmod(F.xxhash64("inscclaimamtreimbursed"), F.lit(3)) == part)
        limits.append_summaries(limits.summarise_amounts(delivery, providers), f"{scratch}/summaries")
    rows = limits.amount_limits(limits.read_summaries(spark, f"{scratch}/summaries")).collect()
    assert_within_error(rows, [(day, kind, "SURGERY" if p == "P0" else None, amount) for day, kind, p, amount in lines])


def test_impossible_days_add_up_entries_without_counting_them_by_procedure(spark, data_root):
    plan = jobs.find_impossible_days(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[claimid#\d+\]", plan, re.I)
    assert not re.search(r"keys=\[claimid#\d+, procedure#", plan, re.I)
