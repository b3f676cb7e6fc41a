"""Curation: strict dates, labels, patient features, and agreement with expected-result SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.functions.dates import completed_years, fixed_window_start, parse_date
from claimsift.operators import curate
from claimsift.plans import jobs
from claimsift.plans.screening import Workspace, run_curate
from claimsift.sources.feeds import ClaimTables, read_raw
from claimsift.sources.layers import read_curated
from tests.builders import bene_row, in_line, out_line, write_tables
from tests.conftest import assert_matches_sql, duck_over


def test_parse_date_is_strict(spark):
    rows = [("2024-03-07",), ("2024-3-7",), ("2023-02-30",), ("2023-04-32",), ("2024-01-05 10:00:00",),
            ("NA",), (" 2024-01-05",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 3, 7)] + [None] * 7


def test_completed_years_counts_29_february_from_1_march(spark):
    rows = [("1950-06-15", "2009-06-14"), ("1950-06-15", "2009-06-15"), ("2000-02-29", "2001-02-28"),
            ("2000-02-29", "2001-03-01"), ("2000-02-29", "2004-02-29"), (None, "2009-01-01")]
    df = spark.createDataFrame(rows, "b string, d string")
    got = [r[0] for r in df.select(completed_years(parse_date("b"), parse_date("d"))).collect()]
    assert got == [58, 59, 0, 1, 4, None]


def test_fixed_window_start_is_independent_of_time_zone(spark):
    df = spark.createDataFrame([("2024-01-17",), ("2024-01-18",)], "s string")
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(fixed_window_start(parse_date("s"))).collect()]
        assert got == [dt.date(2023, 12, 19), dt.date(2024, 1, 18)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels_trim_spaces_ignore_case_and_collapse_repeats(spark):
    rows = [("P1", " yes "), ("P1", " yes "), ("P2", "No"), ("P3", None), ("P4", "N/A"), ("P5", "YES"),
            ("P6", "\tyes")]
    got = dict(curate.encode_provider_labels(spark.createDataFrame(rows, "provider string, potentialfraud string"))
               .collect())
    assert got == {"P1": 1, "P2": 0, "P3": 0, "P4": 0, "P5": 1, "P6": 0}


def test_curated_features_and_joins(spark, scratch):
    folder = write_tables(
        spark, scratch,
        outpatient=[out_line("C1", "B1", "P1", "2024-02-10", None, end="2024-02-13"),
                    out_line("C2", "B9", "P2", "2024-3-7", 50.0)],
        inpatient=[in_line("C3", "B1", "P1", "2024-02-10", 900.0, end="2024-02-12", admit="2024-02-10",
                           discharge=None),
                   in_line("C4", "B2", "PX", "2024-02-10", 100.0, admit="2024-02-10", discharge="2024-02-15")],
        beneficiaries=[bene_row("B1", dod="2024-05-01", conditions=(1, 1, 2, None, 2, 2, 2, 2, 2, 2, 1)),
                       bene_row("B2", dob="2000-02-29", dod="2024-02-30")],
        labels=[("P1", " Yes"), ("P1", " Yes"), ("P2", "no ")])
    rows = {r["claimid"]: r for r in jobs.curate_claims(spark, folder).collect()}
    assert rows["C1"]["inscclaimamtreimbursed"] == 0.0
    assert rows["C1"]["claim_duration_days"] == 3 and rows["C1"]["los_days"] == 0
    assert rows["C1"]["patient_age"] == 73 and rows["C1"]["chronic_condition_count"] == 3
    assert rows["C1"]["is_deceased"] == 1 and rows["C1"]["is_fraud"] == 1
    assert rows["C1"]["claim_year"] == 2024 and rows["C1"]["claim_month"] == 2
    assert rows["C2"]["claimstartdt"] is None and rows["C2"]["claim_year"] is None
    assert rows["C2"]["patient_age"] is None and rows["C2"]["is_deceased"] is None and rows["C2"]["is_fraud"] == 0
    assert rows["C3"]["los_days"] is None and rows["C3"]["claim_type"] == "INPATIENT"
    assert rows["C4"]["los_days"] == 5 and rows["C4"]["patient_age"] == 23
    assert rows["C4"]["is_deceased"] == 0 and rows["C4"]["is_fraud"] is None
    assert len(rows) == 4


def test_curation_matches_duckdb_sql(spark, sf001):
    con = duck_over(sf001)
    assert_matches_sql(jobs.unified_claims(spark, sf001), con, curate.UNIFIED_CLAIMS_SQL)
    assert_matches_sql(jobs.curate_claims(spark, sf001), con, curate.CURATED_CLAIMS_SQL)
    assert_matches_sql(jobs.beneficiary_profile(spark, sf001), con, curate.BENEFICIARY_PROFILE_SQL)
    assert_matches_sql(jobs.encode_provider_labels(spark, sf001), con, curate.PROVIDER_FRAUD_FLAGS_SQL)
    assert_matches_sql(jobs.monthly_claim_counts(spark, sf001), con, curate.MONTHLY_CLAIM_COUNTS_SQL)


def test_curated_layer_is_partitioned_and_pruned(spark, sf0001, scratch):
    ws = Workspace(scratch)
    run_curate(spark, ClaimTables(sf0001), ws)
    plan = read_curated(spark, ws.curated).where(F.col("claim_year") == 2024).select("claimid")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(claim_year" in text
    assert "ReadSchema: struct<claimid:string>" in text


def test_csv_feeds_read_under_declared_types(spark, scratch):
    path = f"{scratch}/labels.csv"
    with open(path, "w") as fh:
        fh.write(" Provider ,PotentialFraud\nP1, Yes\nP2,No\n")
    got = read_raw(spark, path, schemas.PROVIDER_LABELS, fmt="csv").collect()
    assert [(r["provider"], r["potentialfraud"]) for r in got] == [("P1", " Yes"), ("P2", "No")]
    amounts = f"{scratch}/out.csv"
    names = schemas.OUTPATIENT_FEED.fieldNames()
    lines = [{"claimid": c, "insuranceclaimamtreimbursed": amount, "receivedat": "2024-01-02 03:04:05"} for c, amount in (("C1", "12.5"), ("C2", "NA"))]
    with open(amounts, "w") as fh:
        fh.write("\n".join([",".join(n.upper() for n in names), *(",".join(x.get(n, "") for n in names) for x in lines)]) + "\n")
    rows = read_raw(spark, amounts, schemas.OUTPATIENT_FEED, fmt="csv").collect()
    assert [r["insuranceclaimamtreimbursed"] for r in rows] == [12.5, None]
    assert rows[0]["receivedat"] == dt.datetime(2024, 1, 2, 3, 4, 5)
