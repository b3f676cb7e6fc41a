"""Streaming jobs: exactly-once landing across restarts, and stream-side rules equal to their batch forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import curate, rules
from claimsift.plans import jobs
from claimsift.sources.feeds import ClaimTables
from claimsift.sources.layers import read_curated, read_layer
from claimsift.streaming import detect, ingest
from tests.builders import BENE_COLS, IN_COLS, OUT_COLS, bene_row, in_line, out_line, schema
from tests.conftest import as_multiset, assert_matches_sql, duck_over

T = dt.datetime(2024, 3, 1, 8, 0, 0)


def deliver(spark, folder, outpatient=(), inpatient=()):
    """Append one delivery (one file per feed) to the feed folders."""
    spark.createDataFrame(list(outpatient), schema(OUT_COLS)).coalesce(1).write.mode("append").parquet(
        f"{folder}/outpatient_claims.parquet")
    spark.createDataFrame(list(inpatient), schema(IN_COLS)).coalesce(1).write.mode("append").parquet(
        f"{folder}/inpatient_claims.parquet")


def dimensions(spark, folder):
    spark.createDataFrame([bene_row("B1"), bene_row("B2")], schema(BENE_COLS)) \
        .write.parquet(f"{folder}/beneficiaries.parquet")
    spark.createDataFrame([("P1", "Yes")], "Provider string, PotentialFraud string") \
        .write.parquet(f"{folder}/provider_labels.parquet")


FIRST = [out_line("C1", "B1", "P1", "2024-02-01", 10.0, T), out_line("C1", "B1", "P1", "2024-02-01", 10.0, T),
         out_line(None, "B1", "P1", "2024-02-03", 5.0, T), out_line("C7", "B2", "P1", "NA", 1.0, T)]
SECOND = [out_line("C2", "B1", "P1", "2024-02-01", 10.0, T + dt.timedelta(days=40)),
          out_line("C3", "B2", "P1", "2024-02-05", 3.0, T + dt.timedelta(days=400))]
SECOND_IN = [in_line("C4", "B2", "P1", "2024-02-05", 3.0, T + dt.timedelta(days=2))]


def test_landing_is_exactly_once_across_restarts(spark, scratch):
    feeds, out = f"{scratch}/feeds", f"{scratch}/landed"
    tables = ClaimTables(feeds)
    deliver(spark, feeds, FIRST)
    ingest.ingest_new_claims(spark, tables, out, f"{scratch}/ck").awaitTermination()
    assert read_layer(spark, out, schemas.UNIFIED_CLAIMS).count() == 4
    deliver(spark, feeds, SECOND, SECOND_IN)
    ingest.ingest_new_claims(spark, tables, out, f"{scratch}/ck").awaitTermination()
    ingest.ingest_new_claims(spark, tables, out, f"{scratch}/ck").awaitTermination()
    landed = read_layer(spark, out, schemas.UNIFIED_CLAIMS)
    batch = curate.unified_from_tables(spark, tables)
    cols = landed.columns
    assert as_multiset(landed.collect(), cols) == as_multiset(batch.collect(), cols)
    assert landed.count() == 7


def test_streamed_curation_equals_batch_curation(spark, scratch):
    feeds, out = f"{scratch}/feeds", f"{scratch}/curated"
    dimensions(spark, feeds)
    tables = ClaimTables(feeds)
    deliver(spark, feeds, FIRST)
    q = ingest.stream_curate_claims(spark, tables, out, f"{scratch}/ck")
    q.awaitTermination()
    assert ingest.batch_quality(q)[0]["rows"] == 4
    deliver(spark, feeds, SECOND, SECOND_IN)
    ingest.stream_curate_claims(spark, tables, out, f"{scratch}/ck").awaitTermination()
    streamed = read_curated(spark, out)
    batch = curate.curated_from_tables(spark, tables)
    cols = streamed.columns
    assert as_multiset(streamed.collect(), cols) == as_multiset(batch.collect(), cols)


def test_streamed_duplicates_flag_the_earlier_twin_once(spark, scratch):
    feeds = f"{scratch}/feeds"
    tables = ClaimTables(feeds)
    flags = f"{scratch}/flags"

    def detect_arrived():
        queries = detect.run_duplicate_detection(lambda: ingest.arriving_claims(spark, tables), flags)
        for query in queries:
            query.awaitTermination()
        return queries[1].lastProgress

    deliver(spark, feeds, FIRST)
    progress = detect_arrived()
    assert any("rocksdb" in name for name in progress["stateOperators"][0]["customMetrics"])
    first = detect.read_duplicate_flags(spark, flags).collect()
    assert [r["claimid"] for r in first] == ["C1"]
    deliver(spark, feeds, SECOND, SECOND_IN)
    detect_arrived()
    got = sorted(r["claimid"] for r in detect.read_duplicate_flags(spark, flags).collect())
    unified = curate.unified_from_tables(spark, tables)
    batch = sorted(r["claimid"] for r in rules.flag_duplicates(unified).where(F.col("claimid").isNotNull())
                   .collect())
    assert got == batch == ["C1", "C2", "C3", "C4"]


def test_streamed_windows_equal_batch_windows(spark, scratch):
    feeds, root = f"{scratch}/feeds", f"{scratch}/windows"
    tables = ClaimTables(feeds)
    day = "2024-01-20"
    burst = [out_line(f"W{i}", f"B{i % 3}", "P5", day, float(i), T) for i in range(40)]
    late = [out_line(f"L{i}", f"B{i % 5}", "P5", day, 2.0, T + dt.timedelta(days=200)) for i in range(15)]
    deliver(spark, feeds, burst)
    for q in detect.run_window_tracking(spark, lambda: ingest.arriving_claims(spark, tables), root):
        q.awaitTermination()
    assert detect.read_busy_windows(spark, root).count() == 0
    deliver(spark, feeds, late)
    for q in detect.run_window_tracking(spark, lambda: ingest.arriving_claims(spark, tables), root):
        q.awaitTermination()
    streamed = detect.read_busy_windows(spark, root).collect()
    batch = rules.provider_windows(curate.unified_from_tables(spark, tables)).collect()
    cols = ["provider", "window_start", "window_end", "claims_in_window", "unique_patients", "avg_claim_amt"]
    assert as_multiset(streamed, cols) == as_multiset(batch, cols)
    assert streamed[0]["claims_in_window"] == 55 and streamed[0]["unique_patients"] == 5


def test_stream_jobs_on_test_tables(spark, sf001):
    con = duck_over(sf001)
    assert_matches_sql(jobs.stream_provider_windows(spark, sf001), con, rules.PROVIDER_WINDOWS_SQL)
    streamed = jobs.stream_flag_duplicates(spark, sf001)
    batch = jobs.flag_duplicates(spark, sf001).where(F.col("claimid").isNotNull())
    cols = batch.columns
    assert as_multiset(streamed.collect(), cols) == as_multiset(batch.collect(), cols)


def test_quality_is_reported_per_micro_batch(spark, scratch):
    feeds, out = f"{scratch}/feeds", f"{scratch}/curated"
    dimensions(spark, feeds)
    deliver(spark, feeds, FIRST)
    deliver(spark, feeds, SECOND, SECOND_IN)
    query = ingest.stream_curate_claims(spark, ClaimTables(feeds), out, f"{scratch}/ck", max_files_per_trigger=1)
    query.awaitTermination()
    reports = ingest.batch_quality(query)
    assert len(reports) >= 2
    assert sum(r["rows"] for r in reports) == 7
    assert any(r["null_claim_id_pct"] > 0 for r in reports)
