"""Late files, columns that only some files have, NaN amounts and signed years."""

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimsift.functions.dates import parse_date
from claimsift.operators import rules
from claimsift.plans import jobs
from claimsift.sources.feeds import read_raw, read_raw_stream

FEED = StructType([StructField("claimid", StringType()), StructField("amount", DoubleType())])


def _deliver(spark, folder, name, rows, schema, days_old=0):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}-{name}")
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{name}.parquet"
    os.rename(f"{folder}-{name}/{part}", target)
    when = time.time() - days_old * 86400
    os.utime(target, (when, when))


def test_late_files_and_later_columns_are_read(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _deliver(spark, folder, "a", [("A",)], "ClaimID string")
    _deliver(spark, folder, "b", [("B", 50.0)], "ClaimID string, Amount double")
    assert {tuple(r) for r in read_raw(spark, folder, FEED).collect()} == {("A", None), ("B", 50.0)}

    def take():
        query = (read_raw_stream(spark, folder, FEED).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
        query.awaitTermination()
        return {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}

    take()
    _deliver(spark, folder, "c", [("C", 7.0)], "ClaimID string, Amount double", days_old=30)
    assert take() == {("A", None), ("B", 50.0), ("C", 7.0)}


def test_missing_column_is_named(spark, tmp_path):
    _deliver(spark, str(tmp_path / "feed"), "a", [("A",)], "ClaimID string")
    with pytest.raises(ValueError, match="amount"):
        read_raw(spark, str(tmp_path / "feed"), FEED)


def test_nan_amount_flags_nothing(spark):
    rows = [(f"C{i}", "P", "B", "INPATIENT", 100.0 + i % 3) for i in range(30)] + [("N", "P", "B", "INPATIENT", float("nan")), ("X", "P", "B", "INPATIENT", 900.0)]
    claims = spark.createDataFrame(rows, f"claimid string, provider string, beneid string, claim_type string, {rules.AMOUNT} double").withColumn("claimstartdt", F.current_date())
    assert [r["claimid"] for r in rules.flag_abnormal_amounts(claims).collect()] == ["X"]


def test_signed_year_is_no_date(spark):
    rows = spark.createDataFrame([("+12024-01-05",), ("2024-01-05",)], "d string").select(parse_date("d").alias("d")).collect()
    assert rows[0]["d"] is None and rows[1]["d"] is not None


@pytest.mark.parametrize("job", [jobs.monthly_claim_counts, jobs.duplicate_groups, jobs.flag_duplicates, jobs.amount_stats, jobs.flag_abnormal_amounts,
                                 jobs.provider_windows, jobs.flag_high_frequency, jobs.flag_high_frequency_rolling, jobs.rolling_only_busy_providers])
def test_rules_do_not_read_patients(spark, sf0001, job):
    assert not any("beneficiaries" in f for f in job(spark, sf0001).inputFiles())
