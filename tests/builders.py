"""Hand-built raw tables for boundary tests, written as Parquet with the feeds' mixed-case names.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from claimsift.schemas import CHRONIC_CONDITIONS

OUT_COLS = [("ClaimID", StringType()), ("BeneID", StringType()), ("Provider", StringType()),
            ("ClmFromDt", StringType()), ("ClmThruDt", StringType()), ("AttendingPhysician", StringType()),
            ("OperatingPhysician", StringType()), ("Clm_Pass_Bhnd_Code_1", StringType()),
            ("InsuranceClaimAmtReimbursed", DoubleType()), ("DeductibleAmtPaid", DoubleType()),
            ("ClmDiagnosisCodes", StringType()), ("ReceivedAt", TimestampType())]
IN_COLS = [("ClaimID", StringType()), ("BeneID", StringType()), ("Provider", StringType()),
           ("ClmFromDt", StringType()), ("ClmThruDt", StringType()), ("ClmAdmitDt", StringType()),
           ("ClmDischargeDt", StringType()), ("AttendingPhysician", StringType()),
           ("OperatingPhysician", StringType()), ("Clm_Pass_Bhnd_Code_1", StringType()),
           ("InpatientClaimAmrtReimbursed", DoubleType()), ("DeductibleAmtPaid", DoubleType()),
           ("ClmDiagnosisCodes", StringType()), ("ReceivedAt", TimestampType())]
BENE_COLS = ([("BeneID", StringType()), ("DOB", StringType()), ("DOD", StringType()), ("Gender", IntegerType()),
              ("State", IntegerType()), ("County", IntegerType())]
             + [("ChronicCond_" + c.split("_", 1)[1], IntegerType()) for c in CHRONIC_CONDITIONS])
LABEL_COLS = [("Provider", StringType()), ("PotentialFraud", StringType())]

T0 = dt.datetime(2024, 2, 1, 12, 0, 0)


def schema(cols):
    return StructType([StructField(n, t, True) for n, t in cols])


def out_line(claim, bene, provider, start, amount, received=T0, end=None, deductible=0.0):
    return (claim, bene, provider, start, end or start, "PHY1", None, None, amount, deductible, "A1|B2", received)


SAME_AS_END = object()


def in_line(claim, bene, provider, start, amount, received=T0, end=None, admit=None, discharge=SAME_AS_END,
            deductible=1000.0):
    stay_end = (end or start) if discharge is SAME_AS_END else discharge
    return (claim, bene, provider, start, end or start, admit or start, stay_end,
            "PHY2", "PHY3", None, amount, deductible, "C3", received)


def bene_row(bene, dob="1950-06-15", dod=None, conditions=(1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2)):
    return (bene, dob, dod, 1, 10, 100, *conditions)


def write_tables(spark: SparkSession, folder: str, outpatient=(), inpatient=(), beneficiaries=(), labels=(),
                 model_nodes_from: str | None = None) -> str:
    spark.createDataFrame(list(outpatient), schema(OUT_COLS)).coalesce(1).write.parquet(
        f"{folder}/outpatient_claims.parquet")
    spark.createDataFrame(list(inpatient), schema(IN_COLS)).coalesce(1).write.parquet(
        f"{folder}/inpatient_claims.parquet")
    spark.createDataFrame(list(beneficiaries), schema(BENE_COLS)).coalesce(1).write.parquet(
        f"{folder}/beneficiaries.parquet")
    spark.createDataFrame(list(labels), schema(LABEL_COLS)).coalesce(1).write.parquet(
        f"{folder}/provider_labels.parquet")
    if model_nodes_from:
        spark.read.parquet(f"{model_nodes_from}/fraud_model_nodes.parquet").coalesce(1).write.parquet(
            f"{folder}/fraud_model_nodes.parquet")
    return folder
