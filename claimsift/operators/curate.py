"""Curation: raw claim feeds, patients and provider labels to one curated row per claim line.

The two feeds are aligned to common names and unioned; the patient table is
reduced to the few derived columns the features need (birth date, condition
count, deceased flag) before it is joined, which keeps the shuffle narrow; the
provider labels are encoded and collapsed to one row per provider so that
repeated label rows cannot repeat claims.  Both joins are left joins on
non-unique claim keys against unique dimension keys, so every claim line
survives exactly once.

At scale the patient join is a sort-merge join on ``beneid``; the label table
(one row per provider) is turned into a broadcast by adaptive execution when
its measured size allows, and otherwise shuffled, with skewed providers split
by the skew-join optimisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.functions.dates import completed_years, parse_date
from claimsift.functions.labels import fraud_flag
from claimsift.sources.feeds import ClaimTables

INPATIENT = "INPATIENT"
OUTPATIENT = "OUTPATIENT"


def _shape_feed(feed: DataFrame, claim_type: str, amount_col: str, has_stay: bool) -> DataFrame:
    stay_admit = parse_date("clmadmitdt") if has_stay else F.lit(None).cast("date")
    stay_discharge = parse_date("clmdischargedt") if has_stay else F.lit(None).cast("date")
    return feed.select(
        "claimid", "beneid", "provider",
        F.lit(claim_type).alias("claim_type"),
        parse_date("clmfromdt").alias("claimstartdt"),
        parse_date("clmthrudt").alias("claimenddt"),
        stay_admit.alias("clmadmitdt"),
        stay_discharge.alias("clmdischargedt"),
        "attendingphysician", "operatingphysician", "clm_pass_bhnd_code_1",
        F.coalesce(F.col(amount_col), F.lit(0.0)).alias("inscclaimamtreimbursed"),
        "deductibleamtpaid", "receivedat",
    )


def unify_claims(outpatient: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Align both feeds (already under their declared schemas) into one typed claim table.

    ``claim_type`` records the feed; dates are parsed strictly; each feed's
    amount lands in ``inscclaimamtreimbursed`` with NULL as 0.0; outpatient
    stay dates are NULL.  Repeated lines stay.
    """
    return _shape_feed(inpatient, INPATIENT, "inpatientclaimamrtreimbursed", True).unionByName(
        _shape_feed(outpatient, OUTPATIENT, "insuranceclaimamtreimbursed", False))


def encode_provider_labels(labels: DataFrame) -> DataFrame:
    """One row per provider with ``is_fraud`` 0/1; repeated label rows count once."""
    return labels.groupBy("provider").agg(F.max(fraud_flag("potentialfraud")).cast("int").alias("is_fraud"))


def beneficiary_profile(beneficiaries: DataFrame) -> DataFrame:
    """Per patient: parsed birth and death dates, number of chronic conditions present, deceased flag."""
    conditions = [c for c in beneficiaries.columns if c.startswith("chroniccond_")]
    present = sum((F.when(F.col(c) == 1, 1).otherwise(0) for c in conditions), F.lit(0))
    dod = parse_date("dod")
    return beneficiaries.select(
        "beneid",
        parse_date("dob").alias("dob"),
        dod.alias("dod"),
        present.cast("int").alias("chronic_condition_count"),
        F.when(dod.isNotNull(), 1).otherwise(0).cast("int").alias("is_deceased"),
    )


def curate(unified: DataFrame, profile: DataFrame, provider_flags: DataFrame) -> DataFrame:
    """Join unified claims to patient profiles and provider flags and derive the claim features."""
    patients = profile.select("beneid", "dob", "chronic_condition_count", "is_deceased")
    joined = unified.join(patients, "beneid", "left").join(provider_flags, "provider", "left")
    start, end = F.col("claimstartdt"), F.col("claimenddt")
    curated = joined.select(
        "claimid", "beneid", "provider", "claim_type",
        "claimstartdt", "claimenddt", "clmadmitdt", "clmdischargedt",
        "inscclaimamtreimbursed", "deductibleamtpaid",
        "attendingphysician", "operatingphysician", "clm_pass_bhnd_code_1",
        completed_years("dob", start).alias("patient_age"),
        "chronic_condition_count", "is_deceased",
        F.datediff(end, start).cast("int").alias("claim_duration_days"),
        F.when(F.col("claim_type") == F.lit(INPATIENT), F.datediff("clmdischargedt", "clmadmitdt"))
         .otherwise(F.lit(0)).cast("int").alias("los_days"),
        "is_fraud",
        F.year(start).cast("int").alias("claim_year"),
        F.month(start).cast("int").alias("claim_month"),
        "receivedat",
    )
    return curated.select([F.col(f.name).cast(f.dataType) for f in schemas.CURATED_CLAIMS.fields])


def unified_from_tables(spark: SparkSession, tables: ClaimTables) -> DataFrame:
    return unify_claims(tables.outpatient_df(spark), tables.inpatient_df(spark))


def curated_from_tables(spark: SparkSession, tables: ClaimTables, unified: DataFrame | None = None) -> DataFrame:
    """The curated claims of the raw tables, as one lazy plan (no gate, no write)."""
    if unified is None:
        unified = unified_from_tables(spark, tables)
    return curate(unified,
                  beneficiary_profile(tables.beneficiaries_df(spark)),
                  encode_provider_labels(tables.labels_df(spark)))


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---

def _strict_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


UNIFIED_CLAIMS_SQL = f"""
SELECT ClaimID AS claimid, BeneID AS beneid, Provider AS provider, 'INPATIENT' AS claim_type,
       {_strict_date('ClmFromDt')} AS claimstartdt, {_strict_date('ClmThruDt')} AS claimenddt,
       {_strict_date('ClmAdmitDt')} AS clmadmitdt, {_strict_date('ClmDischargeDt')} AS clmdischargedt,
       AttendingPhysician AS attendingphysician, OperatingPhysician AS operatingphysician,
       Clm_Pass_Bhnd_Code_1 AS clm_pass_bhnd_code_1,
       COALESCE(InpatientClaimAmrtReimbursed, 0.0) AS inscclaimamtreimbursed,
       DeductibleAmtPaid AS deductibleamtpaid, ReceivedAt AS receivedat
FROM inpatient_claims
UNION ALL
SELECT ClaimID, BeneID, Provider, 'OUTPATIENT',
       {_strict_date('ClmFromDt')}, {_strict_date('ClmThruDt')}, CAST(NULL AS DATE), CAST(NULL AS DATE),
       AttendingPhysician, OperatingPhysician, Clm_Pass_Bhnd_Code_1,
       COALESCE(InsuranceClaimAmtReimbursed, 0.0), DeductibleAmtPaid, ReceivedAt
FROM outpatient_claims
"""

_CONDITION_SUM = " + ".join(f"(CASE WHEN {c} = 1 THEN 1 ELSE 0 END)" for c in schemas.CHRONIC_CONDITIONS)

BENEFICIARY_PROFILE_SQL = f"""
SELECT BeneID AS beneid, {_strict_date('DOB')} AS dob, {_strict_date('DOD')} AS dod,
       CAST({_CONDITION_SUM} AS INTEGER) AS chronic_condition_count,
       CAST(CASE WHEN {_strict_date('DOD')} IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_deceased
FROM beneficiaries
"""

PROVIDER_FRAUD_FLAGS_SQL = """
SELECT Provider AS provider,
       CAST(MAX(CASE WHEN upper(trim(PotentialFraud, ' ')) = 'YES' THEN 1 ELSE 0 END) AS INTEGER) AS is_fraud
FROM provider_labels
GROUP BY Provider
"""

CURATED_CLAIMS_SQL = f"""
WITH u AS ({UNIFIED_CLAIMS_SQL}), b AS ({BENEFICIARY_PROFILE_SQL}), l AS ({PROVIDER_FRAUD_FLAGS_SQL})
SELECT u.claimid, u.beneid, u.provider, u.claim_type, u.claimstartdt, u.claimenddt, u.clmadmitdt, u.clmdischargedt,
       u.inscclaimamtreimbursed, u.deductibleamtpaid, u.attendingphysician, u.operatingphysician,
       u.clm_pass_bhnd_code_1,
       CAST(year(u.claimstartdt) - year(b.dob)
            - CASE WHEN month(u.claimstartdt) < month(b.dob)
                     OR (month(u.claimstartdt) = month(b.dob) AND day(u.claimstartdt) < day(b.dob))
                   THEN 1 ELSE 0 END AS INTEGER) AS patient_age,
       b.chronic_condition_count, b.is_deceased,
       CAST(u.claimenddt - u.claimstartdt AS INTEGER) AS claim_duration_days,
       CAST(CASE WHEN u.claim_type = 'INPATIENT' THEN u.clmdischargedt - u.clmadmitdt ELSE 0 END AS INTEGER) AS los_days,
       l.is_fraud,
       CAST(year(u.claimstartdt) AS INTEGER) AS claim_year, CAST(month(u.claimstartdt) AS INTEGER) AS claim_month,
       u.receivedat
FROM u LEFT JOIN b ON u.beneid = b.beneid LEFT JOIN l ON u.provider = l.provider
"""

MONTHLY_CLAIM_COUNTS_SQL = f"""
SELECT claim_year, claim_month, claim_type, COUNT(*) AS claim_count,
       SUM(inscclaimamtreimbursed) AS total_amount, COUNT(DISTINCT provider) AS provider_count
FROM ({CURATED_CLAIMS_SQL}) c
GROUP BY claim_year, claim_month, claim_type
"""
