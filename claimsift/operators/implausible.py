"""Claim lines that cannot be right as delivered, and services that cannot have taken place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.dates import parse_date
from claimsift.operators.curate import BENEFICIARY_PROFILE_SQL, INPATIENT, OUTPATIENT, UNIFIED_CLAIMS_SQL
from claimsift.operators.intervals import join_within
from claimsift.operators.rules import DUPLICATE_KEYS

DATES = ("clmfromdt", "clmthrudt", "clmadmitdt", "clmdischargedt")
CLAIM_VALUES = ("provider", "beneid", "claim_type", "claimstartdt", "inscclaimamtreimbursed")


def _faulty(feed: DataFrame, claim_type: str, amount: str) -> DataFrame:
    unreadable = F.lit(False)
    for c in DATES:
        if c in feed.columns:
            unreadable = unreadable | (F.col(c).isNotNull() & parse_date(c).isNull())
    reasons = F.array_compact(F.array(
        F.when(unreadable, "BAD_DATE"), F.when(F.col("claimid").isNull(), "MISSING_CLAIM_ID"),
        F.when(F.col("provider").isNull(), "MISSING_PROVIDER"), F.when(F.col(amount) < 0, "NEGATIVE_AMOUNT")))
    dates = [F.col(c) if c in feed.columns else F.lit(None).cast("string").alias(c) for c in DATES]
    return (feed.select(F.lit(claim_type).alias("claim_type"), "claimid", "beneid", "provider", *dates,
                        F.col(amount).alias("amount"), "receivedat", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def faulty_lines(outpatient: DataFrame, inpatient: DataFrame) -> DataFrame:
    """Lines of both feeds, as delivered, that lack an id or provider or have a negative amount or unreadable date."""
    return _faulty(outpatient, OUTPATIENT, "insuranceclaimamtreimbursed").unionByName(
        _faulty(inpatient, INPATIENT, "inpatientclaimamrtreimbursed"))


def impossible_claims(unified: DataFrame, profile: DataFrame) -> DataFrame:
    """Claims for services after the patient's death, or during a stay in another provider's hospital.

    One row per claim id and reason.  The days of admission and discharge do not count as during a stay.
    """
    claims = unified.where(F.col("claimid").isNotNull()).select("claimid", *CLAIM_VALUES)
    deaths = profile.where(F.col("dod").isNotNull()).groupBy("beneid").agg(F.min("dod").alias("dod"))
    late = (claims.join(deaths, "beneid").where("claimstartdt > dod").dropDuplicates(["claimid"])
            .select("claimid", F.lit("AFTER_DEATH").alias("reason"), *CLAIM_VALUES,
                    F.lit(None).cast("array<string>").alias("stay_claimids")))
    stays = (unified.where((F.col("claim_type") == INPATIENT) & F.col("claimid").isNotNull() & F.col("provider").isNotNull()
                           & (F.datediff("clmdischargedt", "clmadmitdt") > 1))
             .select("beneid", F.col("claimid").alias("stay"), F.col("provider").alias("hospital"),
                     F.date_add("clmadmitdt", 1).alias("inner_from"), F.col("clmdischargedt").alias("inner_to"))
             .distinct())
    during = (join_within(claims, stays, "beneid", "claimstartdt", "inner_from", "inner_to").where("provider <> hospital and claimid <> stay")
              .groupBy("claimid").agg(F.first(F.struct(*CLAIM_VALUES)).alias("c"), F.sort_array(F.collect_set("stay")).alias("stay_claimids"))
              .select("claimid", F.lit("DURING_STAY").alias("reason"), "c.*", "stay_claimids"))
    return late.unionByName(during)


def recoverable_payments(unified: DataFrame, impossible: DataFrame) -> DataFrame:
    """Per provider, the claims paid again and the other impossible ones, with their amounts.

    Lines sharing a claim id are one payment, the earliest.  Of claims with equal duplicate keys the
    first is due and the others are repeats; a repeat does not count as impossible too.
    """
    amount = F.col("inscclaimamtreimbursed")
    paid = unified.where(F.col("claimid").isNotNull() & F.col("provider").isNotNull() & (amount > 0) & ~F.isnan(amount))
    when = F.struct(F.col("receivedat").isNull().alias("undated"), "receivedat")
    claims = (paid.groupBy("claimid").agg(F.min(F.struct(when.alias("received"), *DUPLICATE_KEYS)).alias("c"))
              .select("claimid", "c.*"))
    first = (claims.dropna(subset=DUPLICATE_KEYS).groupBy(*DUPLICATE_KEYS)
             .agg(F.min(F.struct("received", "claimid")).alias("first")))
    listed = impossible.select("claimid").distinct().withColumn("listed", F.lit(True))
    repeat = F.coalesce(F.col("first.claimid") != F.col("claimid"), F.lit(False))
    judged = (claims.join(first, DUPLICATE_KEYS, "left").withColumn("repeat", repeat).join(listed, "claimid", "left")
              .withColumn("impossible", ~F.col("repeat") & F.col("listed").isNotNull()).where("repeat or impossible"))
    total = lambda kind: F.sum(F.when(F.col(kind), amount).otherwise(0.0))
    return judged.groupBy("provider").agg(
        F.count_if("repeat").alias("repeat_claims"), total("repeat").alias("repeat_amount"),
        F.count_if("impossible").alias("impossible_claims"), total("impossible").alias("impossible_amount"),
        F.sum(amount).alias("recoverable_amount"))


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---

IMPOSSIBLE_CLAIM_REASONS_SQL = f"""
WITH u AS ({UNIFIED_CLAIMS_SQL}), b AS ({BENEFICIARY_PROFILE_SQL})
SELECT DISTINCT u.claimid, 'AFTER_DEATH' AS reason, CAST(NULL AS VARCHAR[]) AS stay_claimids
FROM u JOIN b ON u.beneid = b.beneid WHERE u.claimstartdt > b.dod AND u.claimid IS NOT NULL
UNION ALL
SELECT u.claimid, 'DURING_STAY', list_sort(list(DISTINCT s.claimid))
FROM u JOIN u s ON s.claim_type = 'INPATIENT' AND u.beneid = s.beneid AND u.provider <> s.provider AND u.claimid <> s.claimid
     AND u.claimstartdt > s.clmadmitdt AND u.claimstartdt < s.clmdischargedt
GROUP BY u.claimid
"""
