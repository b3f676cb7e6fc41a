"""Hospital stays of one patient that overlap, so that the same nights are billed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.curate import INPATIENT, UNIFIED_CLAIMS_SQL
from claimsift.operators.intervals import join_within


def overlapping_stays(unified: DataFrame) -> DataFrame:
    """Pairs of claims for stays of one patient that share at least one night, each pair once.

    A stay's nights run from admission to the day before discharge.  Of two stays that overlap, one begins during the
    other, so only first nights are looked up in stays.
    """
    stays = (unified.where((F.col("claim_type") == INPATIENT) & F.col("claimid").isNotNull() & F.col("beneid").isNotNull()
                           & (F.col("clmadmitdt") < F.col("clmdischargedt")))
             .select("beneid", "claimid", "provider", F.col("clmadmitdt").alias("admitted"), F.col("clmdischargedt").alias("discharged")).distinct())
    later = stays.select("beneid", *(F.col(c).alias(f"later_{c}") for c in stays.columns if c != "beneid"))
    pairs = join_within(later, stays, "beneid", "later_admitted", "admitted", "discharged").where("claimid <> later_claimid")
    earlier_first = F.col("claimid") < F.col("later_claimid")
    either = lambda a, b: F.when(earlier_first, F.col(a)).otherwise(F.col(b))
    return pairs.select(
        F.least("claimid", "later_claimid").alias("first_claimid"), F.greatest("claimid", "later_claimid").alias("second_claimid"), "beneid",
        either("provider", "later_provider").alias("first_provider"), either("later_provider", "provider").alias("second_provider"),
        F.col("later_admitted").alias("first_shared_night"),
        F.datediff(F.least("discharged", "later_discharged"), "later_admitted").alias("shared_nights")).distinct()


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---

OVERLAPPING_STAYS_SQL = f"""
WITH s AS (SELECT DISTINCT claimid, beneid, provider, clmadmitdt AS a, clmdischargedt AS d FROM ({UNIFIED_CLAIMS_SQL}) u
           WHERE claim_type = 'INPATIENT' AND claimid IS NOT NULL AND beneid IS NOT NULL AND clmadmitdt < clmdischargedt)
SELECT DISTINCT x.claimid AS first_claimid, y.claimid AS second_claimid, x.beneid, x.provider AS first_provider, y.provider AS second_provider,
       greatest(x.a, y.a) AS first_shared_night, CAST(least(x.d, y.d) - greatest(x.a, y.a) AS INTEGER) AS shared_nights
FROM s x JOIN s y ON x.beneid = y.beneid AND x.claimid < y.claimid AND x.a < y.d AND y.a < x.d
"""
