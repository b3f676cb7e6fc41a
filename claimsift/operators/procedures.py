"""What the procedures billed on claims give away: services already covered by wider ones, and days with more work than hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.curate import OUTPATIENT, UNIFIED_CLAIMS_SQL
from claimsift.sources.storage import saved

MINUTES_OF_A_DAY = 24 * 60

VISIT = ["provider", "beneid", "claimstartdt"]


def listed_procedures(claim_procedures: DataFrame) -> DataFrame:
    """``(claimid, procedure)`` for every entry on a claim.

    Codes are compared without surrounding spaces and in upper case; null and empty ones count for nothing, and a
    row delivered again counts once.
    """
    lists = claim_procedures.groupBy("claimid").agg(F.flatten(F.collect_set("procedurecodes")).alias("codes"))
    codes = lists.select("claimid", F.explode("codes").alias("code"))
    return codes.select("claimid", F.upper(F.trim("code")).alias("procedure")).where("procedure <> ''")


def billed_procedures(claim_procedures: DataFrame) -> DataFrame:
    """``(claimid, procedure, times)``: how often each claim lists a procedure."""
    return listed_procedures(claim_procedures).groupBy("claimid", "procedure").agg(F.count("*").alias("times"))


def covering_procedures(procedures: DataFrame) -> DataFrame:
    """``(procedure, wider)`` for every wider procedure whose fee covers one, directly or through others.

    Each pass joins the known steps to one another, so a chain of n procedures takes about log2(n) passes.  Loops end,
    since a pass that finds no new pair is the last; a procedure never covers itself.
    """
    known = procedures.where("includedin <> procedure").select("procedure", F.col("includedin").alias("wider")).distinct()
    known, before = saved(known, "covering-procedures"), 0
    while (count := known.count()) > before:
        onward = known.select(F.col("procedure").alias("wider"), F.col("wider").alias("widest"))
        longer = known.join(onward, "wider").where("procedure <> widest").select("procedure", F.col("widest").alias("wider"))
        known, before = saved(known.unionByName(longer).distinct(), "covering-procedures"), count
    return known


def unbundled_procedures(unified: DataFrame, claim_procedures: DataFrame, procedures: DataFrame) -> DataFrame:
    """Procedures that a provider billed beside a wider one for the same patient and day, with the fees to claim back.

    One row per provider, patient, day and procedure.  ``times_billed`` counts every entry on the ``claimids`` that list
    the procedure, each claim id once.
    """
    covering = covering_procedures(procedures)
    related = covering.select(F.explode(F.array("procedure", "wider")).alias("procedure")).distinct()
    claims = unified.dropna(subset=["claimid", *VISIT]).select("claimid", *VISIT).distinct()
    items = billed_procedures(claim_procedures).join(related, "procedure", "left_semi")
    billed = saved(claims.join(items, "claimid").groupBy(*VISIT, "procedure").agg(
        F.sort_array(F.collect_set("claimid")).alias("claimids"), F.sum("times").alias("times_billed")), "billed-procedures")
    wider = billed.select(*VISIT, F.col("procedure").alias("wider"))
    covered = (billed.select(*VISIT, "procedure").join(covering, "procedure").join(wider, [*VISIT, "wider"])
               .groupBy(*VISIT, "procedure").agg(F.sort_array(F.collect_set("wider")).alias("wider_procedures")))
    fees = procedures.select("procedure", F.coalesce(F.nanvl("fee", F.lit(0.0)), F.lit(0.0)).alias("fee"))
    return (covered.join(billed, [*VISIT, "procedure"]).join(fees, "procedure")
            .select(*VISIT, "procedure", "wider_procedures", "claimids", "times_billed", (F.col("fee") * F.col("times_billed")).alias("excess_fee")))


def impossible_days(unified: DataFrame, claim_procedures: DataFrame, procedures: DataFrame, limit: int = MINUTES_OF_A_DAY) -> DataFrame:
    """Days on which a physician was billed for more than ``limit`` minutes of work, over all providers.

    Only office visits that began and ended on one day count, each claim id once for a physician and day.  Procedures
    that are unknown or have no working time add nothing.
    """
    visits = (unified.where((F.col("claim_type") == OUTPATIENT) & F.col("claimid").isNotNull() & F.col("attendingphysician").isNotNull()
                            & (F.col("claimstartdt") == F.col("claimenddt")))
              .groupBy("attendingphysician", F.col("claimstartdt").alias("service_day"), "claimid").agg(F.collect_set("provider").alias("providers")))
    # Each entry adds its minutes at once; counting entries by procedure first would hold them all in memory.
    work = (listed_procedures(claim_procedures).join(procedures.select("procedure", "minutes"), "procedure")
            .groupBy("claimid").agg(F.sum("minutes").alias("minutes")))
    return (visits.join(work, "claimid", "left").groupBy("attendingphysician", "service_day").agg(
                F.sum("minutes").alias("total_minutes"), F.count("*").alias("claim_count"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("providers")))).alias("providers"))
            .where(F.col("total_minutes") > limit))


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---

_ITEMS_SQL = """
items AS (SELECT claimid, upper(trim(code, ' ')) AS procedure, COUNT(*) AS times
          FROM (SELECT claimid, unnest(codes) AS code FROM (SELECT DISTINCT ClaimID AS claimid, ProcedureCodes AS codes FROM claim_procedures))
          WHERE trim(code, ' ') <> '' GROUP BY ALL)
"""

UNBUNDLED_PROCEDURES_SQL = f"""
WITH RECURSIVE {_ITEMS_SQL},
covering AS (SELECT Procedure AS p, IncludedIn AS w FROM procedures WHERE IncludedIn IS NOT NULL
             UNION SELECT c.p, n.IncludedIn FROM covering c JOIN procedures n ON n.Procedure = c.w WHERE n.IncludedIn IS NOT NULL),
billed AS (SELECT provider, beneid, claimstartdt, claimid, procedure, times
           FROM (SELECT DISTINCT provider, beneid, claimstartdt, claimid FROM ({UNIFIED_CLAIMS_SQL}) u) JOIN items USING (claimid)
           WHERE provider IS NOT NULL AND beneid IS NOT NULL AND claimstartdt IS NOT NULL),
found AS (SELECT b.provider, b.beneid, b.claimstartdt, b.procedure, list_sort(list(DISTINCT x.procedure)) AS wider_procedures
          FROM billed b JOIN covering c ON c.p = b.procedure AND c.w <> c.p
          JOIN billed x ON x.provider = b.provider AND x.beneid = b.beneid AND x.claimstartdt = b.claimstartdt AND x.procedure = c.w GROUP BY ALL)
SELECT f.provider, f.beneid, f.claimstartdt, f.procedure, f.wider_procedures, list_sort(list(b.claimid)) AS claimids,
       CAST(SUM(b.times) AS BIGINT) AS times_billed, CAST(SUM(b.times) * COALESCE(any_value(p.Fee), 0) AS DOUBLE) AS excess_fee
FROM found f JOIN billed b USING (provider, beneid, claimstartdt, procedure) JOIN procedures p ON p.Procedure = f.procedure
GROUP BY ALL
"""

IMPOSSIBLE_DAYS_SQL = f"""
WITH {_ITEMS_SQL},
work AS (SELECT claimid, SUM(Minutes * times) AS minutes FROM items JOIN procedures USING (procedure) GROUP BY claimid),
visits AS (SELECT attendingphysician, claimstartdt AS service_day, claimid, provider FROM ({UNIFIED_CLAIMS_SQL}) u
           WHERE claim_type = 'OUTPATIENT' AND claimstartdt = claimenddt AND claimid IS NOT NULL AND attendingphysician IS NOT NULL),
days AS (SELECT attendingphysician, service_day, CAST(SUM(minutes) AS BIGINT) AS total_minutes, COUNT(*) AS claim_count
         FROM (SELECT DISTINCT attendingphysician, service_day, claimid FROM visits) LEFT JOIN work USING (claimid) GROUP BY ALL)
SELECT attendingphysician, service_day, total_minutes, claim_count,
       COALESCE(list_sort(list(DISTINCT provider) FILTER (WHERE provider IS NOT NULL)), []) AS providers
FROM days JOIN visits USING (attendingphysician, service_day) WHERE total_minutes > {MINUTES_OF_A_DAY} GROUP BY ALL
"""
