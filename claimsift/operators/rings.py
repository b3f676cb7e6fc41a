"""Groups of providers that one hand may steer: tied by shared owners or payee accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.components import components
from claimsift.operators.curate import PROVIDER_FRAUD_FLAGS_SQL, UNIFIED_CLAIMS_SQL

#: What ties two providers together if it is the same for both.
TIES = ("ownerid", "payeeaccount")


def provider_links(providers: DataFrame, ties: tuple[str, ...] = TIES) -> DataFrame:
    """``(a, b)``: each provider with the smallest one that has the same owner or account.

    So a key shared by very many providers gives one link for each of them, not one for each pair.  Keys are
    compared without surrounding spaces and ignoring case; null and empty ones tie nothing.
    """
    keys = F.explode(F.array(*(F.struct(F.lit(t).alias("tie"), F.upper(F.trim(t)).alias("key")) for t in ties)))
    keyed = providers.select("provider", keys.alias("k")).select("provider", "k.tie", "k.key").where("key <> ''")
    shared = keyed.groupBy("tie", "key").agg(F.min("provider").alias("b"), F.max("provider").alias("last")).where("b < last")
    return keyed.join(shared, ["tie", "key"]).select(F.col("provider").alias("a"), "b")


def provider_rings(providers: DataFrame, labels: DataFrame, unified: DataFrame) -> DataFrame:
    """One row per provider of a ring: the ring, its size, its known fraud and the money it billed.

    A ring is a whole group of two or more providers connected by links, directly or through others, and is
    named by its smallest provider.  ``labels`` has one row per provider with ``is_fraud``.
    """
    members = components(provider_links(providers)).select(F.col("node").alias("provider"), F.col("component").alias("ring_id"))
    billed = unified.groupBy("provider").agg(F.sum("inscclaimamtreimbursed").alias("amount"))
    known = members.join(labels, "provider", "left").join(billed, "provider", "left")
    rings = known.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count_if(F.col("is_fraud") == 1).alias("fraud_members"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ring_amount"))
    return (members.join(labels, "provider", "left").join(rings, "ring_id")
            .select("provider", "ring_id", "ring_size", "is_fraud", "fraud_members", "ring_amount"))


# --- Expected-result SQL (DuckDB) over the raw tables, used to test the operators above. ---

PROVIDER_RINGS_SQL = f"""
WITH RECURSIVE
k AS (SELECT Provider AS p, 'o' AS tie, upper(trim(OwnerID, ' ')) AS key FROM providers
      UNION ALL SELECT Provider, 'a', upper(trim(PayeeAccount, ' ')) FROM providers),
l AS (SELECT DISTINCT x.p AS a, y.p AS b FROM k x JOIN k y ON x.tie = y.tie AND x.key = y.key AND x.key <> '' AND x.p <> y.p),
reach AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM reach r JOIN l ON r.b = l.a),
m AS (SELECT a AS provider, min(b) AS ring_id, COUNT(*) AS ring_size FROM reach GROUP BY a),
f AS ({PROVIDER_FRAUD_FLAGS_SQL}),
c AS (SELECT provider, SUM(inscclaimamtreimbursed) AS amount FROM ({UNIFIED_CLAIMS_SQL}) u GROUP BY provider)
SELECT m.provider, m.ring_id, m.ring_size, f.is_fraud,
       COUNT(*) FILTER (WHERE f.is_fraud = 1) OVER w AS fraud_members, COALESCE(SUM(c.amount) OVER w, 0.0) AS ring_amount
FROM m LEFT JOIN f ON m.provider = f.provider LEFT JOIN c ON m.provider = c.provider
WINDOW w AS (PARTITION BY m.ring_id)
"""
