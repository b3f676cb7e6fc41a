"""How well a fraud score separates labelled fraud from non-fraud: exact ROC AUC per group.

AUC is the probability that a random positive outscores a random negative,
ties counting one half.  It is computed from counts per distinct score:
each positive earns the negatives strictly below its score plus half the
negatives tied with it.  The running count of negatives is a prefix sum,
computed in two levels so that no task has to hold all scores: scores are
cut into fixed buckets; bucket totals give each bucket's offset (a small
table of groups x buckets), and a window inside each bucket gives the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.operators.scoring import LABELLED_ROWS_ALL_VERSIONS_SQL, score_all_versions

SCORE_BUCKETS = 1024


def auc_by_group(df: DataFrame, group: str, score: str = "fraud_score", label: str = "is_fraud",
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per ``group``: scored rows, positive rows and exact AUC (NULL if either label is absent).

    ``score`` must lie in [0, 1] (a probability); rows with a NULL label are ignored.
    """
    s = F.col(score).cast("double")
    per_score = (df.where(F.col(label).isNotNull())
                 .groupBy(group, s.alias("s"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
                 .withColumn("bucket", F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)),
                                               F.lit(buckets - 1)).cast("int")))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_score.groupBy(group, "bucket").agg(F.sum("neg").alias("bucket_neg"))
               .withColumn("neg_before_bucket", F.coalesce(F.sum("bucket_neg").over(before), F.lit(0)))
               .select(group, "bucket", "neg_before_bucket"))
    below = Window.partitionBy(group, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    wins = F.col("pos") * (F.col("neg_before_bucket") + F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    totals = (ranked.join(offsets, [group, "bucket"], "inner")
              .groupBy(group)
              .agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(wins).alias("w")))
    auc: Column = F.when((F.col("p") > 0) & (F.col("n") > 0),
                         F.col("w") / (F.col("p").cast("double") * F.col("n").cast("double")))
    return totals.select(group, (F.col("p") + F.col("n")).cast("long").alias("scored_rows"),
                         F.col("p").cast("long").alias("fraud_rows"), auc.cast("double").alias("auc"))


def evaluate_model_versions(curated: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per stored model version: labelled curated rows scored, fraud rows among them, and AUC."""
    labelled = curated.where(F.col("is_fraud").isNotNull())
    return auc_by_group(score_all_versions(labelled, nodes), "model_id")


# --- Expected-result SQL (DuckDB) over the raw tables. ---

EVALUATE_MODEL_VERSIONS_SQL = f"""
WITH s AS ({LABELLED_ROWS_ALL_VERSIONS_SQL}),
g AS (SELECT model_id, CAST(fraud_score AS DOUBLE) AS fs, COUNT(*) FILTER (WHERE is_fraud = 1) AS pos,
             COUNT(*) FILTER (WHERE is_fraud <> 1) AS neg FROM s GROUP BY model_id, CAST(fraud_score AS DOUBLE)),
c AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_id ORDER BY fs
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT model_id, CAST(SUM(pos + neg) AS BIGINT) AS scored_rows, CAST(SUM(pos) AS BIGINT) AS fraud_rows,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM c GROUP BY model_id
"""
