"""Why a claim scored as it did: the score it would get with one fact at a time made typical."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.functions.trees import TreeEnsemble
from claimsift.operators.medians import medians
from claimsift.operators.scoring import fill_features, with_fraud_score

FEATURES = schemas.MODEL_FEATURES


def _per_feature(rows: DataFrame, *kept: str | Column) -> DataFrame:
    """One row for each feature of a row, with its name and ``value``."""
    pairs = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES))
    return rows.select(*kept, F.explode(pairs).alias("__pair")).select("*", "__pair.*").drop("__pair")


def typical_values(curated: DataFrame) -> DataFrame:
    """Median of every feature per claim type over all curated lines, NULL and NaN as 0."""
    return medians(_per_feature(fill_features(curated), "claim_type"), ["claim_type", "feature"])


def explain_alerts(alerts: DataFrame, curated: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Six rows per alert, one for each feature: its value, the typical one and the score that would give.

    The further ``typical_score`` lies below ``fraud_score``, the more the feature raised the alert.  All variants
    of an alert are scored together, in the same batches and by the model that raised it.
    """
    typical = typical_values(curated).groupBy("claim_type").agg(F.map_from_entries(F.collect_list(F.struct("feature", "median"))).alias("typical"))
    # One row per claim type.
    variants = (_per_feature(alerts, "claimid", "flag_type", "claim_type", "fraud_score", F.struct(*FEATURES).alias("own"))
                .join(F.broadcast(typical), "claim_type", "left").withColumn("typical_value", F.col("typical")[F.col("feature")]))
    changed = variants.withColumns({f: F.when(F.col("feature") == f, F.col("typical_value")).otherwise(F.col(f"own.{f}").cast("double")) for f in FEATURES})
    return with_fraud_score(changed, ensemble, "typical_score").select(
        "claimid", "flag_type", "feature", "value", "typical_value", F.col("fraud_score").cast("double"), F.col("typical_score").cast("double"))
