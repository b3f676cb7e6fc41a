"""Model training: provider-level split, repeatability, and a saved model that reloads and scores alike."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators import training
from claimsift.operators.scoring import fill_features
from claimsift.plans import jobs


def test_split_keeps_each_provider_on_one_side(spark, sf001):
    curated = jobs._curated(spark, sf001)
    sides = (curated.where(F.col("is_fraud").isNotNull())
             .groupBy("provider").agg(F.countDistinct(training.is_holdout().cast("int")).alias("sides")))
    assert sides.where("sides > 1").count() == 0
    share = curated.select("provider").distinct().select(F.avg(training.is_holdout().cast("int"))).collect()[0][0]
    assert 0.1 < share < 0.3


def test_training_is_repeatable_and_reloads(spark, sf001, scratch):
    curated = jobs._curated(spark, sf001)
    first, auc = training.train_and_evaluate(curated, f"{scratch}/m1")
    second, _ = training.train_and_evaluate(curated, f"{scratch}/m2")
    key = ["claimid", "provider", "is_fraud", "fraud_score"]
    a = sorted(map(repr, first.select(key).collect()))
    assert a == sorted(map(repr, second.select(key).collect()))
    assert auc is None or 0.0 <= auc <= 1.0
    rows = fill_features(curated.where(F.col("is_fraud").isNotNull()).limit(200))
    m1 = training.score_with_model(PipelineModel.load(f"{scratch}/m1"), rows).select("fraud_score").collect()
    m2 = training.score_with_model(PipelineModel.load(f"{scratch}/m1"), rows).select("fraud_score").collect()
    assert m1 == m2 and all(0.0 <= r[0] <= 1.0 for r in m1)


def test_stored_forest_scores_in_a_session_that_observed_a_query(spark, scratch):
    rows = spark.range(200).select(*[(F.col("id") % (7 + i)).cast("double").alias(f) for i, f in enumerate(schemas.MODEL_FEATURES)],
                                   (F.col("id") % 7 > 3).cast("int").alias("is_fraud"), F.col("id").cast("string").alias("provider"),
                                   F.col("id").cast("string").alias("claimid"), F.timestamp_seconds("id").alias("receivedat"))
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get == {"n": 200}
    model = training.stored(training.fit_fraud_model(rows, classifier=RandomForestClassifier(numTrees=3, maxDepth=3, seed=1)), f"{scratch}/model")
    assert training.score_with_model(model, rows).where("fraud_score BETWEEN 0 AND 1").count() == 200


def test_every_row_counts_in_the_cells_that_models_learn_from(spark):
    def cells(copies):
        rows = spark.range(5000 * copies).select(
            *[(F.col("id") % 5000 % (40 + 9 * i)).cast("double").alias(f) for i, f in enumerate(schemas.MODEL_FEATURES[:2])], (F.col("id") % 2).alias("is_fraud"),
            F.col("id").cast("string").alias("provider"), F.col("id").cast("string").alias("claimid"), F.timestamp_seconds("id").alias("receivedat"))
        made = training.training_cells(rows, training.feature_bins(rows, schemas.MODEL_FEATURES[:2]))
        return made.agg(F.count("*"), F.sum("weight"), F.countDistinct(f"{schemas.MODEL_FEATURES[0]}_bin")).first()

    once, often = cells(1), cells(20)
    assert (once[1], often[1]) == (5000, 100_000)  # no row is lost
    assert max(once[0], often[0]) <= 2 * training.BINS ** 2  # while the cells stay as few, however many rows there are
    assert once[2] > training.BINS // 2


def test_value_limits_lie_between_few_values_and_share_out_many():
    assert training.value_limits(Counter({1.0: 5, 2.0: 900, 4.0: 1})) == [1.5, 3.0]
    assert training.value_limits(Counter({7.0: 3})) == [0.0] and training.value_limits(Counter()) == [0.0]
    assert training.value_limits(Counter(map(float, range(100))), 4) == [24.5, 49.5, 74.5]
