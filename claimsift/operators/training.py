"""Training the boosted-tree fraud classifier with MLlib, and scoring with the saved model.

Labels belong to providers, not claims, so rows are split by provider: a
provider's claims all fall on the training side or all on the held-out side,
which keeps a provider's label from leaking into its own evaluation.  The
side is chosen by a seeded hash of the provider id, so the split is
repeatable and independent of partitioning.

Trees look at a feature only through a few limits between its values.  Rows
that fall between the same limits in every feature, with the same label, are
alike to them, so training works on one weighted row for each such cell: all
rows count in full, while the many passes of boosting run over far fewer.
Cells are placed in a fixed order before fitting, so that training twice gives
the same model.
"""

from __future__ import annotations

import logging
import math
from collections import Counter

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.operators.evaluation import auc_by_group
from claimsift.operators.scoring import fill_features
from claimsift.sources.storage import saved

log = logging.getLogger(__name__)

LABEL = "is_fraud"
HOLDOUT_PERCENT = 20
SPLIT_SEED = 42
BINS = 32  # ranges of values that trees tell apart in a feature, as many as MLlib's default
LIMIT_ROWS = 10_000  # rows, about, from which the limits are taken; MLlib takes as many


def is_holdout(provider: str = "provider", percent: int = HOLDOUT_PERCENT, seed: int = SPLIT_SEED) -> F.Column:
    """True for the providers (about ``percent``%) kept out of training."""
    return F.pmod(F.xxhash64(F.col(provider), F.lit(seed)), F.lit(100)) < F.lit(percent)


def labelled_rows(curated: DataFrame, features: list[str] = schemas.MODEL_FEATURES) -> DataFrame:
    """Curated rows with a provider label, model inputs filled (NULL and NaN as 0)."""
    return fill_features(curated.where(F.col(LABEL).isNotNull()), features)


def value_limits(values: Counter, bins: int = BINS) -> list[float]:
    """Limits that cut counted values into at most ``bins`` ranges: between all values if they are few, else at even shares."""
    order, share = sorted(values), values.total() / bins
    limits, below, target = [], 0, share
    for value, following in zip(order, order[1:]):
        below += values[value]
        if len(order) <= bins or abs(below - target) < abs(below + values[following] - target):
            limits.append((value + following) / 2)
            target += share
    return sorted({x for x in limits if math.isfinite(x)})[:bins - 1] or [0.0]


def feature_bins(train: DataFrame, features: list[str]) -> Bucketizer:
    """Puts each feature's values into ranges, ``<feature>_bin``, whose limits come from about ``LIMIT_ROWS`` rows.

    Those rows are chosen by a hash of the claim, so the same table always gives the same limits.
    """
    chance = min(1.0, LIMIT_ROWS / max(1, train.count()))
    place = F.pmod(F.xxhash64("provider", "claimid", "receivedat"), F.lit(1 << 40))
    rows = train.where(place < F.lit(math.ceil(chance * (1 << 40)))).groupBy(*features).count().collect()
    counts = {f: Counter() for f in features}
    for row in rows:
        for f in features:
            counts[f][float(row[f])] += row["count"]
    return Bucketizer(splitsArray=[[-math.inf, *value_limits(counts[f]), math.inf] for f in features], inputCols=features,
                      outputCols=[f"{f}_bin" for f in features])


def training_cells(train: DataFrame, bins: Bucketizer) -> DataFrame:
    """One row for each label and combination of ranges that occurs, with the number of its rows as ``weight``."""
    cells = bins.transform(train).groupBy(*bins.getOutputCols(), F.col(LABEL).cast("double").alias("label"))
    return cells.agg(F.count("*").cast("double").alias("weight"))


def fit_fraud_model(train: DataFrame, features: list[str] = schemas.MODEL_FEATURES, seed: int = SPLIT_SEED,
                    max_iter: int = 40, max_depth: int = 4, partitions: int | None = None,
                    classifier: Predictor | None = None) -> PipelineModel:
    """Fit gradient-boosted trees, or another tree ``classifier``, on ``train`` (label ``is_fraud``)."""
    n = partitions or train.sparkSession.sparkContext.defaultParallelism
    bins = feature_bins(train, features)
    columns = bins.getOutputCols()
    ordered = saved(training_cells(train, bins), "training-cells").repartition(n, *columns).sortWithinPartitions(*columns, "label")
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    if classifier is None:
        classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                                   seed=seed, cacheNodeIds=True)
    model = classifier.copy({classifier.weightCol: "weight"}).fit(assembler.transform(ordered))
    return PipelineModel([bins, assembler, model])


def score_with_model(model: PipelineModel, rows: DataFrame, column: str = "fraud_score") -> DataFrame:
    """Add the model's probability of fraud as a 32-bit float (inputs must be filled)."""
    score = vector_to_array(F.col("probability")).getItem(1).cast("float")
    return model.transform(rows).select(*rows.columns, score.alias(column))


def stored(model: PipelineModel, path: str) -> PipelineModel:
    """The model saved to ``path`` and loaded again.

    A forest fresh from training holds a summary of it and through that the session, which cannot always be sent
    to the executors (not once it has observed a query, say).  The loaded model is free of both.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_and_evaluate(curated: DataFrame, model_path: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, float | None]:
    """Train on the training providers, save the model, score the held-out rows; return them and the AUC."""
    rows = labelled_rows(curated)
    train = rows.where(~is_holdout(seed=seed))
    model = stored(fit_fraud_model(train, seed=seed), model_path)
    held_out = score_with_model(model, rows.where(is_holdout(seed=seed)))
    auc_row = auc_by_group(held_out.withColumn("split", F.lit("held_out")), "split").collect()
    auc = auc_row[0]["auc"] if auc_row else None
    log.info("held-out area under the ROC curve: %s", auc)
    return held_out.select("claimid", "provider", "is_fraud", F.col("fraud_score").cast("double")), auc
