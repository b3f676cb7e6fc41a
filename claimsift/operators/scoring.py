"""Fraud scoring of flagged claims with a stored boosted-tree model version.

The six model inputs are filled first (NULL and NaN become 0, and the zeros
are stored with the row).  The version's trees then go to the executors once,
as plain arrays (see :mod:`claimsift.functions.trees`), and are applied to
Arrow batches, without a shuffle and whatever the size of the model.  A model
that cannot be evaluated raises; no row ever receives a silent default score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from claimsift import schemas
from claimsift.functions.trees import ModelError, TreeEnsemble, load_ensemble, load_ensembles
from claimsift.operators.curate import CURATED_CLAIMS_SQL
from claimsift.operators.rules import FLAGGED_ROWS_SQL

HIGH_RISK_SCORE = 0.7


def fill_features(df: DataFrame, features: list[str] = schemas.MODEL_FEATURES) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by 0 in the model inputs, keeping each column's type."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    filled: dict[str, Column] = {}
    for name in features:
        c = F.col(name)
        if isinstance(types[name], (DoubleType, FloatType)):
            filled[name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).cast(types[name])
        else:
            filled[name] = F.coalesce(c, F.lit(0)).cast(types[name])
    return df.withColumns(filled)


def check_features(ensemble: TreeEnsemble) -> None:
    unknown = ensemble.features - set(schemas.MODEL_FEATURES)
    if unknown:
        raise ModelError(f"model {ensemble.model_id} splits on unknown features: {sorted(unknown)}")


def with_fraud_score(df: DataFrame, ensemble: TreeEnsemble, column: str = "fraud_score") -> DataFrame:
    """Add the model's fraud probability (32-bit float) for already-filled feature columns."""
    check_features(ensemble)
    return score_with_predictor(df, ensemble.predictor(schemas.MODEL_FEATURES), column=column)


def score_flags(flagged: DataFrame, nodes: DataFrame, model_id: str | None = None) -> DataFrame:
    """Flagged rows with filled features, ``fraud_score`` and ``scored_at`` (run time).

    ``model_id`` defaults to the version with the latest ``trained_at``.
    """
    ensemble = load_ensemble(nodes, model_id)
    scored = with_fraud_score(fill_features(flagged), ensemble).withColumn("scored_at", F.current_timestamp())
    return scored.select([F.col(f.name).cast(f.dataType) for f in schemas.SCORED_CLAIMS.fields])


MAX_PREDICTOR_BYTES = 256 << 20


def score_with_predictor(df: DataFrame, predictor: Callable[[np.ndarray], np.ndarray],
                         features: list[str] = schemas.MODEL_FEATURES, column: str = "fraud_score",
                         on_error: str = "raise", max_bytes: int = MAX_PREDICTOR_BYTES,
                         returns: str = "float") -> DataFrame:
    """Score rows with any Python predictor, sent to the executors once and applied a batch at a time.

    ``predictor`` maps a float matrix (rows x ``features``, NULL and NaN as 0)
    to probabilities, or to a row of them each if ``returns`` is
    ``array<float>``.  It is broadcast after its serialised size is checked
    against ``max_bytes``, and unpacked once per task.
    A failing batch raises; with ``on_error="zero"`` its rows are retried
    one by one and only the rows that still fail score 0.0.
    """
    if on_error not in ("raise", "zero"):
        raise ValueError("on_error must be 'raise' or 'zero'")
    payload = cloudpickle.dumps(predictor)
    if len(payload) > max_bytes:
        raise ModelError(f"predictor is {len(payload)} bytes, above the {max_bytes}-byte broadcast limit")
    shared = df.sparkSession.sparkContext.broadcast(payload)
    zero_on_error = on_error == "zero"

    @F.pandas_udf(returns)
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        model = cloudpickle.loads(shared.value)

        def score_row(row: np.ndarray) -> float:
            try:
                return float(model(row[None, :])[0])
            except Exception:
                return 0.0

        for cols in batches:
            x = np.column_stack([c.astype("float64").fillna(0.0).to_numpy() for c in cols])
            try:
                scores = np.asarray(model(x), dtype="float32")
            except Exception:
                if not zero_on_error:
                    raise
                scores = np.array([score_row(row) for row in x], dtype="float32")
            yield pd.Series(scores if scores.ndim == 1 else list(scores))

    return df.withColumn(column, predict(*[F.col(c) for c in features]))


def score_all_versions(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows scored by every stored version: one copy per version with ``model_id`` and ``fraud_score``.

    All versions are evaluated over a single scan, and the scores are then
    unpivoted into one row per version.
    """
    filled = fill_features(rows)
    versions = load_ensembles(nodes)
    if not versions:
        raise ModelError("the model table holds no version")
    for version in versions:
        check_features(version)
    predictors = [version.predictor(schemas.MODEL_FEATURES) for version in versions]

    def predict_all(x: np.ndarray) -> np.ndarray:
        return np.column_stack([predict(x) for predict in predictors])

    ids = F.array(*[F.lit(version.model_id) for version in versions])
    return (score_with_predictor(filled, predict_all, column="_scores", returns="array<float>")
            .select(*filled.columns, F.posexplode("_scores").alias("_version", "fraud_score"))
            .select(*filled.columns, F.get(ids, F.col("_version")).alias("model_id"), "fraud_score"))


# --- Expected-result SQL (DuckDB): walks every tree of a version node by node with a recursive query. ---

_FEATURE_VALUE = "CASE n.feature " + " ".join(
    f"WHEN '{f}' THEN CAST(r.{f} AS DOUBLE)" for f in schemas.MODEL_FEATURES) + " END"

_FILLED = ", ".join(
    f"COALESCE(CASE WHEN isnan(CAST({f} AS DOUBLE)) THEN 0 ELSE {f} END, 0) AS {f}" if f in (
        "inscclaimamtreimbursed", "deductibleamtpaid") else f"COALESCE({f}, 0) AS {f}"
    for f in schemas.MODEL_FEATURES)


def tree_scores_sql(rows_sql: str, model_filter_sql: str) -> str:
    """SQL scoring ``rows_sql`` (features filled) with each version chosen by ``model_filter_sql``."""
    return f"""
WITH RECURSIVE
r0 AS ({rows_sql}),
r AS (SELECT row_number() OVER () AS rid, * REPLACE ({_FILLED}) FROM r0),
v AS ({model_filter_sql}),
n AS (SELECT DISTINCT model_id, tree_id, node_id, feature, threshold, left_node, right_node, leaf_value, base_margin
      FROM fraud_model_nodes WHERE model_id IN (SELECT model_id FROM v)),
walk(model_id, rid, tree_id, node_id, depth) AS (
  SELECT t.model_id, r.rid, t.tree_id, CAST(0 AS BIGINT), 0
  FROM r, (SELECT DISTINCT model_id, tree_id FROM n) t
  UNION ALL
  SELECT w.model_id, w.rid, w.tree_id,
         CASE WHEN {_FEATURE_VALUE} < n.threshold THEN n.left_node ELSE n.right_node END, w.depth + 1
  FROM walk w
  JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN r ON r.rid = w.rid
  WHERE n.feature IS NOT NULL AND w.depth < 64),
leaves AS (
  SELECT w.model_id, w.rid, SUM(n.leaf_value) AS leaf_sum, ANY_VALUE(n.base_margin) AS base_margin
  FROM walk w JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.model_id, w.rid)
SELECT r.* EXCLUDE (rid), l.model_id,
       CAST(1.0 / (1.0 + exp(-(l.base_margin + l.leaf_sum))) AS FLOAT) AS fraud_score
FROM r JOIN leaves l ON l.rid = r.rid
"""


LATEST_MODEL_SQL = """
SELECT model_id FROM fraud_model_nodes GROUP BY model_id ORDER BY MAX(trained_at) DESC, model_id DESC LIMIT 1
"""

# Scored flag rows with the latest version; run-time columns are left out.
SCORED_ROWS_SQL = tree_scores_sql(FLAGGED_ROWS_SQL, LATEST_MODEL_SQL)

HIGH_RISK_COUNT_SQL = f"""
SELECT COUNT(*) AS scored_rows, COUNT(*) FILTER (WHERE fraud_score > 0.7) AS high_risk_rows
FROM ({SCORED_ROWS_SQL}) s
"""

# Every labelled curated row scored by every stored version (for model evaluation).
LABELLED_ROWS_ALL_VERSIONS_SQL = tree_scores_sql(
    f"SELECT * FROM ({CURATED_CLAIMS_SQL}) c WHERE is_fraud IS NOT NULL",
    "SELECT DISTINCT model_id FROM fraud_model_nodes")
