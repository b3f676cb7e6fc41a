"""Tree-model scoring: hand-built trees, error handling, and agreement with a recursive SQL tree walk."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from claimsift.functions.trees import ModelError, Node, TreeEnsemble, load_ensemble
from claimsift.operators import evaluation, scoring
from claimsift.plans import jobs
from claimsift.schemas import MODEL_FEATURES
from tests.conftest import assert_matches_sql, duck_over

NODES_DDL = ("model_id string, trained_at timestamp, tree_id long, node_id long, feature string, threshold double, "
             "left_node long, right_node long, leaf_value double, base_margin double")

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


def fixed_model(spark, extra=()):
    """Two versions; the newer one: amount < 5000 -> -0.5 else 1.0, plus age < 75 -> -0.125 else 0.25."""
    rows = [
        ("new", NEW, 0, 0, "inscclaimamtreimbursed", 5000.0, 1, 2, None, 0.0625),
        ("new", NEW, 0, 1, None, None, None, None, -0.5, 0.0625),
        ("new", NEW, 0, 2, None, None, None, None, 1.0, 0.0625),
        ("new", NEW, 1, 0, "patient_age", 75.0, 1, 2, None, 0.0625),
        ("new", NEW, 1, 1, None, None, None, None, -0.125, 0.0625),
        ("new", NEW, 1, 2, None, None, None, None, 0.25, 0.0625),
        ("old", OLD, 0, 0, None, None, None, None, 3.0, 0.0),
        *extra,
    ]
    return spark.createDataFrame(rows, NODES_DDL)


def sigmoid32(m):
    return struct.unpack("f", struct.pack("f", 1 / (1 + math.exp(-m))))[0]


def rows(spark, data):
    ddl = ("claimid string, inscclaimamtreimbursed double, deductibleamtpaid double, claim_duration_days int, "
           "los_days int, patient_age int, chronic_condition_count int, is_fraud int")
    return spark.createDataFrame(data, ddl)


def test_latest_version_scores_with_filled_features(spark):
    ens = load_ensemble(fixed_model(spark))
    assert ens.model_id == "new"
    df = rows(spark, [("A", 6000.0, None, 1, 0, 80, 2, 1), ("B", None, 1.0, 1, 0, None, 2, 0),
                      ("C", float("nan"), 1.0, 1, 0, 74, 2, 0)])
    got = {r["claimid"]: r for r in scoring.with_fraud_score(scoring.fill_features(df), ens).collect()}
    assert got["A"]["fraud_score"] == pytest.approx(sigmoid32(0.0625 + 1.0 + 0.25))
    assert got["B"]["fraud_score"] == pytest.approx(sigmoid32(0.0625 - 0.5 - 0.125))
    assert got["B"]["patient_age"] == 0 and got["B"]["inscclaimamtreimbursed"] == 0.0
    assert got["C"]["inscclaimamtreimbursed"] == 0.0


def test_broken_models_fail_instead_of_scoring_zero(spark):
    missing = fixed_model(spark, [("bad", NEW.replace(month=7), 0, 0, "patient_age", 1.0, 1, 5, None, 0.0),
                                  ("bad", NEW.replace(month=7), 0, 1, None, None, None, None, 1.0, 0.0)])
    scored = scoring.with_fraud_score(rows(spark, [("A", 1.0, 1.0, 1, 1, 80, 1, 1)]),
                                      load_ensemble(missing, "bad"))
    with pytest.raises(Exception, match="node 5: missing node"):
        scored.collect()
    unreached = scoring.with_fraud_score(rows(spark, [("A", 1.0, 1.0, 1, 1, 0, 1, 1)]), load_ensemble(missing, "bad"))
    assert unreached.collect()[0]["fraud_score"] == pytest.approx(sigmoid32(1.0))
    unknown = fixed_model(spark, [("odd", NEW.replace(month=8), 0, 0, "no_such_feature", 1.0, 1, 2, None, 0.0),
                                  ("odd", NEW.replace(month=8), 0, 1, None, None, None, None, 1.0, 0.0),
                                  ("odd", NEW.replace(month=8), 0, 2, None, None, None, None, 1.0, 0.0)])
    with pytest.raises(ModelError, match="unknown features"):
        scoring.with_fraud_score(rows(spark, [("A", 1.0, 1.0, 1, 1, 1, 1, 1)]), load_ensemble(unknown))


def test_exact_auc_counts_ties_as_half(spark):
    data = [("m", 0.9, 1), ("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.1, 0), ("m", 0.7, None), ("solo", 0.3, 1)]
    df = spark.createDataFrame(data, "g string, fraud_score double, is_fraud int")
    got = {r["g"]: r for r in evaluation.auc_by_group(df, "g").collect()}
    assert got["m"]["auc"] == pytest.approx((1 + 1 + 1 + 0.5) / 4)
    assert (got["m"]["scored_rows"], got["m"]["fraud_rows"]) == (4, 2)
    assert got["solo"]["auc"] is None


def test_scores_match_recursive_tree_walk(spark, sf001):
    con = duck_over(sf001)
    assert_matches_sql(jobs.high_risk_count(spark, sf001), con, scoring.HIGH_RISK_COUNT_SQL)
    assert_matches_sql(jobs.evaluate_model_versions(spark, sf001), con, evaluation.EVALUATE_MODEL_VERSIONS_SQL)


def random_model(nodes_per_tree: int, trees: int) -> TreeEnsemble:
    """Made-up trees of a given size: each node but the leaves splits on a random feature."""
    rng = np.random.default_rng(nodes_per_tree)
    made = {}
    for tree in range(trees):
        nodes, leaves = {}, [0]
        while len(nodes) + len(leaves) < nodes_per_tree:
            node, new = leaves.pop(rng.integers(len(leaves))), len(nodes) + len(leaves) + 1
            nodes[node] = Node(str(rng.choice(MODEL_FEATURES)), float(rng.uniform(0, 100)), new, new + 1, None)
            leaves += [new, new + 1]
        made[tree] = nodes | {leaf: Node(None, None, None, None, float(rng.normal())) for leaf in leaves}
    return TreeEnsemble("random", 0.25, made)


def walked(model: TreeEnsemble, row: dict) -> float:
    margin = model.base_margin
    for nodes in model.trees.values():
        node = nodes[0]
        while node.feature is not None:
            node = nodes[node.left if row[node.feature] < node.threshold else node.right]
        margin += node.leaf
    return 1 / (1 + math.exp(-margin))


@pytest.mark.parametrize("nodes_per_tree, trees", [(21, 40), (601, 10), (2501, 10)])
def test_models_of_every_size_are_scored_alike(spark, nodes_per_tree, trees):
    model = random_model(nodes_per_tree, trees)
    data = np.random.default_rng(1).integers(0, 100, (300, 6))
    df = spark.createDataFrame([(float(a), float(b), *map(int, rest)) for a, b, *rest in data],
                               "inscclaimamtreimbursed double, deductibleamtpaid double, claim_duration_days int, "
                               "los_days int, patient_age int, chronic_condition_count int")
    for r in scoring.with_fraud_score(df, model).collect():
        assert r["fraud_score"] == pytest.approx(walked(model, r.asDict()), abs=1e-6)


def test_executors_need_no_copy_of_the_library(scratch):
    payload = cloudpickle.dumps(random_model(21, 4).predictor(MODEL_FEATURES))
    code = ("import sys; from pyspark import cloudpickle; import numpy as np; "
            "print(len(cloudpickle.loads(sys.stdin.buffer.read())(np.zeros((3, 6)))), 'claimsift' in sys.modules)")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=payload, capture_output=True, cwd=scratch, env=env, check=True)
    assert done.stdout.split() == [b"3", b"False"]


def test_cyclic_trees_are_refused():
    loop = TreeEnsemble("loop", 0.0, {0: {0: Node("los_days", 1.0, 1, 1, None), 1: Node("los_days", 2.0, 0, 0, None)}})
    with pytest.raises(ModelError, match="cycle"):
        loop.predictor(MODEL_FEATURES)


def _raise_always(x):
    raise RuntimeError("made-up predictor failure for the test")


def _fail_on_large_amounts(x):
    if (x[:, 0] > 1000).any():
        raise RuntimeError("made-up predictor failure for the test")
    return x[:, 0] / 1000.0


def test_python_predictor_errors_raise_or_zero_only_failing_rows(spark):
    df = rows(spark, [("A", 10.0, 1.0, 1, 1, 1, 1, 1), ("B", 5000.0, 1.0, 1, 1, 1, 1, 1)])
    with pytest.raises(Exception, match="made-up predictor failure"):
        scoring.score_with_predictor(df, _raise_always).collect()
    got = {r["claimid"]: r["fraud_score"] for r in
           scoring.score_with_predictor(df, _fail_on_large_amounts, on_error="zero").collect()}
    assert got == {"A": pytest.approx(0.01), "B": 0.0}
