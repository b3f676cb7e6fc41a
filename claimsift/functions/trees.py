"""Boosted-tree ensembles, evaluated a batch of rows at a time.

A stored model version is a table of nodes.  Each tree becomes a few arrays
with one entry per node, and a whole batch of rows walks down it one level at
a time by indexing those arrays.  The work per row follows the number and
depth of the trees, and versions of every size are evaluated alike.

The node table is small and fixed by the models, not by the data; it is
collected only after its size has been checked against ``max_nodes``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most nodes read to the driver at once (the node table is collected after this check).
DEFAULT_MAX_NODES = 2_000_000


class ModelError(ValueError):
    """A model version that cannot be evaluated (no such version, cycle, unknown feature)."""


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf: float | None


@dataclass(frozen=True)
class TreeArrays:
    """One tree with an entry per node; leaves and missing nodes lead to themselves."""

    root: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf: np.ndarray
    faults: dict[int, str]


def tree_arrays(nodes: dict[int, Node], feature_order: list[str]) -> TreeArrays:
    """Lay out a tree for batch evaluation over columns in ``feature_order``."""
    place = {f: i for i, f in enumerate(feature_order)}
    index = {node_id: i for i, node_id in enumerate(nodes)}
    faults: dict[int, str] = {}

    def entry(node_id: int | None) -> int:
        if node_id not in index:
            index[node_id] = len(index)
            faults[index[node_id]] = f"node {node_id}: missing node"
        return index[node_id]

    root = entry(0)
    children = {}
    for node_id, node in nodes.items():
        if node.feature is not None:
            children[index[node_id]] = entry(node.left), entry(node.right)
        elif node.leaf is None:
            faults[index[node_id]] = f"node {node_id}: leaf without value"

    size = len(index)
    left, right = np.arange(size), np.arange(size)
    feature, threshold, leaf = np.zeros(size, "int64"), np.full(size, np.nan), np.zeros(size)
    for node_id, node in nodes.items():
        i = index[node_id]
        if i in children:
            left[i], right[i] = children[i]
            feature[i] = place[node.feature]
            threshold[i] = np.nan if node.threshold is None else node.threshold
        elif node.leaf is not None:
            leaf[i] = node.leaf

    depth, level = 0, {root}
    while level := {child for i in level if i in children for child in children[i]}:
        depth += 1
        if depth > size:
            raise ModelError("the nodes of a tree form a cycle")
    return TreeArrays(root, depth, feature, threshold, left, right, leaf, faults)


@dataclass(frozen=True)
class TreeEnsemble:
    """One model version: base margin plus trees of nodes keyed by node id."""

    model_id: str
    base_margin: float
    trees: dict[int, dict[int, Node]]

    @property
    def features(self) -> set[str]:
        return {n.feature for t in self.trees.values() for n in t.values() if n.feature is not None}

    def predictor(self, feature_order: list[str]) -> Callable[[np.ndarray], np.ndarray]:
        """A function from filled feature rows (columns in ``feature_order``) to fraud probabilities.

        It carries plain arrays only, so executors run it without this
        library.  A batch with a row that reaches a missing node or a leaf
        without a value raises an error naming that node; damaged nodes that
        no row reaches do no harm.  A NULL threshold never holds, so such a
        split sends rows right.
        """
        trees = [(tree_id, vars(tree_arrays(self.trees[tree_id], feature_order))) for tree_id in sorted(self.trees)]
        model_id, base_margin = self.model_id, self.base_margin

        def predict(x: np.ndarray) -> np.ndarray:
            margin, row = np.full(len(x), base_margin), np.arange(len(x))
            for tree_id, tree in trees:
                at = np.full(len(x), tree["root"])
                for _ in range(tree["depth"]):
                    lower = x[row, tree["feature"][at]] < tree["threshold"][at]
                    at = np.where(lower, tree["left"][at], tree["right"][at])
                for node, fault in tree["faults"].items():
                    if (at == node).any():
                        raise ValueError(f"model {model_id} tree {tree_id} {fault}")
                margin += tree["leaf"][at]
            return (1.0 / (1.0 + np.exp(-margin))).astype("float32")

        return predict


def latest_model_id(nodes: DataFrame) -> str:
    """The version with the latest ``trained_at`` (ties broken by id)."""
    row = (nodes.groupBy("model_id").agg(F.max("trained_at").alias("trained_at"))
           .orderBy(F.desc("trained_at"), F.desc("model_id")).limit(1).collect())
    if not row:
        raise ModelError("the model table holds no version")
    return row[0]["model_id"]


def load_ensembles(nodes: DataFrame, max_nodes: int = DEFAULT_MAX_NODES) -> list[TreeEnsemble]:
    """Every version in the node table, by id, after checking that all nodes together fit the driver."""
    rows = (nodes.where(F.col("model_id").isNotNull()).dropDuplicates(["model_id", "tree_id", "node_id"])
            .select("model_id", "tree_id", "node_id", "feature", "threshold", "left_node", "right_node",
                    "leaf_value", "base_margin").limit(max_nodes + 1).collect())
    if len(rows) > max_nodes:
        raise ModelError(f"the model versions have more than {max_nodes} nodes")
    margins: dict[str, set] = {}
    trees: dict[str, dict[int, dict[int, Node]]] = {}
    for r in rows:
        margins.setdefault(r["model_id"], set()).add(r["base_margin"])
        trees.setdefault(r["model_id"], {}).setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_node"], r["right_node"], r["leaf_value"])
    for model_id, found in margins.items():
        if len(found) != 1 or None in found:
            raise ModelError(f"model {model_id} has no single base margin")
    return [TreeEnsemble(m, float(min(margins[m])), trees[m]) for m in sorted(trees)]


def load_ensemble(nodes: DataFrame, model_id: str | None = None, max_nodes: int = DEFAULT_MAX_NODES) -> TreeEnsemble:
    """One version, by default the latest, checking its size before it reaches the driver."""
    if model_id is None:
        model_id = latest_model_id(nodes)
    found = load_ensembles(nodes.where(F.col("model_id") == F.lit(model_id)), max_nodes)
    if not found:
        raise ModelError(f"model {model_id} not found")
    return found[0]
