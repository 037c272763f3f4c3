"""Random forest explanations: decision rule tables and per-feature contributions to alerts.

The trees have only a few thousand nodes regardless of data size, so the only per-row input needed is leaf indices.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    from_json,
    lit,
    posexplode,
    zip_with,
)

from tillwatch.functions.scores import is_flagged
from tillwatch.functions.transactions import is_fraud, is_labelled
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.votes import read_saved_nodes
from tillwatch.session import create_small_dataframe

_RULE_FIELDS = {
    "tree_no": "int",
    "node_no": "int",
    "feature": "string",
    "threshold": "double",
    "left_values": "array<int>",
    "fraud_share": "double",
    "n_test": "bigint",
    "n_test_fraud": "bigint",
}


@dataclass(frozen=True)
class Node:
    """A decision tree node.

    A row goes left if its ``feature`` is at most ``threshold`` or is in ``left_values``. Leaves have no feature.
    """

    fraud_share: float
    feature: str | None = None
    threshold: float | None = None
    left_values: list[int] | None = None


# A tree's nodes in preorder, keyed by node ID. The root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]


def extract_forest_trees(spark: SparkSession, model: FraudModel) -> list[Tree]:
    """Extract a random forest's trees from the node table that Spark saves with the model."""
    saved_nodes = read_saved_nodes(spark, model.classifier)
    feature_names = model.encoder.features.slots

    def traverse(
        tree_index: int, saved_id: int, node_id: int
    ) -> Iterator[tuple[int, Node]]:
        node = saved_nodes[tree_index, saved_id]
        yield node_id, _parse_node(node, feature_names)
        if node.leftChild >= 0:
            yield from traverse(tree_index, node.leftChild, 2 * node_id)
            yield from traverse(tree_index, node.rightChild, 2 * node_id + 1)

    return [
        dict(traverse(tree_index, 0, 1))
        for tree_index in range(model.classifier.getNumTrees)
    ]


def rule_table(model: FraudModel, test_df: DataFrame) -> DataFrame:
    """Return one row per forest node with its split, training fraud rate, and counts of the labelled ``test_df`` rows
    and frauds that reach it. A row's predicted probability is the mean fraud rate of its leaves.
    """
    spark = test_df.sparkSession
    trees = extract_forest_trees(spark, model)
    leaf_ids = [_get_leaf_ids(tree) for tree in trees]
    leaves_df = _with_leaf_indices(model, test_df.filter(is_labelled())).select(
        "is_fraud", posexplode("leaves")
    )
    row_counts, fraud_counts = Counter(), Counter()
    for tree_index, leaf_index, n_rows, n_fraud in (
        leaves_df.groupBy("pos", "col").agg(count("*"), count_if(is_fraud())).collect()
    ):
        for node_id in _path_to_root(leaf_ids[tree_index][leaf_index]):
            row_counts[tree_index, node_id] += n_rows
            fraud_counts[tree_index, node_id] += n_fraud
    rules = [
        (
            tree_index + 1,
            node_id,
            node.feature,
            node.threshold,
            node.left_values,
            node.fraud_share,
        )
        + (row_counts[tree_index, node_id], fraud_counts[tree_index, node_id])
        for tree_index, nodes in enumerate(trees)
        for node_id, node in sorted(nodes.items())
    ]
    return create_small_dataframe(spark, rules, _RULE_FIELDS)


def alert_contributions(
    model: FraudModel, transactions_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per flagged transaction and feature, with its ``contribution`` to the forest's probability.

    The change in fraud rate at each step of a decision path is attributed to the split feature, so the ``baseline``
    (the mean root fraud rate) plus a transaction's contributions equals its probability. Contributions are
    precomputed per leaf, then summed over each row's leaves without a shuffle.
    """
    trees = extract_forest_trees(transactions_df.sparkSession, model)
    feature_names = model.encoder.features.slots
    contributions = [
        [
            _compute_feature_contributions(tree, leaf_id, feature_names)
            for leaf_id in _get_leaf_ids(tree)
        ]
        for tree in trees
    ]
    contributions = from_json(
        lit(json.dumps(contributions)), "array<array<array<double>>>"
    )
    row_contributions = zip_with(
        contributions, "leaves", lambda by_leaf, leaf_index: by_leaf[leaf_index]
    )
    totals = aggregate(
        row_contributions,
        lit([0.0] * len(feature_names)),
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    alerts_df = _with_leaf_indices(
        model, model.score(transactions_df).filter(is_flagged())
    )
    return alerts_df.select(
        *keep, "probability", posexplode(totals).alias("slot", "credit")
    ).select(
        *keep,
        lit(list(feature_names))[col("slot")].alias("feature"),
        "probability",
        lit(sum(tree[1].fraud_share for tree in trees) / len(trees)).alias("baseline"),
        (col("credit") / len(trees)).alias("contribution"),
    )


def _parse_node(saved_node: Row, feature_names: Sequence[str]) -> Node:
    fraud_share = saved_node.impurityStats[1] / (sum(saved_node.impurityStats) or 1)
    if saved_node.leftChild < 0:
        return Node(fraud_share)
    feature = feature_names[saved_node.split.featureIndex]
    values = saved_node.split.leftCategoriesOrThreshold
    if saved_node.split.numCategories < 0:
        return Node(fraud_share, feature, threshold=values[0])
    return Node(fraud_share, feature, left_values=sorted(map(int, values)))


def _with_leaf_indices(model: FraudModel, transactions_df: DataFrame) -> DataFrame:
    """Return the scorable rows with ``leaves``: for each tree, the index of the row's leaf in ``_get_leaf_ids``."""
    leaf_predictor = (
        model.classifier.copy()
        .setRawPredictionCol("")
        .setProbabilityCol("")
        .setLeafCol("leaves")
    )
    leaves_df = leaf_predictor.transform(model.encoder.encode(transactions_df))
    return leaves_df.withColumn(
        "leaves", vector_to_array(col("leaves")).cast("array<int>")
    )


def _get_leaf_ids(tree: Tree) -> list[int]:
    return [node_id for node_id, node in tree.items() if node.feature is None]


def _path_to_root(node_id: int) -> list[int]:
    return [node_id >> steps for steps in range(node_id.bit_length())]


def _compute_feature_contributions(
    tree: Tree, leaf_id: int, feature_names: Sequence[str]
) -> list[float]:
    contributions = dict.fromkeys(feature_names, 0.0)
    for node_id in _path_to_root(leaf_id)[:-1]:
        parent = tree[node_id // 2]
        contributions[parent.feature] += tree[node_id].fraud_share - parent.fraud_share
    return list(contributions.values())
