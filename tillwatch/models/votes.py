"""Vectorized random forest scoring using lookup tables of the leaves reachable from each feature value.

Each tree's leaves form a bitmask. A feature value clears the leaves on the branch not taken at every split on that
feature, so ANDing a row's masks leaves one bit set: its exit leaf (Lucchese et al., QuickScorer, 2015).
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf

from tillwatch.storage import temporary_folder

# The maximum number of leaves in a tree of depth 5.
MAX_LEAVES = 32

# Forest nodes in Spark's saved format, keyed by (tree id, node id). Each root has node id 0.
SavedNodes = Mapping[tuple[int, int], Row]


def read_saved_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> SavedNodes:
    """Save the forest to a temporary directory and read its nodes back from Parquet."""
    with temporary_folder(spark, "trees") as temp_dir:
        forest.save(f"{temp_dir}/forest")
        return {
            (tree_id, node.id): node
            for tree_id, node in spark.read.parquet(f"{temp_dir}/forest/data").collect()
        }


def is_shallow_forest(classifier: Model) -> bool:
    """Return whether ``classifier`` is a random forest with at most ``MAX_LEAVES`` leaves per tree."""
    is_forest = isinstance(classifier, RandomForestClassificationModel)
    return is_forest and all(
        tree.numNodes < 2 * MAX_LEAVES for tree in classifier.trees
    )


def build_vote_counter(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Callable[..., Column]:
    """Build a UDF that maps feature columns to an array of a shallow forest's vote totals per class.

    Votes are summed in tree order, so the result is bit-for-bit identical to the forest's ``rawPrediction``.
    """
    nodes = read_saved_nodes(spark, forest)
    n_trees = forest.getNumTrees
    n_classes = forest.numClasses
    feature_values = [
        _get_representative_values(nodes, feature_index)
        for feature_index in range(forest.numFeatures)
    ]
    mask_tables = [
        np.full((len(values), n_trees), 2**MAX_LEAVES - 1, np.uint32)
        for values in feature_values
    ]
    leaf_probs = np.zeros((n_trees, MAX_LEAVES, n_classes))

    def populate_tables(tree_id: int, node_id: int, first_leaf: int) -> int:
        """Recursively populate the lookup tables for a subtree and return its leaf bitmask."""
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            leaf_probs[tree_id, first_leaf] = np.divide(
                node.impurityStats, sum(node.impurityStats) or 1
            )
            return 1 << first_leaf
        left_mask = populate_tables(tree_id, node.leftChild, first_leaf)
        right_mask = populate_tables(tree_id, node.rightChild, left_mask.bit_length())
        feature_index = node.split.featureIndex
        split_values = node.split.leftCategoriesOrThreshold
        goes_left = (
            feature_values[feature_index] <= split_values[0]
            if node.split.numCategories < 0
            else np.isin(feature_values[feature_index], split_values)
        )
        mask_tables[feature_index][:, tree_id] &= ~np.where(
            goes_left, right_mask, left_mask
        ).astype(np.uint32)
        return left_mask | right_mask

    root_masks = np.array(
        [populate_tables(tree_id, 0, 0) for tree_id in range(n_trees)], np.uint32
    )

    # The UDF references nothing from this package, so executors do not need it installed.
    @arrow_udf("array<double>")
    def count_votes(*feature_arrays: pa.Array) -> pa.Array:
        row_masks = np.tile(root_masks, (len(feature_arrays[0]), 1))
        for feature_array, values, mask_table in zip(
            feature_arrays, feature_values, mask_tables
        ):
            inputs = feature_array.to_numpy()
            value_indices = (
                np.searchsorted(values, inputs)
                if values.dtype.kind == "f"
                else inputs.astype(np.intp)
            )
            row_masks &= mask_table.take(value_indices, axis=0)
        exit_leaves = np.frexp(row_masks.astype(np.float32))[1] - 1
        votes = np.zeros((len(exit_leaves), n_classes))
        for tree_probs, leaf_indices in zip(leaf_probs, exit_leaves.T):
            votes += tree_probs.take(leaf_indices, axis=0)
        return pa.ListArray.from_arrays(
            np.arange(0, votes.size + 1, n_classes, dtype=np.int32), votes.ravel()
        )

    return count_votes


def _get_representative_values(nodes: SavedNodes, feature_index: int) -> np.ndarray:
    """Return a feature's category indices or, if continuous, the upper bound of each interval between its splits."""
    splits = [
        node.split
        for node in nodes.values()
        if node.split.featureIndex == feature_index
    ]
    if splits and splits[0].numCategories >= 0:
        return np.arange(splits[0].numCategories)
    return np.unique(
        [*(split.leftCategoriesOrThreshold[0] for split in splits), np.inf]
    )
