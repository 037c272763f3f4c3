"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwatch.llm.frames import join_summary


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root ``doc_id`` in ``edges`` to its ``root``, the minimum id in its component.

    Edges must satisfy ``high`` > ``low``. Each iteration halves path lengths and never increases the edge count.
    ``materialize`` writes an iteration's edges to a table. High-degree nodes only go through aggregations with a
    map-side combine or joins that split skewed keys, so no single task receives all of a node's edges.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "root")


def with_components(
    df: DataFrame,
    roots: DataFrame,
    key: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component id for each row's ``key``, using the ``roots`` returned by ``connected_components``."""
    joined_df = df.join(roots.withColumnRenamed("doc_id", key), key, "left")
    return joined_df.withColumn(output_col, coalesce("root", key)).drop("root")


def ordered_pair(left_col: str, right_col: str) -> list:
    """Return the larger of two id columns as ``high`` and the smaller as ``low``."""
    return [
        greatest(left_col, right_col).alias("high"),
        least(left_col, right_col).alias("low"),
    ]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_summary(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour, keeping only its edge to that minimum."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = join_summary(edges, _min_neighbours(edges), "high")
    return joined_df.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0
