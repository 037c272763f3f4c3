"""Confusion matrix and calibration reports. Each needs one scan and one small aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, lit

from tillwatch.functions.scores import (
    RATIO_DECIMALS,
    RATIO_METRICS,
    confusion_conditions,
    confusion_counts,
    is_evaluable,
    ratio_metrics,
    total_amount,
)
from tillwatch.functions.transactions import is_fraud, label
from tillwatch.operators.reshape import explode_entries


def confusion_cells(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return transaction counts and amounts in five rows per group: the confusion matrix cells and ``unrated``."""
    cell_aggregations = {
        cell: {"n_rows": count_if(condition), "total_amt": total_amount(condition)}
        for cell, condition in {
            **confusion_conditions(),
            "unrated": ~is_evaluable(),
        }.items()
    }
    return scores_df.groupBy(*keys).agg(explode_entries("cell", cell_aggregations))


def confusion_ratios(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, confusion matrix and seven rounded ratio metrics for each group."""
    counts_df = scores_df.groupBy(*keys).agg(
        count("*").alias("n_rows"), *confusion_counts()
    )
    return counts_df.select(
        "*", *ratio_metrics(*RATIO_METRICS, decimals=RATIO_DECIMALS)
    )


def confusion_by_segment(
    scores_df: DataFrame, keys: Sequence[str], dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute the confusion matrix and its main metrics for each value of each dimension, including null."""
    id_columns = [*keys, "probability", "is_fraud"]
    segment_columns = [
        expr.cast("string").alias(name) for name, expr in dimensions.items()
    ]
    return (
        scores_df.filter(is_evaluable())
        .select(*id_columns, *segment_columns)
        .unpivot(id_columns, list(dimensions), "dimension", "segment")
        .groupBy(*keys, "dimension", "segment")
        .agg(*confusion_counts())
        .select("*", *ratio_metrics("precision", "recall", "false_positive_rate"))
    )


def calibration(
    scores_df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed fraud rates per group and equal-width probability bin (``band``).

    Bins are numbered from 0, and scores outside [0, 1] fall into the nearest bin. ``brier`` is the mean squared
    error of the bin's probabilities.
    """
    probability = col("probability")
    bin_index = greatest(lit(0), least(probability * n_bins, lit(n_bins - 1))).cast(
        "int"
    )
    return (
        scores_df.filter(is_evaluable())
        .groupBy(*keys, bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_fraud()).alias("n_fraud"),
            avg(probability).alias("mean_probability"),
            avg(label()).alias("fraud_rate"),
            avg((probability - label()) ** 2).alias("brier"),
        )
    )
