"""Per-group quantile and distinct-count sketches.

Each input task builds one sketch per group. With a plain aggregation, a single task would have to fetch
all of a group's sketches: a million of them for a table with a million input splits. A two-stage
aggregation merges them instead, so that each task fetches only a small fraction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

N_SHARDS = 1024

# A KLL sketch is exact up to this many values. Beyond that, its rank error is under 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# 2**14 registers per HyperLogLog sketch: a standard error of 0.8%.
DISTINCT_SKETCH_LOG_SIZE = 14


def quantile_sketches(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, Column],
    size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Build a per-group KLL sketch of each named double expression, for use with ``quantiles``. Nulls are ignored.

    A sketch takes about ``24 * size`` bytes, and its rank error is about ``3 / size``.
    """
    partial_aggs = [
        kll_sketch_agg_double(expr, size).alias(name)
        for name, expr in value_exprs.items()
    ]
    merge_aggs = [kll_merge_agg_double(name, size).alias(name) for name in value_exprs]
    return _group_by_shard(df, keys).agg(*partial_aggs).groupBy(*keys).agg(*merge_aggs)


def quantiles(sketch_col: str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles at ``probabilities``, or null if the sketch is empty."""
    ranks = F.expr(
        f"array({', '.join(f'{probability:.12f}D' for probability in probabilities)})"
    )
    return when(
        kll_sketch_get_n_double(sketch_col) > 0,
        kll_sketch_get_quantile_double(sketch_col, ranks),
    )


def distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build a per-group struct for each of ``columns``: its non-null count ``n_rows`` and an HLL ``sketch``."""
    partial_aggs, merge_aggs = [], []
    for name in columns:
        # Hash the values first: HLL sketches ignore empty strings, which count as a distinct value here.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), DISTINCT_SKETCH_LOG_SIZE
        )
        partial_aggs.append(_count_sketch_struct(count(name), sketch).alias(name))
        merge_aggs.append(
            _count_sketch_struct(
                F.sum(col(name)["n_rows"]), hll_union_agg(col(name)["sketch"])
            ).alias(name)
        )
    return _group_by_shard(df, keys).agg(*partial_aggs).groupBy(*keys).agg(*merge_aggs)


def _group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.groupBy(*keys, spark_partition_id() % N_SHARDS)


def _count_sketch_struct(n_rows: Column, sketch: Column) -> Column:
    return struct(n_rows.alias("n_rows"), sketch.alias("sketch"))
