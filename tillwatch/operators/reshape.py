"""Small reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_entries(
    key_col: str, entries: Mapping[object, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that emits one row per entry: its key in ``key_col``, then its columns.

    Aggregating in wide format and then unpivoting preserves entries that have no matching input rows.
    """
    structs = [
        struct(
            lit(key).alias(key_col),
            *(expr.alias(name) for name, expr in columns.items())
        )
        for key, columns in entries.items()
    ]
    return inline(array(*structs))


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot duplicate it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference to its
    column. It never does this for generator output, even when the generator emits a single row.
    """
    return explode(array(expr))
