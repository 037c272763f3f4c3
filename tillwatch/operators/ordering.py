"""Order-dependent operators that stay distributed when the data is skewed towards one group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from tillwatch.storage import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add a per-group cumulative sum ``<name>_so_far`` and total ``<name>_total`` for each of ``columns``.

    ``order_by`` must uniquely order the rows of a group. A plain window would process each group in a single
    task. Instead, the rows are range-partitioned into evenly sized slices. Each slice gets an offset row
    holding the sum of the preceding slices and is then summed independently. Only the offset rows, at most
    one per shuffle partition and group, are computed in a single task per group.
    """
    # Range boundaries are sampled. Materialize so that both branches below see the same partitioning.
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    sliced_df = materialize(sliced_df, "slices")

    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_slice",
            lit(True).alias("_carried"),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in columns
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in columns),
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in columns
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window) for name in columns
    }
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        # Each slice was written as one file. Hash partitioning would give some tasks several slices and others none.
        .repartitionById(len(sliced_df.inputFiles()), "_slice")
        .withColumns(running_sums | totals)
        .filter(col("_carried").isNull())
        .drop("_slice", "_carried")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their 1-based ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit in
    every task before the shuffle, so only each task's top rows of a large group are shuffled.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def compact_duplicates(df: DataFrame, n_partitions: int, max_copies: int) -> DataFrame:
    """Collapse duplicates into rows with a ``copies`` count of up to ``max_copies``, partitioned and sorted by value.

    Seeded sampling depends on row position, so this makes samples independent of the input layout and
    deterministic across task retries. A heavily duplicated row becomes many output rows, which are
    spread across all partitions.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_count"))
    chunk_offsets = sequence(lit(0), col("_count") - 1, lit(max_copies))
    copies = least(col("_count") - col("_start"), lit(max_copies)).cast("int")
    return (
        counts_df.withColumn("_start", explode(chunk_offsets))
        .repartition(n_partitions, *df.columns, "_start")
        .select(*df.columns, copies.alias("copies"))
        .sortWithinPartitions(*df.columns, "copies")
    )
