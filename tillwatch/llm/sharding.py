"""Split rows into contiguous shards of nearly equal byte size using a global prefix sum."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.frames import (
    passthrough_columns,
    column,
    extend_batch,
    extend_schema,
)
from tillwatch.session import create_small_dataframe
from tillwatch.storage import materialize

# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

_RUNNING_SUMS_SCHEMA = pa.schema(
    {"bytes_before": pa.int64(), "rows_before": pa.int64()}
)
_PARTITION_OFFSET_FIELDS = {
    "part": "int",
    "first_byte": "bigint",
    "first_row": "bigint",
}


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus the record overhead. Null or empty text has length 0."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive zero-based index within the shard) to every row.

    Rows are sorted by ``order_by``, the total byte range is split into ``n_shards`` equal intervals, and each row
    is assigned to the interval containing its midpoint. Each shard is therefore contiguous and differs from the mean
    size by at most the largest row. ``size`` defaults to ``record_size``; a null or negative size counts as 0.

    Uses one range shuffle. Prefix sums are computed per partition, and only partition totals are collected.

    Null keys sort first. Rows with equal keys, including duplicate rows, are ordered by size and get distinct slots.
    Duplicate texts are not grouped, so they cannot cause skew. Some shards may be empty if there are few rows or one
    very large row. Empty input produces empty output. Existing ``size``, ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    input_cols = passthrough_columns(df.columns, ["size", "shard", "slot"])
    payload_cols = [f"carried_{i}" for i in range(len(input_cols))]
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    sized_df = df.select(
        *(
            column(name).alias(alias)
            for name, alias in zip(
                [*input_cols, *order_by], [*payload_cols, *sort_keys]
            )
        ),
        greatest(record_size() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    sorted_df = sized_df.repartitionByRange(*sort_keys, "size").sortWithinPartitions(
        *sort_keys, "size"
    )
    partitioned_df = sorted_df.select(
        *payload_cols, "size", spark_partition_id().alias("part")
    )
    prefix_sums = partitioned_df.mapInArrow(
        _add_running_sums,
        extend_schema(partitioned_df, partitioned_df.columns, _RUNNING_SUMS_SCHEMA),
    )
    # Every action resamples the range boundaries. Materialize the sums so they stay fixed even if partitions are lost.
    prefix_sums = materialize(prefix_sums, "prefix-sums")

    partition_offsets, total_bytes = _compute_partition_offsets(prefix_sums)
    twice_midpoint = "cast(2 * (first_byte + bytes_before) + size AS decimal(20, 0))"
    shard = least(
        expr(f"{twice_midpoint} * {n_shards} div {max(2 * total_bytes, 1)}"),
        lit(n_shards - 1),
    )
    sharded_df = prefix_sums.join(broadcast(partition_offsets), "part").withColumns(
        {"shard": shard.cast("int"), "row": col("first_row") + col("rows_before")}
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("row").alias("opener"))
    indexed_df = sharded_df.join(broadcast(shard_starts), "shard").withColumn(
        "slot", col("row") - col("opener")
    )
    return indexed_df.select(*payload_cols, "size", "shard", "slot").toDF(
        *input_cols, "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new Parquet partition directories ``path/shard=N``.

    Reading a shard's files in name order yields its rows in slot order. Multiple tasks may write one large shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _add_running_sums(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_bytes = n_rows = 0
    for batch in stream:
        offsets = n_bytes + lengths_to_offsets(batch["size"].to_numpy())
        yield extend_batch(
            batch,
            batch.schema.names,
            _RUNNING_SUMS_SCHEMA,
            [offsets[:-1], n_rows + np.arange(len(batch))],
        )
        n_bytes, n_rows = offsets[-1], n_rows + len(batch)


def _compute_partition_offsets(prefix_sums: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of each partition's starting byte and row offsets, along with the total byte count."""
    totals = sorted(
        prefix_sums.groupBy("part").agg(F.sum("size"), count("*")).collect()
    )
    byte_offsets = [0, *accumulate(n_bytes for _, n_bytes, _ in totals)]
    row_offsets = [0, *accumulate(n_rows for _, _, n_rows in totals)]
    offsets = list(zip((total.part for total in totals), byte_offsets, row_offsets))
    return (
        create_small_dataframe(
            prefix_sums.sparkSession, offsets, _PARTITION_OFFSET_FIELDS
        ),
        byte_offsets[-1],
    )
