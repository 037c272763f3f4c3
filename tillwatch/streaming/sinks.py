"""Exactly-once streaming sinks for Parquet tables.

After a failure, Spark retries the uncommitted micro-batch with the same input, so every sink is idempotent.
Each job's checkpoint is stored inside its table directory, so the two are copied or deleted together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillwatch.storage import exists, make_marker, list_partition_values, write_table
from tillwatch.streaming.job import StreamJob

SummaryFn = Callable[[DataFrame], DataFrame]


def append_rows(stream_df: DataFrame, table: str) -> StreamJob:
    """Append each row exactly once. The commit log ensures readers see only complete micro-batches."""
    writer = (
        _build_stream_writer(stream_df, table)
        .outputMode("append")
        .format("parquet")
        .option("path", table)
    )
    return StreamJob(
        stream_df.sparkSession,
        writer,
        _build_reader(stream_df.sparkSession, table, stream_df.schema),
    )


def write_batch_summaries(
    stream_df: DataFrame, table: str, summary_fn: SummaryFn
) -> StreamJob:
    """Write a small summary of each micro-batch to partition ``step=<n>``, overwriting it on retry."""
    schema = summary_fn(stream_df).withColumn("step", lit(0).cast("bigint")).schema
    writer = _build_summary_writer(stream_df, table, summary_fn)
    return StreamJob(
        stream_df.sparkSession,
        writer,
        _build_reader(stream_df.sparkSession, table, schema),
    )


def write_snapshots(agg_df: DataFrame, table: str) -> StreamJob:
    """Snapshot a small streaming aggregate after each micro-batch. The job's output is the latest snapshot."""
    spark = agg_df.sparkSession

    def read_latest_snapshot() -> DataFrame:
        for batch_id in reversed(list_partition_values(spark, table, "step")):
            snapshot_df = spark.read.schema(agg_df.schema).parquet(
                f"{table}/step={batch_id}"
            )
            if snapshot_df.inputFiles():
                return snapshot_df
        return spark.createDataFrame([], agg_df.schema)

    # Write a single file so each snapshot becomes visible to readers atomically.
    writer = _build_summary_writer(
        agg_df, table, lambda df: df.repartition(1)
    ).outputMode("complete")
    return StreamJob(spark, writer, read_latest_snapshot)


def upsert_totals(
    stream_df: DataFrame,
    table: str,
    summary_fn: SummaryFn,
    keys: Sequence[str],
    partition: str,
) -> StreamJob:
    """Upsert each micro-batch's summary into a table of running totals with one row per key.

    The table is the only state, so data may arrive arbitrarily late and executors hold no old keys in memory.
    Only affected partitions are overwritten; ``partition`` must be one of ``keys`` and never null.
    Updated totals are fully staged before publishing. If a retried micro-batch has already been staged,
    the staged data is republished to avoid double counting.
    """
    schema = summary_fn(stream_df).schema
    sum_exprs = [F.sum(name).alias(name) for name in schema.names if name not in keys]
    staging_dir = f"{table}/_stage"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staged_marker = f"{staging_dir}/_step-{batch_id}"
        if not exists(spark, staged_marker):
            updates_df = summary_fn(batch_df).persist()
            try:
                affected_partitions = [
                    row[0] for row in updates_df.select(partition).distinct().collect()
                ]
                existing_df = (
                    spark.read.schema(schema)
                    .parquet(table)
                    .filter(col(partition).isin(affected_partitions))
                )
                write_table(
                    existing_df.unionByName(updates_df).groupBy(*keys).agg(*sum_exprs),
                    staging_dir,
                )
            finally:
                updates_df.unpersist()
            make_marker(spark, staged_marker)
        batch_writer = (
            spark.read.schema(schema).parquet(staging_dir).write.partitionBy(partition)
        )
        batch_writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(table)

    writer = _build_stream_writer(stream_df, table).foreachBatch(upsert_batch)
    return StreamJob(
        stream_df.sparkSession,
        writer,
        _build_reader(stream_df.sparkSession, table, schema),
    )


def _build_stream_writer(stream_df: DataFrame, table: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{table}/_progress")


def _build_summary_writer(
    stream_df: DataFrame, table: str, summary_fn: SummaryFn
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_fn(batch_df).write.mode("overwrite").parquet(f"{table}/step={batch_id}")

    return _build_stream_writer(stream_df, table).foreachBatch(write_batch)


def _build_reader(
    spark: SparkSession, table: str, schema: StructType
) -> Callable[[], DataFrame]:
    return lambda: spark.read.schema(schema).parquet(table)
