"""Definitions and read helpers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import (
    LINE_FIELDS,
    RECEIVED_FIELDS,
    SCORE_FIELDS,
    SOURCE_FIELDS,
    to_ddl,
)

HISTORY = "card_txns"
FEED = "txn_feed"
SCORE_LOG = "score_log"

# Line archives: raw CSV files stored as one row per line.
SOURCE_ARCHIVES = {"history": "history_csv", "recent": "recent_csv"}
FEED_ARCHIVE = "feed_csv"

TABLE_FIELDS = {
    HISTORY: SOURCE_FIELDS,
    FEED: RECEIVED_FIELDS,
    SCORE_LOG: SCORE_FIELDS,
    **dict.fromkeys([*SOURCE_ARCHIVES.values(), FEED_ARCHIVE], LINE_FIELDS),
}

# Minimum on-disk bytes per partition. Anything smaller is not worth the task overhead.
MIN_BYTES_TO_REPARTITION = 1 << 18

# Typical size of a Parquet row group.
_ROW_GROUP_BYTES = 128 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_FIELDS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without scanning any data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its scan would leave most cores idle.

    Each Parquet row group is read by a single task, so a table with few row groups has low parallelism. The
    shuffle pays off before expensive per-row work, such as scoring. Other tables are returned unchanged.
    The check uses file sizes, so it triggers no Spark job, and the rows are the same either way.
    """
    n_bytes = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        n_bytes // MIN_BYTES_TO_REPARTITION,
    )
    if n_partitions <= 2 * (n_bytes // _ROW_GROUP_BYTES) or n_partitions <= 2 * len(
        df.inputFiles()
    ):
        return df
    return df.repartition(n_partitions)
