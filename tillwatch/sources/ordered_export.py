"""Export transactions as a sequence of time-ordered CSV files, and read the export back."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tillwatch.functions.csv_text import DIALECT, parse_field, spell_double, text_schema
from tillwatch.schema import EVENT_TIME, EXPORT_FIELDS
from tillwatch.session import create_small_dataframe
from tillwatch.sources.csv_files import EXPORT_OPTIONS

EXPORT_FILES = 500

# The task count follows whichever target needs more tasks, capped at one task per file.
ROWS_PER_TASK = 20_000
FILES_PER_TASK = 64

# Range partition boundaries are sampled, so partition sizes vary. This headroom avoids most tiny trailing files.
_HEADROOM_FACTOR = 1.1

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_in_time_order(
    transactions_df: DataFrame,
    output_dir: str,
    max_files: int = EXPORT_FILES,
    n_rows: int | None = None,
) -> None:
    """Overwrite ``output_dir`` with at most ``max_files`` CSV files of similar size.

    Read in file name order, as ``streaming.deliveries.replay_files`` does, the rows are in ascending event time,
    nulls first. A single range shuffle both orders and sizes the files. The partition key has extra columns so that
    a skewed timestamp or a heavily duplicated transaction spreads over several files. Passing ``n_rows`` saves a scan.
    """
    n_tasks, rows_per_file = plan_files(
        transactions_df.count() if n_rows is None else n_rows, max_files
    )
    columns = [
        spell_double(col(name)).alias(name) if dtype == "double" else name
        for name, dtype in EXPORT_FIELDS.items()
    ]
    (
        transactions_df.select(*EXPORT_FIELDS, spark_partition_id().alias("origin"))
        .repartitionByRange(n_tasks, EVENT_TIME, "trans_num", "origin")
        .sortWithinPartitions(EVENT_TIME)
        .select(*columns)
        .write.mode("overwrite")
        .options(
            **DIALECT,
            header=True,
            timestampNTZFormat=_TIME_FORMAT,
            maxRecordsPerFile=rows_per_file,
        )
        .csv(output_dir)
    )


def plan_files(n_rows: int, max_files: int) -> tuple[int, int]:
    """Return the number of write tasks and the maximum number of rows per file."""
    n_tasks = min(
        max_files,
        max(math.ceil(n_rows / ROWS_PER_TASK), math.ceil(max_files / FILES_PER_TASK)),
    )
    # Each task may write a partial last file, which also counts towards ``max_files``.
    min_rows_per_file = max(1, math.ceil(n_rows / (max_files - n_tasks + 1)))
    if n_tasks == 1:
        return n_tasks, min_rows_per_file
    rows_per_task = math.ceil(_HEADROOM_FACTOR * n_rows / n_tasks)
    return n_tasks, max(
        min_rows_per_file, rows_per_task // max(1, rows_per_task // min_rows_per_file)
    )


def read_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the exported rows and add ``file_no``, the 1-based index of each row's file in name order."""
    raw_df = (
        spark.read.schema(text_schema(EXPORT_FIELDS))
        .options(**EXPORT_OPTIONS)
        .csv(input_dir)
    )

    file_names = sorted(path.rpartition("/")[2] for path in raw_df.inputFiles())
    file_numbers_df = create_small_dataframe(
        spark,
        list(enumerate(file_names, start=1)),
        {"file_no": "int", "file_name": "string"},
    )
    parsed_columns = [
        parse_field(col(name), dtype).alias(name)
        for name, dtype in EXPORT_FIELDS.items()
    ]
    parsed_df = raw_df.select("_metadata.file_name", *parsed_columns)
    return parsed_df.join(file_numbers_df, "file_name", "left").select(
        "file_no", *EXPORT_FIELDS
    )
