"""Line archives: raw CSV files stored as rows of ``(file_id, line_no, line)``, where line 1 is the header.

Audits use this format because it gives every line a unique key. Loaders read files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    substring_index,
)

from tillwatch.operators.ordering import running_totals
from tillwatch.sources.csv_files import FILE_PATH

# About 100 MB of transaction lines.
LINES_PER_PART = 500_000


def archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number every line of the files under ``input_dir``, including blank lines. ``file_id`` is the file path."""
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        lit(1).alias("lines"),
        col("value").alias("line"),
    )
    numbered_df = running_totals(
        lines_df, ["file_id"], [asc("block"), asc("place_in_block")], ["lines"]
    )
    return numbered_df.select("file_id", col("lines_so_far").alias("line_no"), "line")


def restore_files(
    archive_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write the archived files, line for line, to ``output_dir``, which must not already exist.

    The output is partitioned by every column except ``line_no`` and ``line``, e.g. ``file_id=<id>``. Large
    files are split into parts that each repeat the header, so that no single task has to write an entire large
    file, however skewed the file sizes are.
    """
    file_keys = [name for name in archive_df.columns if name not in ("line_no", "line")]
    is_header = col("line_no") == 1
    lines_df = archive_df.withColumn(
        "part", floor((col("line_no") - 1) / lines_per_part)
    )

    # Readers treat the first non-blank line as the header, so a missing or blank header needs a placeholder.
    headers_df = archive_df.filter(
        is_header & col("line").rlike(r"[^\x00-\x20]")
    ).select(*file_keys, "line")
    part_headers_df = (
        lines_df.select(*file_keys, "part")
        .distinct()
        .join(headers_df, file_keys, "left")
        .withColumns(
            {"line_no": lit(1), "line": coalesce("line", lit("header missing"))}
        )
    )

    (
        part_headers_df.unionByName(lines_df.filter(~is_header))
        .repartition(*file_keys, "part")
        .sortWithinPartitions(*file_keys, "part", is_header.desc(), "line_no")
        .drop("line_no")
        .write.partitionBy(*file_keys, "part")
        .text(output_dir)
    )


def extract_partition_value(name: str) -> Column:
    """Extract the value of the innermost ``<name>=<value>`` partition directory from a streamed row's file path."""
    return substring_index(substring_index(FILE_PATH, f"/{name}=", -1), "/", 1)


def restored_file_id() -> Column:
    """Return the archive ``file_id`` for a row streamed from a restored file."""
    return extract_partition_value("file_id").cast("bigint")
