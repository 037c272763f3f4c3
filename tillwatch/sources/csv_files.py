"""Batch and streaming readers for transaction CSV files.

Every file starts with a header, but fields are mapped to the schema by position. There are two policies
for malformed lines. Source files are used for training, so malformed lines are dropped. Feed files contain live
payments, so malformed lines are kept and only their unparseable fields are set to null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.csv_text import (
    DIALECT,
    MISFIT,
    is_bad_value,
    parse_field,
    split_line,
    text_schema,
)
from tillwatch.operators.reshape import prevent_pushdown
from tillwatch.schema import CLEAN_FIELDS, EXPORT_FIELDS, SOURCE_FIELDS, Fields

# The column that holds each streamed row's input file path.
FILE_PATH = "file_path"

_FILE_OPTIONS = {"header": "true", "recursiveFileLookup": "true"}

# The CSV reader fails on lines with too many fields. With a separator that cannot occur in a line, it only skips
# headers and blank lines, and leaves the splitting to ``split_line``.
_RAW_LINE_OPTIONS = {**_FILE_OPTIONS, **DIALECT, "sep": "\r", "quote": ""}

# Quoted values in this library's exports may span lines, so the files are not splittable across tasks.
EXPORT_OPTIONS = {**_FILE_OPTIONS, **DIALECT, "multiLine": "true", "lineSep": "\n"}

# By default, a stream silently skips files over a week older than the latest one, which can drop late-arriving copies.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_source_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all files under ``paths`` into the 23 source columns, dropping malformed lines but keeping duplicates."""
    return _parse_source_lines(
        spark.read.schema("line string").options(**_RAW_LINE_OPTIONS).csv(list(paths))
    )


def stream_source_files(
    spark: SparkSession, input_dir: str, files_per_step: int | None = None
) -> DataFrame:
    """Stream files from ``input_dir``, parsing them as in ``read_source_files`` and adding ``FILE_PATH``."""
    return _parse_source_lines(
        _stream_text(spark, input_dir, "line string", _RAW_LINE_OPTIONS, files_per_step)
    )


def read_feed_files(
    spark: SparkSession, input_dir: str, exported: bool = False
) -> DataFrame:
    """Read every data line of the feed files in ``input_dir`` into the 19 cleaned columns.

    Set ``exported=True`` for files written by ``export_in_time_order``, whose values may contain line breaks.
    """
    schema, options = _feed_format(exported)
    return _parse_feed_rows(
        spark.read.schema(schema).options(**options).csv(input_dir), exported
    )


def stream_feed_files(
    spark: SparkSession,
    input_dir: str,
    files_per_step: int | None = 1,
    exported: bool = False,
) -> DataFrame:
    """Stream files from ``input_dir``, parsing them as in ``read_feed_files`` and adding ``FILE_PATH``.

    With ``files_per_step=None``, each micro-batch processes all available files.
    """
    return _parse_feed_rows(
        _stream_text(spark, input_dir, *_feed_format(exported), files_per_step),
        exported,
    )


def _feed_format(exported: bool) -> tuple[str, dict[str, str]]:
    return (
        (text_schema(EXPORT_FIELDS), EXPORT_OPTIONS)
        if exported
        else ("line string", _RAW_LINE_OPTIONS)
    )


def _stream_text(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    options: dict[str, str],
    files_per_step: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(**options, **_MAX_FILE_AGE_OPTIONS)
    if files_per_step is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_step)
    return reader.csv(input_dir).withColumn(FILE_PATH, col("_metadata.file_path"))


def _split_line_into_columns(lines_df: DataFrame, fields: Fields) -> DataFrame:
    """Replace ``line`` with its leading values, named after ``fields``, and a ``MISFIT`` column."""
    split_df = lines_df.withColumn(
        "fields", prevent_pushdown(split_line(col("line"), fields))
    )
    return split_df.select("fields.*", *lines_df.drop("line").columns)


def _parse_source_lines(lines_df: DataFrame) -> DataFrame:
    cast_fields = {
        name: dtype for name, dtype in SOURCE_FIELDS.items() if dtype != "string"
    }
    has_bad_value = reduce(
        or_, (is_bad_value(col(name), dtype) for name, dtype in cast_fields.items())
    )
    valid_df = (
        _split_line_into_columns(lines_df, SOURCE_FIELDS)
        .filter(col(MISFIT).isNull() & ~has_bad_value)
        .drop(MISFIT)
    )
    return valid_df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in cast_fields.items()}
    )


def _parse_feed_rows(raw_df: DataFrame, exported: bool) -> DataFrame:
    split_df = raw_df if exported else _split_line_into_columns(raw_df, CLEAN_FIELDS)
    selected_df = split_df.select(
        *(name for name in split_df.columns if name in (*CLEAN_FIELDS, FILE_PATH))
    )
    return selected_df.withColumns(
        {name: parse_field(col(name), dtype) for name, dtype in CLEAN_FIELDS.items()}
    )
