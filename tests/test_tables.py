"""Tests for loading and repartitioning source tables."""

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id, xxhash64

from tests.support import physical_plan
from tillwatch.sources.tables import (
    MIN_BYTES_TO_REPARTITION,
    TABLE_FIELDS,
    load_table,
    repartition_if_needed,
)
from tillwatch.storage import write_table


@pytest.mark.parametrize("name", TABLE_FIELDS)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, name):
    parquet_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")

    assert dict(load_table(spark, sample_dir, name).dtypes) == dict(parquet_df.dtypes)


def test_single_row_group_is_repartitioned_across_all_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_core = MIN_BYTES_TO_REPARTITION // 8
    incompressible_df = spark.range(0, n_cores * rows_per_core, numPartitions=1).select(
        xxhash64("id").alias("id")
    )
    df = write_table(incompressible_df, str(tmp_path))

    partition_sizes = (
        repartition_if_needed(df).groupBy(spark_partition_id()).count().collect()
    )

    assert [row["count"] for row in partition_sizes] == [rows_per_core] * n_cores


def test_repartition_check_does_not_scan_rows(spark, sample_dir):
    fail_on_read_df = load_table(spark, sample_dir, "card_txns").filter(
        assert_true(col("id").isNull()).isNull()
    )

    assert repartition_if_needed(fail_on_read_df).columns == fail_on_read_df.columns


@pytest.mark.parametrize(
    ("n_rows", "n_files"), [(0, 1), (100, 1), (100_000, 3), (100_000, 9)]
)
def test_skips_shuffle_for_small_tables_and_parallel_scans(
    spark, tmp_path, n_rows, n_files
):
    df = write_table(spark.range(0, n_rows, numPartitions=n_files), str(tmp_path))

    assert "Exchange" not in physical_plan(repartition_if_needed(df))
