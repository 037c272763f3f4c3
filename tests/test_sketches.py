"""Tests for sketches on inputs that exceed their capacity, built across many tasks and merged in two stages."""

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate, lit, when

from tests.support import physical_plan
from tillwatch.operators.sketches import distinct_sketches, quantile_sketches, quantiles
from tillwatch.plans import scorers

N_ROWS = 600_000


@pytest.fixture
def numbers(spark, monkeypatch):
    """Return a range of ``N_ROWS`` IDs with more partitions than sketch shards."""
    monkeypatch.setattr("tillwatch.operators.sketches.N_SHARDS", 5)
    return spark.range(0, N_ROWS, numPartitions=17).withColumn(
        "group", lit(None).cast("string")
    )


def test_quantile_rank_error_is_within_tolerance(numbers):
    probabilities = [0.001, 0.1, 0.5, 0.9, 0.999]
    columns = {"all": col("id").cast("double"), "none": lit(None).cast("double")}

    sketches_df = quantile_sketches(numbers, ["group"], columns)

    estimates, null_estimates = sketches_df.select(
        *(quantiles(name, probabilities) for name in columns)
    ).first()
    assert estimates == pytest.approx(
        [probability * N_ROWS for probability in probabilities], abs=0.0005 * N_ROWS
    )
    assert null_estimates is None


def test_distinct_count_deduplicates_across_shards(numbers):
    df = numbers.withColumns(
        {"shop": col("id") % 50_000, "blank": when(col("id") % 2 == 0, "")}
    )

    sketches_df = distinct_sketches(df, ["group"], ["shop", "blank"])

    shop_cols, blank_cols = (
        [col(f"{name}.n_rows"), hll_sketch_estimate(f"{name}.sketch")]
        for name in ("shop", "blank")
    )
    assert sketches_df.select(*shop_cols, *blank_cols).first()[:] == (
        N_ROWS,
        pytest.approx(50_000, rel=0.03),
        N_ROWS // 2,
        1,
    )


def test_sketch_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = physical_plan(scorers.score_quantiles_approx(spark, sample_dir))

    assert "merchant" not in plan and "IsNotNull(probability)" in plan
