"""Tests for exact and approximate curve metrics, checked against brute force and Spark's built-in evaluator."""

import bisect
import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, rand

from tests.samples import create_df, edge_case_scores
from tests.support import (
    assert_same_rows,
    query_duckdb,
    brute_force_roc_auc,
    physical_plan,
    brute_force_pr_auc,
)
from tillwatch.functions.scores import RATIO_DECIMALS, ratio_metrics
from tillwatch.operators.curves import binned_curve, curve_areas, exact_curve
from tillwatch.plans import scorers, scorers_sql
from tillwatch.schema import SCORE_FIELDS
from tillwatch.session import create_small_dataframe

KEYS = ["model"]
FIELDS = {"model": "string", "probability": "double", "is_fraud": "int"}


def assert_aucs_close(approx_rows, exact_rows):
    assert_same_rows([row[:3] for row in approx_rows], [row[:3] for row in exact_rows])
    for approx_row, exact_row in zip(
        sorted(map(tuple, approx_rows)), sorted(map(tuple, exact_rows))
    ):
        assert approx_row[3] == pytest.approx(exact_row[3], abs=0.002)
        assert approx_row[4] == pytest.approx(exact_row[4], abs=0.005)


def test_exact_aucs_match_brute_force_across_partitions(spark, many_partitions):
    score_log = edge_case_scores()

    auc_df = curve_areas(
        exact_curve(create_df(spark, score_log, SCORE_FIELDS), KEYS), KEYS
    )

    scores_by_model = {row["model"]: [] for row in score_log}
    for row in score_log:
        if row["probability"] is not None and math.isfinite(row["probability"]):
            scores_by_model[row["model"]].append((row["probability"], row["is_fraud"]))
    expected = [
        (model, brute_force_roc_auc(pairs), brute_force_pr_auc(pairs))
        for model, pairs in scores_by_model.items()
    ]
    assert_same_rows(auc_df.select("model", "roc_auc", "pr_auc").collect(), expected)


def test_exact_aucs_match_spark_evaluator(spark):
    rng = random.Random(2)
    rows = [
        ("m", score, int(rng.random() < score))
        for score in (round(rng.random(), 2) for _ in range(2000))
    ]
    scores_df = create_small_dataframe(spark, rows, FIELDS)

    aucs = curve_areas(exact_curve(scores_df, KEYS), KEYS).first()

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="is_fraud", numBins=0
    )
    assert aucs.roc_auc == pytest.approx(
        evaluator.setMetricName("areaUnderROC").evaluate(scores_df), abs=1e-12
    )
    assert aucs.pr_auc == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(scores_df), abs=1e-12
    )


def test_positive_and_negative_zero_scores_are_tied(spark):
    scores_df = create_small_dataframe(spark, [("m", 0.0, 1), ("m", -0.0, 0)], FIELDS)

    assert curve_areas(exact_curve(scores_df, KEYS), KEYS).first().roc_auc == 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_binned_aucs_approximate_exact_aucs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_auc_sql = f"""
        SELECT roc.*, pr_auc
        FROM ({scorers_sql.ROC_AUC_PER_MODEL}) AS roc JOIN ({scorers_sql.PR_AUC_PER_MODEL}) USING (model)
    """

    assert_aucs_close(
        scorers.curve_areas_binned(spark, data_dir).collect(),
        query_duckdb(exact_auc_sql, data_dir),
    )


def test_bins_adapt_to_class_imbalance_and_clustered_scores(spark):
    rank = F.col("id") / 200_000
    is_fraud = (rand(1) < F.pow(rank, 2000) / 2 + 0.0001).cast("int")
    distributions = {
        "spread": rank,
        "crowded": 0.5 + rank * 1e-9,
        "tiny": F.pow(rank, 30),
    }
    scores_df = spark.range(200_000).select(
        is_fraud.alias("is_fraud"),
        *(col.alias(name) for name, col in distributions.items()),
    )
    scores_df = scores_df.unpivot(
        "is_fraud", list(distributions), "model", "probability"
    )

    binned_df = binned_curve(scores_df, KEYS)

    assert all(
        row["count"] <= 1010 for row in binned_df.groupBy("model").count().collect()
    )
    assert_aucs_close(
        curve_areas(binned_df, KEYS).collect(),
        curve_areas(exact_curve(scores_df, KEYS), KEYS).collect(),
    )


@pytest.mark.parametrize("max_edges", [0, 600])
def test_groups_over_broadcast_limit_are_still_binned(
    spark, many_partitions, max_edges
):
    score = F.col("id") / 30_000
    model = greatest(F.col("id") % 4, lit(1)).cast("string")
    is_fraud = (rand(1) < score).cast("int")
    scores_df = (
        spark.range(30_000)
        .select(model, score, is_fraud)
        .toDF(*FIELDS)
        .union(create_df(spark, edge_case_scores(), FIELDS))
    )

    binned_df = binned_curve(scores_df, KEYS, max_edges=max_edges)

    n_points = dict(binned_df.groupBy("model").count().collect())
    assert "SortMergeJoin" in physical_plan(binned_df)
    assert all(900 <= n_points[name] <= 1010 for name in "123")
    assert_aucs_close(
        curve_areas(binned_df, KEYS).collect(),
        curve_areas(exact_curve(scores_df, KEYS), KEYS).collect(),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    scores_sql = f"{scorers_sql.WITH_LOG} SELECT model, is_fraud, probability FROM rated ORDER BY probability"
    for model, is_fraud, probability in query_duckdb(scores_sql, data_dir):
        groups[model, is_fraud].append(probability)

    rows = scorers.score_quantiles_approx(spark, data_dir).collect()

    expected = [
        (*key, per_mille, len(group))
        for key, group in groups.items()
        for per_mille in (100, 500, 900, 990, 999)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        group = groups[row.model, row.is_fraud]
        min_rank = bisect.bisect_left(group, row.score) + 1
        max_rank = bisect.bisect_right(group, row.score)
        tolerance = 0.0002 * row.n_rows + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row.n_rows * row.per_mille / 1000
            <= max_rank + tolerance
        )


def test_ratios_round_half_to_even(spark):
    counts_df = create_small_dataframe(
        spark,
        [(1, 63), (3, 61), (1, 199_999), (3, 199_997), (0, 0)],
        {"tp": "int", "fp": "int"},
    )

    rounded = counts_df.select(
        *ratio_metrics("precision", decimals=RATIO_DECIMALS)
    ).collect()

    assert [row.precision for row in rounded] == [0.01562, 0.04688, 0.0, 0.00002, None]
