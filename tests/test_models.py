"""Tests for model training, scoring and persistence."""

import math
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc

from tests.samples import create_df, edge_case_transactions, make_transaction
from tests.support import assert_same_rows
from tillwatch.models.candidates import BOOSTED_SMALL, FOREST_SMALL
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import (
    MAX_ROWS_PER_TASK,
    MAX_TASKS,
    MIN_TASKS,
    TrainingSet,
    compute_training_stats,
    compute_task_count,
    train_model,
    sample_training_rows,
)
from tillwatch.plans.inputs import train_rows
from tillwatch.session import session_settings
from tillwatch.sources.tables import FEED, load_table

QUICK_FOREST = replace(
    FOREST_SMALL, parameters={**FOREST_SMALL.parameters, "numTrees": 5}
)
QUICK_BOOSTING = replace(
    BOOSTED_SMALL, parameters={**BOOSTED_SMALL.parameters, "maxIter": 2}
)


def trees(model: FraudModel) -> list[str]:
    return model.classifier.toDebugString.splitlines()[1:]


def test_models_have_expected_tree_count_feature_count_and_depth(models):
    shapes = {
        name: (model.classifier.getNumTrees, model.classifier.numFeatures)
        for name, model in models.items()
    }

    assert shapes == {
        "forest_full": (51, 15),
        "forest_small": (51, 6),
        "boosted_small": (30, 6),
    }
    assert all(
        tree.depth <= 5 for model in models.values() for tree in model.classifier.trees
    )


@pytest.mark.parametrize("name", ["forest_full", "boosted_small"])
def test_save_overwrites_existing_model_and_preserves_scores(
    spark, sample_dir, models, tmp_path, name
):
    feed_df = load_table(spark, sample_dir, FEED).drop("is_fraud")
    models["forest_small"].save(str(tmp_path / "model"))

    models[name].save(str(tmp_path / "model"))

    loaded = FraudModel.load(str(tmp_path / "model"))
    before_df, after_df = (
        model.score_all(feed_df).select("arrival_no", "probability")
        for model in (models[name], loaded)
    )
    assert dict(after_df.collect()) == dict(before_df.collect())


def test_saved_model_loads_as_spark_pipeline_model(spark, models, tmp_path):
    df = create_df(spark, [make_transaction(amt=900.0)]).drop("is_fraud")
    models["forest_full"].save(str(tmp_path / "model"))

    scored = PipelineModel.load(str(tmp_path / "model")).transform(df).first()

    assert (
        scored.scorable
        and scored.probability[1] == models["forest_full"].score(df).first().probability
    )


@pytest.mark.parametrize("name", ["forest_full", "boosted_small"])
def test_scores_only_rows_with_valid_numeric_inputs(spark, models, name):
    required_columns = models[name].encoder.features.required_columns

    rows = models[name].score_all(create_df(spark, edge_case_transactions())).collect()

    assert len(rows) == len(edge_case_transactions())
    for row in rows:
        values = [row[column] for column in required_columns]
        if None in values or any(
            isinstance(value, float) and not math.isfinite(value) for value in values
        ):
            assert row.probability is None
        else:
            assert 0 <= row.probability <= 1


def test_scoring_ignores_labels_and_stale_time_features(spark, models):
    df = create_df(
        spark, [make_transaction(is_fraud=label) for label in (0, 1, None, 7)]
    )
    stale_df = df.withColumns(
        {"transaction_hour": col("is_fraud") * 3, "age": col("is_fraud") * 40}
    )

    assert (
        models["forest_full"].score(stale_df).select("probability").distinct().count()
        == 1
    )


def test_forest_scores_in_session_with_observed_metrics(spark, models):
    observation = Observation()
    spark.range(1).observe(observation, count("*").alias("n")).collect()

    assert observation.get == {"n": 1}
    assert (
        len(
            models["forest_full"]
            .score(create_df(spark, [make_transaction()]).repartition(2))
            .collect()
        )
        == 1
    )


def test_training_is_deterministic_across_partitioning_and_parallelism(
    spark, sample_dir, monkeypatch
):
    train_df = train_rows(spark, sample_dir)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    first_model = train_model(train_df, QUICK_FOREST)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.leafNodeDefaultParallelism": "64",
        },
    ):
        second_model = train_model(
            train_df.repartition(5).sortWithinPartitions(desc("last")), QUICK_FOREST
        )

    assert trees(first_model) == trees(second_model)


@pytest.mark.parametrize(
    "candidate", [QUICK_FOREST, QUICK_BOOSTING], ids=["forest", "boosting"]
)
def test_labelled_rows_count_once_with_high_cardinality_merchants(spark, candidate):
    labels = [int(i % 3 == 0) if i < 300 else None for i in range(1200)]
    df = create_df(
        spark,
        [
            make_transaction(merchant=str(i), amt=1.0 + i % 3, is_fraud=label)
            for i, label in enumerate(labels)
        ],
    )
    training_set = TrainingSet.build(
        df, *compute_training_stats(df, [candidate.features])
    )

    weights = [row.weight for row in training_set.input_for(candidate).collect()]
    scored = (
        training_set.fit(candidate).score(df.filter("is_fraud IS NOT NULL")).collect()
    )

    assert sum(weights) == 300 and sum(weight > 0 for weight in weights) <= 300
    assert sum((row.probability > 0.5) == row.is_fraud for row in scored) > 270


def test_training_row_limit_samples_independently_of_partitioning(spark, sample_dir):
    train_df = train_rows(spark, sample_dir)

    sample_df = sample_training_rows(train_df, 2000)

    assert sample_df.filter("is_fraud IN (0, 1)").count() == pytest.approx(
        2000, rel=0.1
    )
    assert (
        sample_training_rows(train_df, 10**9).count()
        == sample_training_rows(train_df, None).count()
        == train_df.count()
    )
    assert trees(train_model(train_df.repartition(3), QUICK_FOREST, 2000)) == trees(
        train_model(sample_df, QUICK_FOREST)
    )


@pytest.mark.parametrize(
    "candidate", [QUICK_FOREST, QUICK_BOOSTING], ids=["forest", "boosting"]
)
def test_trains_with_fewer_rows_than_categories(spark, candidate):
    amounts = [1.0, 2.0, 3.0, 4.0, 5.0, 500.0, 600.0, 700.0, 800.0, 900.0]
    df = create_df(
        spark,
        [
            make_transaction(merchant=str(amt), amt=amt, is_fraud=int(amt > 100))
            for amt in amounts
        ],
    )

    scored_df = (
        train_model(df, candidate).score(df).select("amt", col("probability") > 0.5)
    )

    assert_same_rows(scored_df.collect(), [(amt, amt > 100) for amt in amounts])


def test_training_requires_both_classes(spark):
    df = create_df(
        spark,
        [
            make_transaction(),
            make_transaction(is_fraud=2),
            make_transaction(is_fraud=1, amt=None),
        ],
    )

    with pytest.raises(ValueError, match="0 frauds and 1 genuine"):
        train_model(df, QUICK_FOREST)


def test_task_count_scales_with_row_count():
    counts = [compute_task_count(2**power) for power in range(45)]

    assert (counts[0], counts[-1]) == (MIN_TASKS, MAX_TASKS)
    assert all(
        previous <= current <= 2 * previous for previous, current in pairwise(counts)
    )
    assert compute_task_count(10**10) == 10**10 // MAX_ROWS_PER_TASK
