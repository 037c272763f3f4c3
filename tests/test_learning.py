"""Tests that models learn a known fraud rule from synthetic data with edge cases and many duplicates."""

import math
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.sql.functions import lit

from tests.samples import edge_case_transactions, make_transaction, write_tables
from tests.support import assert_same_rows, query_duckdb, brute_force_roc_auc
from tillwatch.functions.transactions import (
    TRAIN,
    TRAIN_PERCENT,
    is_labelled,
    split_bucket,
)
from tillwatch.models.candidates import BOOSTED_SMALL, FOREST_FULL
from tillwatch.models.features import FULL, SMALL
from tillwatch.models.selection import cross_validate, select_on_validation
from tillwatch.models.training import TrainingSet, compute_training_stats, train_model
from tillwatch.operators.preparation import filter_split, prepare_transactions
from tillwatch.plans import inputs, training
from tillwatch.plans.features_sql import FULL_VECTORS, SMALL_VECTORS

QUICK_FOREST = replace(
    FOREST_FULL, parameters={**FOREST_FULL.parameters, "numTrees": 15}
)
QUICK_BOOSTING = replace(
    BOOSTED_SMALL, parameters={**BOOSTED_SMALL.parameters, "maxIter": 3}
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Return a data directory whose history has a 90% fraud rate for amounts over 400, and 1% otherwise."""
    rng = random.Random(6)
    rows = []
    for i in range(2000):
        amt = float(rng.randrange(1, 500))
        row = make_transaction(
            trans_num=f"p{i}",
            time=datetime(2024, 1, 1, rng.randrange(24), rng.randrange(60)),
            dob=date(rng.randrange(1940, 2005), 1, 1),
            merchant=f"fraud_Shop {rng.randrange(6)}",
            gender=rng.choice("FM"),
            amt=amt,
            is_fraud=int(rng.random() < (0.9 if amt > 400 else 0.01)),
        )
        rows.append(row)
    history = [
        *rows,
        *edge_case_transactions(),
        *[make_transaction(trans_num="flood")] * 1500,
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), {"card_txns": history})


def test_full_forest_learns_fraud_rule(spark, planted_dir):
    rows = training.train_forest_full(spark, planted_dir).collect()

    expected = query_duckdb(
        f"SELECT trans_num, side, amt, label FROM ({FULL_VECTORS})", planted_dir
    )
    assert_same_rows([row[:4] for row in rows], expected)
    matches_rule = [
        row.prediction == (row.amt > 400) for row in rows if row.side == "test"
    ]
    assert sum(matches_rule) > 0.97 * len(matches_rule)


def test_training_stats_count_classes_for_both_feature_sets(spark, planted_dir):
    all_stats = compute_training_stats(
        inputs.train_rows(spark, planted_dir), [FULL, SMALL]
    )

    for stats, vectors_sql in zip(all_stats, [FULL_VECTORS, SMALL_VECTORS]):
        class_counts_sql = f"SELECT count_if(label = 1), count_if(label = 0) FROM ({vectors_sql}) WHERE side = 'train'"
        assert [(stats.n_fraud, stats.n_genuine)] == query_duckdb(
            class_counts_sql, planted_dir
        )


def test_training_on_merged_duplicates_matches_standard_pipeline_on_all_rows(
    spark, planted_dir
):
    train_df = inputs.train_rows(spark, planted_dir).filter(
        is_labelled() & SMALL.is_scorable()
    )
    (stats,) = compute_training_stats(train_df, [SMALL])
    training_set = TrainingSet.build(train_df, stats)

    scored_rows = training_set.fit(QUICK_BOOSTING).score(train_df).collect()

    text_columns = ["merchant", "category", "gender"]
    stages = [
        Bucketizer(
            inputCol="age",
            outputCol="age_bin",
            splits=[-math.inf, 0, *range(20, 101, 5), math.inf],
        ),
        StringIndexer(
            inputCols=text_columns,
            outputCols=[f"{name}_index" for name in text_columns],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(SMALL.slots), outputCol="features"),
        GBTClassifier(labelCol="is_fraud", **QUICK_BOOSTING.parameters),
    ]
    expected = Pipeline(stages=stages).fit(train_df).transform(train_df).collect()
    assert training_set.examples.count() < stats.n_rows - 500
    assert [row.probability for row in scored_rows] == pytest.approx(
        [row.probability[1] for row in expected], abs=1e-9
    )


def test_held_out_data_does_not_leak_into_training(spark, planted_dir):
    history_df = inputs.load_cleaned_history(spark, planted_dir)
    modified_test_df = history_df.filter(split_bucket() >= TRAIN_PERCENT).withColumns(
        {"is_fraud": lit(1), "city": lit("X")}
    )
    modified_history_df = modified_test_df.unionByName(
        history_df.filter(split_bucket() < TRAIN_PERCENT)
    ).unionByName(modified_test_df)

    original_model, retrained_model = (
        train_model(filter_split(prepare_transactions(df), TRAIN), QUICK_FOREST)
        for df in (history_df, modified_history_df)
    )

    assert (
        original_model.score(history_df).select("probability").collect()
        == retrained_model.score(history_df).select("probability").collect()
    )


def test_model_selection_and_cross_validation_report_high_auc(spark, planted_dir):
    candidates = [QUICK_FOREST, QUICK_BOOSTING]

    best_model, report_df = select_on_validation(
        inputs.load_cleaned_history(spark, planted_dir), candidates
    )
    folds = cross_validate(
        inputs.train_rows(spark, planted_dir), candidates, n_folds=2, folds_at_once=1
    ).collect()

    test_scores = (
        best_model.score(inputs.held_out_rows(spark, planted_dir))
        .select("probability", "is_fraud")
        .collect()
    )
    assert (
        0.9
        < report_df.filter("is_best").first().test_auc
        == pytest.approx(brute_force_roc_auc(test_scores))
    )
    assert len(folds) == 4 and all(fold.roc_auc > 0.9 for fold in folds)
