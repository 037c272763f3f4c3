"""Tests for the training jobs: output rows against SQL, metrics against brute-force results, and holdout performance."""

import math
from collections import Counter

import pytest

from tests.samples import edge_case_transactions, write_tables
from tests.support import (
    assert_same_rows,
    query_duckdb,
    brute_force_roc_auc,
    brute_force_pr_auc,
)
from tillwatch.models.diagnostics import loss_curve
from tillwatch.models.features import FULL, SMALL
from tillwatch.models.fraud_model import FraudModel
from tillwatch.plans import inputs, training
from tillwatch.plans.features_sql import (
    FULL_VECTORS,
    HAS_FULL_VECTOR,
    HAS_SMALL_VECTOR,
    SMALL_VECTORS,
)
from tillwatch.sources.tables import FEED, load_table

MODEL_NAMES = ["boosted_small", "forest_full", "forest_small"]
SPLIT_BUCKET_SQL = "('0x' || md5(coalesce(trans_num, '') || ':7')[1:8])::bigint % 100"


def labelled_scores(model, df):
    scored = model.score(df).select("probability", "is_fraud").collect()
    return [tuple(row) for row in scored if row.is_fraud in (0, 1)]


def assert_report_matches_scores(report, scores, tolerance):
    confusion = Counter((probability > 0.5, label) for probability, label in scores)
    assert (report.tp, report.fp, report.tn, report.fn) == (
        confusion[1, 1],
        confusion[1, 0],
        confusion[0, 0],
        confusion[0, 1],
    )
    assert (report.n_rows, report.n_fraud) == (
        len(scores),
        confusion[1, 1] + confusion[0, 1],
    )
    assert report.roc_auc == pytest.approx(brute_force_roc_auc(scores), abs=tolerance)


def count_examples(data_dir, model_name, condition):
    has_vector = HAS_FULL_VECTOR if model_name == "forest_full" else HAS_SMALL_VECTOR
    bucketed_sql = f"SELECT *, {SPLIT_BUCKET_SQL} AS number FROM card_txns WHERE is_fraud IN (0, 1) AND {has_vector}"
    return query_duckdb(
        f"SELECT count(*) FROM ({bucketed_sql}) WHERE {condition}", data_dir
    )[0][0]


@pytest.mark.parametrize(
    ("job", "vectors"),
    [
        (training.train_forest_full, FULL_VECTORS),
        (training.train_forest_small, SMALL_VECTORS),
        (training.train_boosted_small, SMALL_VECTORS),
    ],
    ids=["forest_full", "forest_small", "boosted_small"],
)
def test_models_score_all_feature_vectors_and_detect_holdout_fraud(
    spark, sample_dir, pretrained, job, vectors
):
    rows = job(spark, sample_dir).collect()

    expected = query_duckdb(
        f"SELECT trans_num, side, amt, label FROM ({vectors})", sample_dir
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    holdout_rows = [row for row in rows if row.side == "test"]
    fraud_predictions = [row.prediction for row in holdout_rows if row.label == 1]
    assert (
        brute_force_roc_auc((row.probability, row.label) for row in holdout_rows) > 0.85
    )
    assert sum(fraud_predictions) / len(fraud_predictions) > 0.6


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_reloaded_model_reproduces_training_job_scores(
    spark, pretrained, tmp_path, name
):
    data_dir = write_tables(tmp_path, {"card_txns": edge_case_transactions()})

    scored_df = getattr(training, f"train_{name}")(spark, data_dir).select(
        "trans_num", "probability"
    )

    rescored_df = FraudModel.load(inputs.model_path(spark, data_dir, name)).score(
        inputs.load_cleaned_history(spark, data_dir)
    )
    assert_same_rows(
        scored_df.collect(), rescored_df.select(*scored_df.columns).collect()
    )


def test_probabilities_are_derived_from_raw_scores(spark, sample_dir, pretrained):
    rows = training.raw_model_scores(spark, sample_dir).collect()

    for name in MODEL_NAMES:
        scored_df = pretrained[name].score(
            inputs.load_prepared_history(spark, sample_dir)
        )
        model_rows = [
            (row.trans_num, row.side, row.probability)
            for row in rows
            if row.model == name
        ]
        assert_same_rows(
            model_rows, scored_df.select("trans_num", "side", "probability").collect()
        )
    for row in rows:
        is_boosted = row.model == "boosted_small"
        expected_probability = (
            1 / (1 + math.exp(-2 * row.raw_fraud)) if is_boosted else row.raw_fraud / 51
        )
        assert abs(row.raw_genuine + row.raw_fraud - (0 if is_boosted else 51)) < 1e-9
        assert abs(
            row.probability - expected_probability
        ) < 1e-9 and row.prediction == (row.probability > 0.5)


def test_compare_models_reports_training_set_metrics(spark, sample_dir, pretrained):
    rows = sorted(training.compare_models(spark, sample_dir).collect())

    assert [row.model for row in rows] == MODEL_NAMES
    for row in rows:
        assert_report_matches_scores(
            row,
            labelled_scores(
                pretrained[row.model], inputs.train_rows(spark, sample_dir)
            ),
            5e-5,
        )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.roc_auc)
    ]


def test_holdout_evaluation_reports_test_metrics_and_prints_samples(
    spark, sample_dir, models, capsys
):
    (row,) = training.evaluate_holdout(spark, sample_dir).collect()

    scores = labelled_scores(
        models["boosted_small"], inputs.held_out_rows(spark, sample_dir)
    )
    assert_report_matches_scores(row, scores, 5e-5)
    assert row.pr_auc == round(brute_force_pr_auc(scores), 4)
    assert row.precision == round(row.tp / (row.tp + row.fp), 5) > 0.5
    assert sum(
        line.startswith("|") for line in capsys.readouterr().out.splitlines()
    ) == 2 * (1 + 10)


def test_feed_evaluation_reports_metrics_for_labelled_rows(
    spark, sample_dir, pretrained
):
    rows = sorted(training.evaluate_on_feed(spark, sample_dir).collect())

    assert [row.model for row in rows] == MODEL_NAMES
    for row in rows:
        assert_report_matches_scores(
            row,
            labelled_scores(pretrained[row.model], load_table(spark, sample_dir, FEED)),
            1e-12,
        )
        assert row.roc_auc > 0.8 and row.recall > 0.5


def test_reports_handle_edge_case_rows(spark, odd_dir, pretrained):
    train_df = inputs.train_rows(spark, odd_dir)
    feed_df = load_table(spark, odd_dir, FEED)

    for job, df in {
        training.compare_models: train_df,
        training.evaluate_on_feed: feed_df,
    }.items():
        for report in job(spark, odd_dir).collect():
            assert_report_matches_scores(
                report, labelled_scores(pretrained[report.model], df), 5e-5
            )


def test_reports_return_zero_counts_and_null_metrics_for_empty_input(
    spark, empty_dir, pretrained
):
    feed_report = training.evaluate_on_feed(spark, empty_dir).collect()
    holdout_report = training.evaluate_holdout(spark, empty_dir).collect()

    assert_same_rows(
        feed_report, [(name, *[0] * 6, *[None] * 3) for name in MODEL_NAMES]
    )
    assert_same_rows(holdout_report, [(*[0] * 6, *[None] * 9)])


def test_only_best_validation_model_is_tested_and_saved(spark, sample_dir):
    rows = sorted(training.select_model_on_validation(spark, sample_dir).collect())

    split_conditions = ["number < 56", "number BETWEEN 56 AND 69", "number >= 70"]
    split_sizes = [
        (
            name,
            *(
                count_examples(sample_dir, name, condition)
                for condition in split_conditions
            ),
        )
        for name in MODEL_NAMES
    ]
    assert [row[:4] for row in rows] == split_sizes
    best_row = max(rows, key=lambda row: row.validation_auc)
    assert all(
        row.is_best == (row is best_row) == (row.test_auc is not None) for row in rows
    )
    assert all(row.fit_auc > 0.9 and row.validation_auc > 0.8 for row in rows)
    model = FraudModel.load(inputs.model_path(spark, sample_dir, "selected"))
    holdout_scores = labelled_scores(model, inputs.held_out_rows(spark, sample_dir))
    assert best_row.test_auc == pytest.approx(brute_force_roc_auc(holdout_scores))


def test_cross_validation_holds_out_each_fold_once(spark, sample_dir):
    rows = sorted(training.cross_validate_models(spark, sample_dir).collect())

    assert [row[:2] for row in rows] == [
        (name, fold) for name in MODEL_NAMES for fold in range(3)
    ]
    for row in rows:
        in_fold = f"number % 3 = {row.fold}"
        conditions = [f"NOT {in_fold}", in_fold, f"{in_fold} AND is_fraud = 1"]
        assert list(row[2:5]) == [
            count_examples(sample_dir, row.model, f"number < 70 AND {condition}")
            for condition in conditions
        ]
        assert row.mean_auc == pytest.approx(
            sum(other.roc_auc for other in rows if other.model == row.model) / 3
        )
        assert row.roc_auc > 0.8


def test_class_weights_balance_both_classes(spark, sample_dir, models):
    unweighted, weighted = sorted(
        training.train_weighted_boosted(spark, sample_dir).collect()
    )

    n_fraud, n_genuine = (
        count_examples(
            sample_dir, "boosted_small", f"number < 70 AND is_fraud = {label}"
        )
        for label in (1, 0)
    )
    total_per_class = (n_fraud + n_genuine) / 2
    assert unweighted[:3] == ("plain", 1.0, 1.0)
    assert weighted[:3] == (
        "weighted",
        pytest.approx(total_per_class / n_fraud),
        pytest.approx(total_per_class / n_genuine),
    )
    assert_report_matches_scores(
        unweighted,
        labelled_scores(
            models["boosted_small"], inputs.held_out_rows(spark, sample_dir)
        ),
        1e-12,
    )
    assert (weighted.n_rows, weighted.n_fraud) == (
        unweighted.n_rows,
        unweighted.n_fraud,
    )
    assert (
        weighted.roc_auc != unweighted.roc_auc
        and weighted.roc_auc > 0.85
        and weighted.tp > 0.6 * weighted.n_fraud
    )


def test_loss_curve_ends_at_full_model_log_loss(spark, sample_dir, pretrained):
    rows = sorted(training.boosting_round_curve(spark, sample_dir).collect())

    assert [row.round_no for row in rows] == list(range(1, 31))
    for split, load_split in {
        "train": inputs.train_rows,
        "test": inputs.held_out_rows,
    }.items():
        scores = labelled_scores(
            pretrained["boosted_small"], load_split(spark, sample_dir)
        )
        losses = [
            -math.log(probability if label else 1 - probability)
            for probability, label in scores
        ]
        assert rows[-1][f"n_{split}"] == len(scores)
        assert rows[-1][f"{split}_loss"] == pytest.approx(sum(losses) / len(losses))
    assert rows[-1].train_loss < rows[0].train_loss and rows[-1].test_loss < 0.15
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.test_loss)
    ]


def test_loss_curve_without_test_rows(spark, sample_dir, models):
    train_df = inputs.train_rows(spark, sample_dir)

    rows = loss_curve(
        models["boosted_small"], train_df, train_df.filter("false")
    ).collect()

    assert {(row.n_test, row.test_loss) for row in rows} == {(0, None)}
    assert [row.round_no for row in rows if row.is_best] == [1]


def test_feature_importances_sum_to_one_and_rank_amount_first(
    spark, sample_dir, pretrained
):
    rows = sorted(
        training.forest_feature_importance(spark, sample_dir).collect(),
        key=lambda row: row.position,
    )

    assert_same_rows(
        [row[:3] for row in rows],
        [(name, slot, name in SMALL.slots) for slot, name in enumerate(FULL.slots)],
    )
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.slot))
    assert (
        sum(row.importance for row in rows) == pytest.approx(1)
        and rows[0].feature == "amt"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_saved_model_scores_all_scorable_feed_rows(spark, request, pretrained, tables):
    data_dir = request.getfixturevalue(tables)

    rows = training.score_with_saved_model(spark, data_dir).collect()

    expected_flags = query_duckdb(
        f"SELECT arrival_no, trans_num, {HAS_SMALL_VECTOR} FROM txn_feed", data_dir
    )
    assert_same_rows([row[:3] for row in rows], expected_flags)
    expected_scores = (
        pretrained["boosted_small"]
        .score_all(load_table(spark, data_dir, FEED))
        .collect()
    )
    assert {row.arrival_no: row.probability for row in rows} == {
        row.arrival_no: row.probability for row in expected_scores
    }
    assert all(
        row.prediction == (row.probability > 0.5 if row.scored else None)
        for row in rows
    )
