"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime
from itertools import combinations
from math import nan, sqrt

import pytest

from tests.samples import make_transaction, write_tables
from tests.support import assert_same_rows, physical_plan
from tillwatch.plans import features, scorers

# Three fraudulent and three genuine transactions. Seven of the nine fraud/genuine pairs are ranked correctly.
SCORES = [(0.95, 1), (0.85, 0), (0.65, 1), (0.45, 1), (0.15, 0), (0.15, 0)]

# Transaction numbers that hash to the train and test splits, respectively.
ON_TRAIN_SIDE, ON_TEST_SIDE = "t2", "t0"


def make_score_log(entries):
    return [
        make_transaction(score_id=score_id, **entry)
        for score_id, entry in enumerate(entries)
    ]


def make_feed_rows(entries):
    return [
        make_transaction(**{"arrival_no": i, "batch_no": 1, **entry})
        for i, entry in enumerate(entries)
    ]


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory):
    score_log = make_score_log(
        {"model": "m", "probability": score, "is_fraud": label}
        for score, label in SCORES
    )
    return write_tables(tmp_path_factory.mktemp("scored"), {"score_log": score_log})


@pytest.fixture(scope="module")
def shifted_dir(tmp_path_factory):
    """Write tables with category drift: 3 food and 1 fuel in training; 1 food, 1 fuel, 3 toys and 1 null in the feed."""
    history = [
        make_transaction(trans_num=ON_TRAIN_SIDE, category=name)
        for name in ("food", "food", "food", "fuel")
    ]
    history.append(make_transaction(trans_num=ON_TEST_SIDE, category="toys"))
    transactions = [
        ("food", 1, 1),
        ("fuel", 1, 1),
        ("toys", 7, 3),
        ("toys", 7, 2),
        ("toys", 8, 4),
        (None, 1, 1),
    ]
    feed = make_feed_rows(
        dict(zip(("category", "cc_num", "batch_no"), txn), merchant="Corner Shop")
        for txn in transactions
    )
    return write_tables(
        tmp_path_factory.mktemp("shifted"), {"card_txns": history, "txn_feed": feed}
    )


def test_best_f1_threshold_is_lowest_fraud_score(spark, scored_dir):
    assert_same_rows(
        scorers.best_f1_threshold(spark, scored_dir).collect(),
        [("m", 0.45, 3, 1, 0, 6 / 7, 4 / 6)],
    )


def test_false_positive_rate_of_one_third_exceeds_all_alert_budgets(spark, scored_dir):
    rows = scorers.alert_budget_thresholds(spark, scored_dir).collect()

    assert_same_rows(
        rows, [("m", budget, 0.95, 1, 0, 2, 1.0, 1 / 3) for budget in (1, 5, 10, 50)]
    )


def test_alert_budget_limit_is_inclusive(spark, tmp_path):
    scores = [(0.9, 0), (0.8, 1), *[(0.7, 0)] * 4, (0.6, 1), *[(0.1, 0)] * 95]
    score_log = make_score_log(
        {"model": "m", "probability": score, "is_fraud": label}
        for score, label in scores
    )

    rows = scorers.alert_budget_thresholds(
        spark, write_tables(tmp_path, {"score_log": score_log})
    ).collect()

    assert_same_rows(
        [row[1:5] for row in rows],
        [(1, None, 0, 0), (5, None, 0, 0), (10, 0.8, 1, 1), (50, 0.6, 2, 5)],
    )


def test_roc_auc_confidence_interval_uses_delong_variance(spark, scored_dir):
    # DeLong placement values are 1, 2/3, 2/3 for fraud rows (variance 1/27) and 1/3, 1, 1 for genuine rows (4/27).
    std_error = sqrt(1 / 27 / 3 + 4 / 27 / 3)

    rows = scorers.roc_auc_intervals(spark, scored_dir).collect()

    assert_same_rows(
        rows, [("m", 3, 3, 7 / 9, std_error, 7 / 9 - 1.96 * std_error, 1.0)]
    )


def test_calibration_bins(spark, scored_dir):
    expected_bins = [
        (1, 2, 0, 0.15, 0.0, 0.0225),
        (4, 1, 1, 0.45, 1.0, 0.3025),
        (6, 1, 1, 0.65, 1.0, 0.1225),
    ]
    expected_bins += [(8, 1, 0, 0.85, 0.0, 0.7225), (9, 1, 1, 0.95, 1.0, 0.0025)]

    assert_same_rows(
        [row[1:] for row in scorers.score_calibration(spark, scored_dir).collect()],
        expected_bins,
    )


def test_confusion_matrix_and_classification_metrics(spark, scored_dir):
    expected_cells = [
        ("tp", 2, 25.0),
        ("fp", 1, 12.5),
        ("tn", 2, 25.0),
        ("fn", 1, 12.5),
        ("unrated", 0, 0.0),
    ]

    assert_same_rows(
        [row[1:] for row in scorers.confusion_matrix(spark, scored_dir).collect()],
        expected_cells,
    )
    assert scorers.classification_metrics(spark, scored_dir).first()[6:] == (
        *[0.66667] * 4,
        0.33333,
        0.33333,
        0.66667,
    )


def test_model_disagreement_with_many_models_retries_and_hot_key(
    spark, scored_dir, tmp_path
):
    final_scores = {f"m{i:02d}": i / 20 for i in range(20)}
    entries = [("hot", model, 0.99) for model in final_scores for _ in range(30)]
    entries += [("hot", model, score) for model, score in final_scores.items()]
    entries += [
        ("hot", "m00", nan),
        (None, "m00", 0.9),
        (None, "m01", 0.9),
        ("t", "m00", 0.75),
        ("t", "m01", 0.5),
    ]
    score_log = make_score_log(
        dict(zip(("trans_num", "model", "probability"), entry)) for entry in entries
    )

    report_df = scorers.model_disagreement(
        spark, write_tables(tmp_path, {"score_log": score_log})
    )

    plan_sizes = [
        physical_plan(df).count("\n(")
        for df in (report_df, scorers.model_disagreement(spark, scored_dir))
    ]
    expected = {
        (model_a, model_b): (
            1,
            int(low > 0.5),
            0,
            int(low <= 0.5 < high),
            int(high <= 0.5),
            high - low,
        )
        for (model_a, low), (model_b, high) in combinations(final_scores.items(), 2)
    }
    expected["m00", "m01"] = (2, 0, 1, 0, 1, (0.05 + 0.25) / 2)
    assert_same_rows(
        report_df.collect(), [(*pair, *metrics) for pair, metrics in expected.items()]
    )
    assert plan_sizes[0] == plan_sizes[1]


def test_feature_drift_is_total_variation_distance(spark, shifted_dir):
    drift_by_feature = {
        row.feature: row[1:]
        for row in features.feature_drift(spark, shifted_dir).collect()
    }

    assert_same_rows(
        [drift_by_feature.pop("category")], [(4 / 6, "food", 3 / 4, 1 / 6)]
    )
    assert {distance for distance, *_ in drift_by_feature.values()} == {0}


def test_category_only_in_test_split_is_reported_as_unseen(spark, shifted_dir):
    assert features.unseen_categories(spark, shifted_dir).collect() == [
        ("category", "toys", 3, 2, 2)
    ]


def test_boundary_value_falls_in_upper_bin(spark, tmp_path):
    cases = [
        (-1, 0.0, 0, 0.0),
        (0, 1.0, 4, 0.0),
        (19, 1.0, 5, 1.0),
        (20, 2.0, 54, 10.0),
        (100, 18.0, 55, 11.0),
    ]
    history = [
        make_transaction(
            dob=date(2024 - c[0], 12, 31), time=datetime(2024, 1, 1, 0, c[2])
        )
        for c in cases
    ]
    data_dir = write_tables(
        tmp_path, {"card_txns": [*history, make_transaction(time=None)]}
    )

    assert_same_rows(
        [row[1:] for row in features.feature_bins(spark, data_dir).collect()],
        [*cases, (None,) * 4],
    )


def test_merchant_prefix_audit_reports_truncated_names_and_collisions(spark, tmp_path):
    history = [
        make_transaction(merchant=name)
        for name in ("fraud_Inn", "fraud_Inn", "FRAUD_Inn", "Inn", None)
    ]

    rows = features.merchant_prefix_audit(
        spark, write_tables(tmp_path, {"card_txns": history})
    ).collect()

    assert sorted(rows) == [
        ("FRAUD_Inn", 1, False, "Inn", "FRAUD_Inn", True, 2),
        ("Inn", 1, False, "", "Inn", True, 1),
        ("fraud_Inn", 2, True, "Inn", "Inn", False, 2),
    ]
