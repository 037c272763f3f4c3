"""Tests for threshold savings and pre-alert losses, checked against hand-computed cases and pure Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from math import inf, nan

import pytest

from tests.samples import create_df, make_transaction
from tests.support import assert_same_rows
from tillwatch.operators.losses import (
    losses_before_first_alert,
    find_cost_optimal_thresholds,
)
from tillwatch.plans import training
from tillwatch.schema import CLEAN_FIELDS, EVENT_TIME
from tillwatch.sources.tables import FEED, load_table

FIELDS = {**CLEAN_FIELDS, "probability": "double"}


def total_fraud_amount(frauds):
    return float(
        sum(
            round(row["amt"], 2)
            for row in frauds
            if row["amt"] is not None and 0 < row["amt"] < inf
        )
    )


def expected_losses_by_card(rows):
    frauds_by_card = defaultdict(list)
    for row in rows:
        if row["is_fraud"] == 1 and None not in (row["cc_num"], row[EVENT_TIME]):
            frauds_by_card[row["cc_num"]].append(row)
    for card, frauds in frauds_by_card.items():
        first_fraud = min(row[EVENT_TIME] for row in frauds)
        first_alert = min(
            (row[EVENT_TIME] for row in frauds if (row["probability"] or 0) > 0.5),
            default=None,
        )
        undetected = [
            row
            for row in frauds
            if first_alert is None or row[EVENT_TIME] < first_alert
        ]
        yield card, len(frauds), total_fraud_amount(
            frauds
        ), first_fraud, first_alert, len(undetected), total_fraud_amount(undetected)


def test_threshold_rises_with_alert_cost_until_none_is_profitable(spark):
    scores = [
        (0.9, 1, 100.0),
        (0.8, 0, 999.0),
        (0.4, 1, 30.0),
        (0.3, 1, -50.0),
        (0.2, 1, nan),
    ]
    rows = [
        make_transaction(probability=score, is_fraud=label, amt=amt)
        for score, label, amt in scores
    ]

    thresholds = find_cost_optimal_thresholds(
        create_df(spark, rows, FIELDS), [], [10, 15, 100]
    ).collect()

    assert_same_rows(
        thresholds,
        [
            (10, 0.4, 3, 130.0, 100.0, 80.0),
            (15, 0.9, 1, 100.0, 85.0, 70.0),
            (100, None, 0, 0.0, 0.0, -100.0),
        ],
    )


def test_losses_sum_cents_exactly_and_include_very_large_amounts(spark):
    amounts = [(1, 0.1), (1, 0.2), (2, 1e18)]
    rows = [
        make_transaction(cc_num=card, amt=amt, is_fraud=1, probability=0.1)
        for card, amt in amounts
    ]

    losses = (
        losses_before_first_alert(create_df(spark, rows, FIELDS))
        .select("cc_num", "fraud_amt")
        .collect()
    )

    assert sorted(losses) == [(1, 0.3), (2, 1e18)]


@pytest.mark.parametrize("largest", [999.99, 1e300])
def test_losses_match_reference_with_key_skew_and_edge_cases(
    spark, many_partitions, largest
):
    rng = random.Random(4)
    rows = [
        make_transaction(
            cc_num=rng.choice([7, 7, None, rng.randrange(30)]),
            time=rng.choice(
                [
                    None,
                    *[datetime(2024, 1, 1) + timedelta(hours=rng.randrange(150))] * 9,
                ]
            ),
            amt=rng.choice([None, nan, inf, -4.0, largest, 10.25, 0.1]),
            is_fraud=rng.choice([1, 1, 1, 0, None]),
            probability=rng.choice([None, nan, 0.5, 0.9, *[0.1] * 40]),
        )
        for _ in range(900)
    ]

    assert_same_rows(
        losses_before_first_alert(create_df(spark, rows, FIELDS)).collect(),
        expected_losses_by_card(rows),
    )


def test_forest_detects_most_defrauded_cards_in_feed(spark, sample_dir, pretrained):
    card_losses = training.fraud_before_first_alert(spark, sample_dir).collect()

    scored_rows = (
        pretrained["forest_full"]
        .score_all(load_table(spark, sample_dir, FEED))
        .collect()
    )
    assert_same_rows(card_losses, expected_losses_by_card(scored_rows))
    assert (
        sum(row.first_alert is not None for row in card_losses) > len(card_losses) / 2
    )
