"""Tests for evaluating a model on its training data by reusing the stored training examples."""

import random
import weakref
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.samples import edge_case_transactions, make_transaction, write_tables
from tillwatch.functions.transactions import is_labelled
from tillwatch.models.candidates import CANDIDATES
from tillwatch.models.evaluation import evaluate_model
from tillwatch.models.features import FULL, SMALL, Encoder
from tillwatch.models.training import (
    MAX_COPIES_PER_EXAMPLE,
    TrainingSet,
    compute_training_stats,
    train_each,
)
from tillwatch.plans import inputs, training

QUICK = [
    replace(candidate, parameters={**candidate.parameters, size_param: 2})
    for candidate, size_param in zip(CANDIDATES, ["numTrees", "numTrees", "maxIter"])
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write synthetic transactions, including all edge cases and duplicates exceeding ``MAX_COPIES_PER_EXAMPLE``."""
    rng = random.Random(8)
    rows = [
        make_transaction(
            trans_num=f"s{i}",
            time=datetime(2024, 1, 1, rng.randrange(24)),
            merchant=f"fraud_Shop {rng.randrange(6)}",
            amt=float(i % 40),
            is_fraud=int(rng.randrange(40) < i % 40),
        )
        for i in range(600)
    ]
    history = [
        *rows,
        *edge_case_transactions(),
        *rows[:5] * (MAX_COPIES_PER_EXAMPLE + 10),
    ]
    return write_tables(tmp_path_factory.mktemp("copies"), {"card_txns": history})


@pytest.fixture(scope="module")
def train(spark, data_dir) -> DataFrame:
    return inputs.train_rows(spark, data_dir)


def build(train_df, candidate) -> TrainingSet:
    return TrainingSet.build(
        train_df, *compute_training_stats(train_df, [candidate.features])
    )


def test_compare_models_encodes_history_once_per_feature_set(
    spark, data_dir, monkeypatch
):
    encode_calls = []
    original_encode = Encoder.encode_all
    monkeypatch.setattr(
        Encoder,
        "encode_all",
        lambda self, df: encode_calls.append(self.features)
        or original_encode(self, df),
    )
    monkeypatch.setattr(training, "train_each", partial(train_each, candidates=QUICK))

    assert len(training.compare_models(spark, data_dir).collect()) == 3
    assert (encode_calls.count(FULL), encode_calls.count(SMALL)) == (1, 1)


@pytest.mark.parametrize("candidate", QUICK, ids=lambda candidate: candidate.name)
def test_example_scores_match_source_row_scores(train, candidate):
    training_set = build(train, candidate)
    model = training_set.fit(candidate)

    expected = (
        model.score(train.filter(is_labelled()))
        .select("is_fraud", "probability")
        .collect()
    )

    assert (
        max(row.copies for row in training_set.examples.collect())
        == MAX_COPIES_PER_EXAMPLE
    )
    assert sorted(model.score_examples(training_set.examples).collect()) == sorted(
        expected
    )


def test_examples_are_reused_only_for_source_df_and_released_with_training_set(train):
    training_set = build(train, QUICK[2])
    model = training_set.fit(QUICK[2])
    examples_ref = weakref.ref(training_set.examples)
    subset_df = train.filter("amt > 20")

    example_metrics = evaluate_model(model, train)
    assert (
        evaluate_model(model, subset_df).n_rows
        == subset_df.filter(is_labelled() & SMALL.is_scorable()).count()
        < example_metrics.n_rows
    )

    del training_set
    assert examples_ref() is None
    assert evaluate_model(model, train) == pytest.approx(example_metrics, abs=1e-12)
