"""Tests that training jobs sharing a cluster run sequentially when their combined data does not fit in memory."""

import threading
from contextlib import suppress
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier

from tests.samples import create_df, make_transaction
from tillwatch import memory
from tillwatch.models.candidates import BOOSTED_SMALL
from tillwatch.models.training import TrainingSet, compute_training_stats
from tillwatch.session import map_concurrently


@pytest.fixture(scope="module")
def training_set(spark) -> TrainingSet:
    df = create_df(
        spark,
        [make_transaction(amt=float(i), is_fraud=int(i >= 900)) for i in range(1000)],
    )
    return TrainingSet.build(df, *compute_training_stats(df, [BOOSTED_SMALL.features]))


@pytest.mark.parametrize(
    ("n_genuine", "n_meeting"), [(900, 2), (10**10, 0)], ids=["fitting", "too large"]
)
def test_models_train_concurrently_only_if_data_fits_in_memory(
    spark, training_set, monkeypatch, n_genuine, n_meeting
):
    resized_set = replace(
        training_set, census=replace(training_set.census, n_genuine=n_genuine)
    )
    candidate = replace(
        BOOSTED_SMALL, parameters={**BOOSTED_SMALL.parameters, "maxIter": 1}
    )
    barrier = threading.Barrier(2, timeout=30 if n_meeting else 2)
    passed_barrier = []
    original_fit = GBTClassifier.fit

    def fit_after_barrier(estimator, dataset):
        with suppress(threading.BrokenBarrierError):
            passed_barrier.append(barrier.wait())
        return original_fit(estimator, dataset)

    monkeypatch.setattr(GBTClassifier, "fit", fit_after_barrier)

    models = map_concurrently(spark, resized_set.fit, [candidate, candidate])

    assert len(passed_barrier) == n_meeting
    assert [model.classifier.trees[0].depth for model in models] == [1, 1]


def test_failed_job_releases_memory_reservation(spark):
    acquired = threading.Event()

    def reserve_full_capacity():
        with memory.room_to_cache(spark, memory.cache_capacity(spark)):
            acquired.set()

    with pytest.raises(ValueError), memory.room_to_cache(
        spark, memory.cache_capacity(spark)
    ):
        raise ValueError
    threading.Thread(target=reserve_full_capacity, daemon=True).start()

    assert acquired.wait(30)
