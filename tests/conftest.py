import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.samples import edge_case_tables, write_tables
from tillwatch import workflow
from tillwatch.functions.transactions import TRAIN_PERCENT, split_bucket
from tillwatch.models.candidates import CANDIDATES
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import train_models
from tillwatch.plans import inputs, live, training
from tillwatch.session import local_session, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """SparkSession in a time zone with a half-hour offset and DST, to catch time-zone-dependent results."""
    session = local_session(4, {"spark.sql.session.timeZone": "America/St_Johns"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with enough fraud cases for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small hand-written tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def models(spark: SparkSession, sample_dir: str) -> dict[str, FraudModel]:
    """The three candidate models, trained once on the sample's training split."""
    return train_models(inputs.train_rows(spark, sample_dir))


@pytest.fixture
def pretrained(
    models: dict[str, FraudModel], monkeypatch: pytest.MonkeyPatch
) -> dict[str, FraudModel]:
    """Patch jobs to reuse the shared ``models``, since training would dominate test runtime.

    Fails if a job passes any row from the test split to training.
    """

    def fake_train_each(train_df, callback, candidates=CANDIDATES):
        assert train_df.filter(
            split_bucket() >= TRAIN_PERCENT
        ).isEmpty(), "Test rows were offered for training."
        return {
            candidate.name: callback(candidate.name, models[candidate.name])
            for candidate in candidates
        }

    def fake_train_model(train_df, candidate):
        return fake_train_each(train_df, lambda _, model: model, [candidate])[
            candidate.name
        ]

    monkeypatch.setattr(inputs, "train_model", fake_train_model)
    for module in (training, live, workflow):
        monkeypatch.setattr(module, "train_each", fake_train_each)
    return models


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Force many shuffle partitions and disable automatic broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
