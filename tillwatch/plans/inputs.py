"""Inputs shared by multiple jobs."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.transactions import TEST, TRAIN
from tillwatch.models.candidates import Candidate
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import train_model
from tillwatch.operators.preparation import (
    clean_transactions,
    filter_split,
    prepare_transactions,
)
from tillwatch.operators.reshape import union_by_name
from tillwatch.sources.line_archive import restore_files
from tillwatch.sources.tables import (
    FEED,
    FEED_ARCHIVE,
    HISTORY,
    SOURCE_ARCHIVES,
    load_table,
    repartition_if_needed,
)
from tillwatch.storage import make_unique_path, output_path, temporary_folder
from tillwatch.streaming.deliveries import DeliveryQueue, queue_deliveries


def load_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled history and return its 19 cleaned columns."""
    return clean_transactions(load_table(spark, data_dir, HISTORY))


def load_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned history with the train/test split column and time features."""
    return prepare_transactions(load_cleaned_history(spark, data_dir))


def load_history_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared history, repartitioned if needed for expensive per-row work."""
    return prepare_transactions(
        clean_transactions(repartition_if_needed(load_table(spark, data_dir, HISTORY)))
    )


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the prepared history."""
    return filter_split(load_prepared_history(spark, data_dir), TRAIN)


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test split of the prepared history."""
    return filter_split(load_prepared_history(spark, data_dir), TEST)


def train_on_history(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> FraudModel:
    """Fit the candidate model on the training set."""
    return train_model(train_rows(spark, data_dir), candidate)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the default output path of model ``name`` for a data directory."""
    return output_path(spark, data_dir, f"models/{name}")


def save_temp_model(spark: SparkSession, model: FraudModel) -> str:
    """Save a model to a path unique to this run, so that a replay never overwrites one that other jobs read."""
    return model.save(make_unique_path(spark, "model"))


def load_source_lines(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = SOURCE_ARCHIVES
) -> DataFrame:
    """Load the archived lines of the batch sources, each tagged with its ``source`` name."""
    return union_by_name(
        load_table(spark, data_dir, SOURCE_ARCHIVES[source]).select(
            lit(source).alias("source"), "*"
        )
        for source in sources
    )


@contextmanager
def source_folders(spark: SparkSession, data_dir: str) -> Iterator[list[str]]:
    """Restore the CSV files of both batch sources to a temporary directory and yield the paths to read."""
    with temporary_folder(spark, "source-files") as temp_dir:
        landing_dir = f"{temp_dir}/landing"
        restore_files(load_source_lines(spark, data_dir), landing_dir)
        yield [landing_dir]


@contextmanager
def feed_backlog(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the feed's CSV files to a temporary directory and yield its path."""
    with temporary_folder(spark, "feed-files") as temp_dir:
        input_dir = f"{temp_dir}/inbox"
        restore_files(load_table(spark, data_dir, FEED_ARCHIVE), input_dir)
        yield input_dir


def queue_feed_deliveries(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DeliveryQueue]:
    """Return a context manager that queues the typed feed for replay, with one delivery per ``batch_no``."""
    return queue_deliveries(load_table(spark, data_dir, FEED), col("batch_no"))
