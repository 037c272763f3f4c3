"""Jobs that prepare the labelled history for training and profile the model features."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.transactions import label
from tillwatch.models.features import (
    BINS,
    FULL,
    MAX_BINS,
    SMALL,
    Encoder,
    FeatureSet,
    find_unscorable_rows,
    with_bins,
)
from tillwatch.operators import categories
from tillwatch.operators.preparation import class_balance, split_at_random
from tillwatch.plans.inputs import (
    load_cleaned_history,
    load_prepared_history,
    train_rows,
)
from tillwatch.schema import EVENT_TIME, TEXT_FEATURES
from tillwatch.sources.tables import FEED, HISTORY, load_table
from tillwatch.storage import output_path, write_table
from tillwatch.workflow import write_train_test_splits

_CATEGORICAL_INPUTS = (*TEXT_FEATURES, "transaction_hour", *BINS)


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history, split it 70/30 by transaction number, add time features and write both splits."""
    return write_train_test_splits(
        load_cleaned_history(spark, data_dir), output_path(spark, data_dir, "prepared")
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the training and test sets, to check that their fraud rates are similar."""
    return class_balance(load_prepared_history(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history 70/30 at random with a fixed seed, without relying on transaction numbers."""
    split_df = split_at_random(load_table(spark, data_dir, HISTORY))
    return split_df.select("id", "trans_num", EVENT_TIME, "is_fraud", "side")


def merchant_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw merchant name and whether stripping its first six characters corrupts it or causes a collision."""
    return categories.audit_merchant_prefix_removal(
        load_table(spark, data_dir, HISTORY)
    )


def feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder age bin and minute bin of each transaction."""
    binned_df = with_bins(load_table(spark, data_dir, HISTORY))
    return binned_df.select(
        "trans_num", "age", "age_bin", "transaction_minute", "transaction_minute_bin"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each text feature by their frequency in the training set."""
    return categories.build_frequency_index(train_rows(spark, data_dir)).drop("share")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether indexing the labels by frequency would preserve their values."""
    return categories.audit_label_index(load_table(spark, data_dir, HISTORY))


def category_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cardinality of each text feature against ``MAX_BINS`` before training."""
    return categories.check_cardinality(train_rows(spark, data_dir), MAX_BINS)


def category_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text feature's cardinality by month, to anticipate when it will exceed the bin limit."""
    return categories.estimate_monthly_cardinality(
        load_cleaned_history(spark, data_dir)
    )


def fraud_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each categorical feature value in the training set."""
    return categories.fraud_rates(
        with_bins(train_rows(spark, data_dir), kind="int"), _CATEGORICAL_INPUTS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the live feed and the training set, as an early warning before labels arrive."""
    feed_df = with_bins(load_table(spark, data_dir, FEED), kind="int")
    train_df = with_bins(train_rows(spark, data_dir), kind="int")
    return categories.distribution_shift(feed_df, train_df, _CATEGORICAL_INPUTS)


def feature_vector_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-feature vector of each encodable history row, using indexes fitted on the training set."""
    return _encode_history(spark, data_dir, FULL)


def feature_vector_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-feature vector of each encodable history row, using indexes fitted on the training set."""
    return _encode_history(spark, data_dir, SMALL)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text feature values that appear in the live feed but not in the training set."""
    return categories.find_unseen_values(
        load_table(spark, data_dir, FEED), train_rows(spark, data_dir)
    )


def unscorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that lack a numeric input, keeping all columns, and list each row's missing inputs."""
    unscorable_df = find_unscorable_rows(load_table(spark, data_dir, FEED))
    quarantine_df = write_table(
        unscorable_df, output_path(spark, data_dir, "unscorable")
    )
    return quarantine_df.select(
        "arrival_no", "batch_no", "trans_num", "missing", "blocks_small"
    )


def _encode_history(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame:
    encoder = Encoder.fit(train_rows(spark, data_dir), features)
    encoded_df = encoder.encode(load_prepared_history(spark, data_dir))
    return encoded_df.select(
        "trans_num", "side", label().alias("label"), *encoder.slot_columns()
    )
