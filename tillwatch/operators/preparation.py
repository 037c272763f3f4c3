"""Training data preparation: cleaning, train/test splitting and time features. None of these steps shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, count_if, expr, rand, try_divide, when

from tillwatch.functions.scores import PERCENT_DECIMALS
from tillwatch.functions.transactions import (
    SPLIT_SEED,
    TEST,
    TRAIN,
    TRAIN_PERCENT,
    truncate_merchant,
    is_fraud,
    split_bucket,
)
from tillwatch.operators.reshape import explode_entries
from tillwatch.schema import EVENT_TIME, UNUSED_COLUMNS

# Defined in SQL so that saved models can embed the same expressions. Age uses the birth year only.
TIME_FEATURES = {
    "transaction_hour": f"hour({EVENT_TIME})",
    "transaction_minute": f"minute({EVENT_TIME})",
    "age": f"year({EVENT_TIME}) - year(dob)",
}


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Drop unused columns and strip the merchant prefix. Live feeds are already clean."""
    return raw_df.drop(*UNUSED_COLUMNS).withColumn(
        "merchant", truncate_merchant(col("merchant"))
    )


def with_time_features(transactions_df: DataFrame) -> DataFrame:
    """Add the transaction's wall-clock hour and minute and the cardholder's age."""
    return transactions_df.withColumns(
        {name: expr(sql) for name, sql in TIME_FEATURES.items()}
    )


def split_by_number(
    transactions_df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a train/test ``side`` by hashing the transaction number, so the split is stable as the table grows."""
    return _with_split_column(transactions_df, split_bucket(seed) < train_percent)


def split_at_random(
    transactions_df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a random train/test ``side``, for tables without a usable transaction number.

    The random values depend on row position, so apply this to a materialized table: the same files then
    produce the same split, even when a task is retried.
    """
    return _with_split_column(transactions_df, rand(seed) < train_percent / 100)


def prepare_transactions(cleaned_df: DataFrame) -> DataFrame:
    """Add the train/test split column and time features to cleaned transactions."""
    return with_time_features(split_by_number(cleaned_df))


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return split_df.filter(col("side") == split_name)


def class_balance(split_df: DataFrame) -> DataFrame:
    """Return the row count, fraud count and fraud percentage per split, including empty splits."""
    counts = {}
    for split_name in (TRAIN, TEST):
        in_split = col("side") == split_name
        counts[split_name] = {
            "n_rows": count_if(in_split),
            "n_fraud": count_if(in_split & is_fraud()),
        }
    fraud_pct = bround(try_divide(100 * col("n_fraud"), "n_rows"), PERCENT_DECIMALS)
    return split_df.agg(explode_entries("side", counts)).withColumn(
        "fraud_pct", fraud_pct
    )


def _with_split_column(transactions_df: DataFrame, is_train: Column) -> DataFrame:
    return transactions_df.select(
        when(is_train, TRAIN).otherwise(TEST).alias("side"), "*"
    )
