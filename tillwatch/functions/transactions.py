"""Column expressions for a transaction's merchant name, train/test split, label and date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    substr,
    substring,
    trunc,
    when,
)

from tillwatch.schema import EVENT_TIME

# Source systems add this prefix to every merchant name, whether or not the payment is fraudulent.
MERCHANT_PREFIX = "fraud_"
MERCHANT_MAX_LENGTH = 100

# Train/test split settings.
SPLIT_SEED = 7
TRAIN_PERCENT = 70
TRAIN = "train"
TEST = "test"


def truncate_merchant(merchant: Column) -> Column:
    """Return the merchant name used by models, truncated to ``MERCHANT_MAX_LENGTH``.

    The first ``len(MERCHANT_PREFIX)`` characters are always dropped, even if they do not match the prefix.
    """
    return substring(merchant, len(MERCHANT_PREFIX) + 1, MERCHANT_MAX_LENGTH)


def strip_merchant_prefix(merchant: Column) -> Column:
    """Remove the merchant prefix if present, without truncating the name."""
    stripped = substr(merchant, lit(len(MERCHANT_PREFIX) + 1))
    return when(merchant.startswith(MERCHANT_PREFIX), stripped).otherwise(merchant)


def split_bucket(seed: int = SPLIT_SEED) -> Column:
    """Hash the transaction number and seed into a deterministic bucket from 0 to 99.

    Duplicates and corrections of a transaction therefore land in the same split, and any engine with MD5 can
    reproduce the assignment.
    """
    digest = md5(concat(coalesce("trans_num", lit("")), lit(f":{seed}")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_fraud() -> Column:
    """Return whether the transaction is labelled as fraud."""
    return col("is_fraud").eqNullSafe(1)


def is_genuine() -> Column:
    """Return whether the transaction is labelled as genuine."""
    return col("is_fraud").eqNullSafe(0)


def is_labelled() -> Column:
    """Return whether the transaction has a label. Values other than 0 and 1 count as unlabelled."""
    return is_fraud() | is_genuine()


def label() -> Column:
    """Return 1.0 for fraud and 0.0 for genuine, regardless of class frequency, or null if unlabelled."""
    return when(is_labelled(), col("is_fraud").cast("double"))


def transaction_date() -> Column:
    """Return the wall-clock date of the transaction."""
    return col(EVENT_TIME).cast("date")


def transaction_month() -> Column:
    """Truncate the transaction date to the first day of its month."""
    return trunc(transaction_date(), "month")
