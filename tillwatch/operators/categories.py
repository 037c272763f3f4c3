"""Profiling for categorical columns.

Features may have high cardinality or heavy skew. All operators therefore start with partial aggregation,
and none moves all of a feature's values to a single partition or the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.transactions import (
    MERCHANT_PREFIX,
    truncate_merchant,
    is_fraud,
    strip_merchant_prefix,
    transaction_month,
)
from tillwatch.operators.ordering import running_totals, top_per_group
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.sketches import distinct_sketches
from tillwatch.schema import EVENT_TIME, TEXT_FEATURES
from tillwatch.session import create_small_dataframe
from tillwatch.storage import materialize

# Row counts by feature and value, for a subset of each feature's values.
Frequencies = Mapping[str, Mapping[str, int]]

_FEATURE_VALUE_COLUMNS = ["feature", "value"]


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot feature columns into ``(feature, value)`` rows, casting values to strings and preserving nulls."""
    strings_df = df.select(*keep, *(col(name).cast("string") for name in features))
    return strings_df.unpivot(list(keep), list(features), *_FEATURE_VALUE_COLUMNS)


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows (``n_rows``) for each non-null value of each feature in a single scan."""
    non_null_df = unpivot_features(df, features).filter(col("value").isNotNull())
    return non_null_df.groupBy(*_FEATURE_VALUE_COLUMNS).agg(count("*").alias("n_rows"))


def collect_top_values(
    df: DataFrame, features: Sequence[str], limit: int
) -> Frequencies:
    """Return the ``limit`` most frequent values of each feature. Only these are collected to the driver."""
    frequencies = {name: {} for name in features}
    for row in top_per_group(
        value_counts(df, features), ["feature"], _frequency_order(), limit
    ).collect():
        frequencies[row.feature][row.value] = row.n_rows
    return frequencies


def build_frequency_index(
    df: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Index each feature's values from 0 by descending frequency, with each value's ``share`` of non-null rows."""
    counts_df = value_counts(df, features).withColumn("n_values", lit(1))
    return running_totals(
        counts_df, ["feature"], _frequency_order(), ["n_values", "n_rows"]
    ).select(
        *_FEATURE_VALUE_COLUMNS,
        "n_rows",
        (col("n_values_so_far") - 1).alias("value_index"),
        (col("n_rows") / col("n_rows_total")).alias("share"),
    )


def audit_label_index(df: DataFrame) -> DataFrame:
    """Index ``is_fraud`` by frequency and report whether each index matches the original label."""
    original_label = col("value").cast("int")
    indexed_label = col("value_index").cast("double")
    return build_frequency_index(df, ["is_fraud"]).select(
        original_label.alias("is_fraud"),
        "n_rows",
        "share",
        indexed_label.alias("label"),
        (indexed_label == original_label).alias("keeps_meaning"),
    )


def check_cardinality(
    df: DataFrame, max_bins: int, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Check whether each feature's distinct values plus one reserved bin fit ``max_bins``, and count overflow rows."""
    is_null = col("value").isNull()
    counts_df = (
        unpivot_features(df, features)
        .groupBy(*_FEATURE_VALUE_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    n_non_null = F.sum(when(~is_null, col("n_rows")))
    totals_df = counts_df.groupBy("feature").agg(
        count("value").alias("n_values"),
        F.sum(when(is_null, col("n_rows"))).alias("n_null"),
        n_non_null.alias("n_present"),
    )
    # Ranking nulls last, rather than filtering them out, lets both branches share one scan and shuffle.
    top_values_df = top_per_group(
        counts_df, ["feature"], [is_null.asc(), *_frequency_order()], max_bins - 1
    )
    binned_df = top_values_df.groupBy("feature").agg(n_non_null.alias("n_binned"))

    feature_names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in features], {"feature": "string"}
    )
    return (
        feature_names_df.join(totals_df.join(binned_df, "feature"), "feature", "left")
        .fillna(0)
        .select(
            "feature",
            "n_values",
            "n_null",
            (col("n_values") + 1).alias("bins_needed"),
            (col("n_values") < max_bins).alias("fits"),
            (col("n_present") - col("n_binned")).alias("n_overflow_rows"),
        )
    )


def find_unseen_values(
    feed_df: DataFrame, train_df: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Find feed values missing from ``train_df``, with their row count, distinct card count and first batch.

    The distinct count is expensive, so unseen values are found first. Materializing them gives Spark their size,
    so it can broadcast a small result or fall back to a shuffle join that splits skewed partitions.
    """
    known_df = value_counts(train_df, features).select(*_FEATURE_VALUE_COLUMNS)
    unseen_df = (
        value_counts(feed_df, features)
        .select(*_FEATURE_VALUE_COLUMNS)
        .join(known_df, _FEATURE_VALUE_COLUMNS, "left_anti")
    )
    return (
        unpivot_features(feed_df, features, keep=["cc_num", "batch_no"])
        .join(
            materialize(unseen_df, "unseen-values"), _FEATURE_VALUE_COLUMNS, "left_semi"
        )
        .groupBy(*_FEATURE_VALUE_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("cc_num").alias("n_cards"),
            F.min("batch_no").alias("first_batch"),
        )
    )


def fraud_rates(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the fraud rate of each feature value, including null, and its ``lift`` over the overall rate."""
    counts_df = (
        unpivot_features(df, features, keep=["is_fraud"])
        .groupBy(*_FEATURE_VALUE_COLUMNS)
        .agg(count("*").alias("n_rows"), count_if(is_fraud()).alias("n_fraud"))
    )
    # Each feature counts every row once, so the materialized counts give the overall rate without a second scan.
    counts_df = materialize(counts_df, "value-counts")
    overall_rate = counts_df.agg(try_divide(F.sum("n_fraud"), F.sum("n_rows"))).scalar()
    rate = col("n_fraud") / col("n_rows")
    return counts_df.withColumns(
        {"fraud_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def distribution_shift(
    feed_df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure each feature's drift from the training data to the feed, and find the value that shifted most.

    ``distance`` is the total variation distance: the fraction of feed rows that would have to change value for
    the distributions to match. Null counts as a value. The result is empty if either input is empty.
    """
    inputs = {True: feed_df, False: train_df}
    combined_df = union_by_name(
        df.select(*features, lit(in_feed).alias("in_feed"))
        for in_feed, df in inputs.items()
    )
    counts_df = (
        unpivot_features(combined_df, features, keep=["in_feed"])
        .groupBy(*_FEATURE_VALUE_COLUMNS)
        .agg(
            count_if(~col("in_feed")).alias("n_train"),
            count_if("in_feed").alias("n_feed"),
        )
    )
    counts_df = materialize(counts_df, "value-counts")
    row_totals = counts_df.agg(
        struct(
            *(
                (F.sum(name) / len(features)).alias(name)
                for name in ("n_train", "n_feed")
            )
        )
    ).scalar()
    shares_df = counts_df.select(
        *_FEATURE_VALUE_COLUMNS,
        try_divide("n_train", row_totals["n_train"]).alias("train_share"),
        try_divide("n_feed", row_totals["n_feed"]).alias("feed_share"),
    )
    abs_diff = F.abs(col("feed_share") - col("train_share"))
    largest_shift = F.min(
        struct(
            (-abs_diff).alias("rank"),
            col("value").alias("top_value"),
            "train_share",
            "feed_share",
        )
    )
    return (
        shares_df.groupBy("feature")
        .agg((F.sum(abs_diff) / 2).alias("distance"), largest_shift.alias("widest"))
        .filter(col("distance").isNotNull())
        .select(
            "feature",
            "distance",
            "widest.top_value",
            "widest.train_share",
            "widest.feed_share",
        )
    )


def estimate_monthly_cardinality(
    df: DataFrame, features: Sequence[str] = TEXT_FEATURES
) -> DataFrame:
    """Compute exact row counts and approximate monthly and cumulative distinct counts per feature and month.

    Only fixed-size HyperLogLog sketches are shuffled, and the cumulative union processes one sketch per month.
    """
    dated_df = df.filter(col(EVENT_TIME).isNotNull()).withColumn(
        "month_start", transaction_month()
    )
    sketches_df = distinct_sketches(dated_df, ["month_start"], features)
    cumulative_window = Window.partitionBy("feature").orderBy("month_start")
    return sketches_df.unpivot(
        "month_start", list(features), "feature", "month"
    ).select(
        "feature",
        "month_start",
        "month.n_rows",
        hll_sketch_estimate("month.sketch").alias("n_values"),
        hll_sketch_estimate(
            hll_union_agg("month.sketch").over(cumulative_window)
        ).alias("n_values_so_far"),
    )


def audit_merchant_prefix_removal(raw_df: DataFrame) -> DataFrame:
    """Report each raw merchant name after positional truncation, and how many names collide on that result."""
    merchant = col("merchant")
    merchants_df = (
        raw_df.filter(merchant.isNotNull())
        .groupBy("merchant")
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "has_prefix": merchant.startswith(MERCHANT_PREFIX),
                "cut_name": truncate_merchant(merchant),
                "safe_name": strip_merchant_prefix(merchant),
            }
        )
        .withColumn("damaged", col("cut_name") != col("safe_name"))
    )
    collisions_df = (
        merchants_df.groupBy("cut_name")
        .agg(count("*").alias("n_sharing"))
        .filter(col("n_sharing") > 1)
    )
    # The hint adds a stage boundary after the filter so AQE can measure the filtered size. It then broadcasts
    # a small result, or splits skewed ``cut_name`` partitions in a shuffle join.
    joined_df = merchants_df.join(collisions_df.hint("rebalance"), "cut_name", "left")
    return joined_df.select(
        *merchants_df.columns, coalesce("n_sharing", lit(1)).alias("n_sharing")
    )


def _frequency_order() -> list[Column]:
    return [desc("n_rows"), asc("value")]
