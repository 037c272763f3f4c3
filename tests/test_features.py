"""Tests for train/test splits, category profiling and the feature encoder."""

import math
from collections import Counter, defaultdict

import pytest

from tests.samples import (
    EMOJI,
    LIGATURE,
    create_df,
    edge_case_transactions,
    make_transaction,
)
from tests.support import assert_same_rows, query_duckdb, physical_plan
from tillwatch.models.features import FULL, SMALL, Encoder
from tillwatch.operators.categories import build_frequency_index, audit_label_index
from tillwatch.operators.preparation import split_by_number
from tillwatch.plans import features
from tillwatch.schema import EVENT_TIME, TEXT_FEATURES
from tillwatch.session import create_small_dataframe


def create_merchant_df(spark, names):
    return create_df(spark, [make_transaction(merchant=name) for name in names])


def encode_merchants(spark, encoder, names):
    return [
        row.merchant_index
        for row in encoder.encode(create_merchant_df(spark, names)).collect()
    ]


def test_split_by_number_ignores_partitioning_and_keeps_duplicates_together(spark):
    df = create_df(spark, edge_case_transactions())

    splits = split_by_number(df).select("trans_num", "side").distinct().collect()
    repartitioned_splits = (
        split_by_number(df.repartition(5))
        .select("trans_num", "side")
        .distinct()
        .collect()
    )

    assert_same_rows(repartitioned_splits, splits)
    assert len(splits) == len(dict(splits)) and set(dict(splits).values()) == {
        "train",
        "test",
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_random_split_is_complete_unbiased_and_deterministic(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    rows = features.random_split(spark, data_dir).collect()

    source_rows = query_duckdb(
        f"SELECT id, trans_num, {EVENT_TIME}, is_fraud FROM card_txns", data_dir
    )
    assert_same_rows([row[:4] for row in rows], source_rows)
    assert_same_rows(features.random_split(spark, data_dir).collect(), rows)
    train_flags = defaultdict(list)
    for row in rows:
        for group in (
            "all",
            ("label", row.is_fraud),
            ("month", str(row[EVENT_TIME])[:7]),
        ):
            train_flags[group].append(row.side == "train")
    assert all(
        abs(sum(flags) - 0.7 * len(flags)) <= 1 + 4 * math.sqrt(0.21 * len(flags))
        for flags in train_flags.values()
    )


def test_frequency_index_is_contiguous_across_partitions(spark, many_partitions):
    names = [f"shop {i * i % 701}" for i in range(1500)] + [EMOJI, LIGATURE, "", None]

    index_df = build_frequency_index(
        create_merchant_df(spark, names), ["merchant"]
    ).select("value", "value_index")

    counts = Counter(name for name in names if name is not None)
    ranking = sorted(counts, key=lambda name: (-counts[name], name))
    assert_same_rows(
        index_df.collect(), [(name, rank) for rank, name in enumerate(ranking)]
    )


def test_label_index_audit_detects_flipped_labels_when_fraud_is_majority(spark):
    audit_df = audit_label_index(
        create_small_dataframe(
            spark, [(1,), (1,), (1,), (0,), (None,)], {"is_fraud": "int"}
        )
    )

    assert_same_rows(
        audit_df.collect(), [(1, 3, 0.75, 0.0, False), (0, 1, 0.25, 1.0, False)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_category_growth_approximates_exact_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    text_columns = ", ".join(TEXT_FEATURES).replace(
        "merchant", "substr(merchant, 7, 100)"
    )
    monthly_sql = f"SELECT date_trunc('month', {EVENT_TIME})::date, {text_columns} FROM card_txns WHERE {EVENT_TIME} IS NOT NULL"
    monthly_values = defaultdict(list)
    for month, *values in query_duckdb(monthly_sql, data_dir):
        for feature, value in zip(TEXT_FEATURES, values):
            monthly_values[feature, month] += [] if value is None else [value]

    rows = features.category_growth_approx(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in monthly_values.items()],
    )
    for row in rows:
        values_to_date = [
            values
            for (name, month), values in monthly_values.items()
            if name == row.feature and month <= row.month_start
        ]
        assert row.n_values == pytest.approx(
            len(set(monthly_values[row.feature, row.month_start])), rel=0.03
        )
        assert row.n_values_so_far == pytest.approx(
            len(set().union(*values_to_date)), rel=0.03
        )


def test_encoder_orders_by_frequency_then_code_point(spark):
    encoder = Encoder.fit(
        create_merchant_df(spark, [EMOJI, LIGATURE, "z", "z", "", None, None, None]),
        SMALL,
    )

    assert encode_merchants(
        spark, encoder, ["z", "", LIGATURE, EMOJI, "new", None]
    ) == [0, 1, 2, 3, 4, 4]


def test_rare_unseen_and_null_values_share_last_bin(spark):
    names = [f"{i:04}" for i in range(1200)]
    encoder = Encoder.fit(create_merchant_df(spark, [*names, "1199"]), SMALL)

    indexes = encode_merchants(
        spark, encoder, ["1199", "0000", "0997", "0998", "1198", "new", None]
    )

    assert indexes == [0, 1, 998, 999, 999, 999, 999]


def test_all_null_feature_has_one_bin(spark):
    encoder = Encoder.fit(create_merchant_df(spark, [None, None]), SMALL)

    assert encode_merchants(spark, encoder, ["new", None]) == [0, 0]


def test_bins_and_indexes_are_declared_categorical(spark):
    df = create_merchant_df(spark, ["a", "b"])

    attributes = (
        Encoder.fit(df, FULL).encode(df).schema["features"].metadata["ml_attr"]["attrs"]
    )

    arities = {
        FULL.slots[attr["idx"]]: len(attr["vals"]) for attr in attributes["nominal"]
    }
    index_arities = {
        f"{name}_index": 3 if name == "merchant" else 2 for name in TEXT_FEATURES
    }
    assert arities == {"age_bin": 19, "transaction_minute_bin": 12, **index_arities}


def test_encoding_prunes_columns_and_pushes_down_filters_without_shuffling(
    spark, sample_dir
):
    plan = physical_plan(features.feature_vector_small(spark, sample_dir))

    assert (
        "Exchange" not in plan and "occupation" not in plan and "IsNotNull(dob)" in plan
    )
