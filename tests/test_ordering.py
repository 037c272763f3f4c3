"""Tests for the distributed ordering operators against plain Python reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tests.support import assert_same_rows, physical_plan
from tillwatch.operators.ordering import (
    compact_duplicates,
    running_totals,
    top_per_group,
)
from tillwatch.session import session_settings, create_small_dataframe

FIELDS = {"group": "string", "place": "int", "amount": "bigint"}


def expand_partition_rows(compacted_df):
    """Collect the rows in order, each prefixed with its partition ID and repeated ``copies`` times."""
    return [
        row[:-1]
        for row in compacted_df.select(spark_partition_id(), "*").collect()
        for _ in range(row.copies)
    ]


@pytest.mark.parametrize("keys", [["group"], []])
def test_running_totals_accumulate_across_partitions(spark, many_partitions, keys):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), place, rng.randint(-5, 9))
        for place in range(500)
    ]
    rows.append(("single", 500, 4))

    totals_df = running_totals(
        create_small_dataframe(spark, rows, FIELDS), keys, [desc("place")], ["amount"]
    )

    expected = []
    for group, place, amount in rows:
        group_rows = [row for row in rows if not keys or row[0] == group]
        running_total = sum(row[2] for row in group_rows if row[1] >= place)
        expected.append(
            (group, place, amount, running_total, sum(row[2] for row in group_rows))
        )
    assert_same_rows(
        totals_df.select(*FIELDS, "amount_so_far", "amount_total").collect(), expected
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(5000).withColumn("group", col("id") % 2)

    top_df = top_per_group(df, ["group"], [desc("id")], 999)

    assert "999, Partial" in physical_plan(top_df)
    assert top_df.agg(F.min("id"), F.max("position"), count("*")).first()[:] == (
        3002,
        999,
        1998,
    )


def test_compaction_is_independent_of_input_order_and_partitioning(spark):
    rows = [(None if i % 9 == 0 else "a", i % 50, i % 3) for i in range(400)]
    shuffled = random.Random(5).sample(rows, len(rows))

    first = expand_partition_rows(
        compact_duplicates(create_small_dataframe(spark, rows, FIELDS), 4, 1000)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        second = expand_partition_rows(
            compact_duplicates(
                create_small_dataframe(spark, shuffled, FIELDS).repartition(3), 4, 1000
            )
        )

    assert first == second
    assert_same_rows([row[1:] for row in first], rows)


def test_compaction_distributes_skewed_duplicates_and_preserves_count(spark):
    duplicates_df = create_small_dataframe(spark, [("a", 1, 1)] * 1003, FIELDS)

    partition_sizes = Counter(
        row[0]
        for row in expand_partition_rows(
            compact_duplicates(duplicates_df, 4, max_copies=10)
        )
    )

    assert sum(partition_sizes.values()) == 1003
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 400
