"""Tests for balanced sharding against a pure-Python prefix sum."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import sorted_rows, edge_case_documents, table
from tillwatch.llm.sharding import assign_shards, write_shards


def expected_shard_assignments(documents, n_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in documents]
    total_size = sum(size for _, size in doc_sizes)
    prefix_sum = 0
    rows_per_shard = Counter()
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * prefix_sum + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, rows_per_shard[shard]
        prefix_sum += size
        rows_per_shard[shard] += 1


@pytest.mark.parametrize("n_shards", [1, 24, 5000])
def test_shard_assignments_match_global_prefix_sum(
    spark, many_partitions, sample_documents, n_shards
):
    documents = [*edge_case_documents(), *sample_documents]

    assignments = assign_shards(table(spark, documents), n_shards)

    assert sorted_rows(assignments.drop("text").collect()) == sorted_rows(
        expected_shard_assignments(documents, n_shards)
    )


def test_written_shards_are_balanced_and_sorted_despite_duplicate_texts(
    spark, many_partitions, tmp_path
):
    rng = random.Random(1)
    documents = [
        (n, "copy" * 25 if n % 3 == 0 else "x" * rng.randrange(100))
        for n in rng.sample(range(900), 900)
    ]

    write_shards(assign_shards(table(spark, documents), 4), str(tmp_path / "shards"))

    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(4)
    ]
    sizes = [sum(shard["size"].to_pylist()) for shard in shards]
    assert [
        (row["doc_id"], row["text"]) for shard in shards for row in shard.to_pylist()
    ] == sorted(documents)
    assert all(abs(size - sum(sizes) / 4) <= 108 for size in sizes)


def test_large_sizes_do_not_overflow_and_conflicting_columns_are_overwritten(spark):
    docs = table(
        spark,
        enumerate("abcd"),
        SHARD=["old"] * 4,
        part=["p"] * 4,
        size=[10**18, None, -3, 10**18],
    )

    rows = (
        assign_shards(docs, 1000, size=col("size"))
        .select("part", "size", "shard", "slot")
        .collect()
    )

    assert sorted_rows(rows) == sorted_rows(
        [
            ("p", 10**18, 250, 0),
            ("p", 0, 500, 0),
            ("p", 0, 500, 1),
            ("p", 10**18, 750, 0),
        ]
    )
