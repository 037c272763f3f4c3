"""Tests for the nearest-neighbour graph index against brute-force search."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillwatch.llm import jobs
from tillwatch.llm.neighbours import build_index, search_index
from tillwatch.llm.proximity_graph import GraphConfig, build_graph


def create_vector_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def recall(result, vectors, k=20):
    """Return mean recall@k, using every 20th vector as a query. Also assert that ranks and scores are correct."""
    vectors = vectors.astype(float)
    rows_by_query = defaultdict(list)
    recalls = []
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == scores[row.vec_id] and row.vec_id != query_id for row in rows
        )
        recalls.append(len({row.vec_id for row in rows} & set(true_neighbours)) / k)
    return np.mean(recalls)


def test_recall_on_sample(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )

    assert recall(jobs.nearest_neighbours(spark, sample_dir), vectors) > 0.98


@pytest.mark.parametrize(
    "kind",
    [
        "uneven lengths",
        "a third are copies",
        "a third are near copies",
        "tight clusters",
    ],
)
def test_recall_across_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    elif kind == "tight clusters":
        vectors = vectors[rng.integers(25, size=3000)] + vectors / 20
    else:
        vectors[::3] = vectors[0] + vectors[::3] * (1e-3 if "near" in kind else 0)
    vectors_df = create_vector_df(spark, range(3000), vectors)

    index = build_index(vectors_df, shard_rows=1500)

    assert sorted(
        vec_id for node in index.select("vec_ids").collect() for vec_id in node.vec_ids
    ) == list(range(3000))
    assert (
        recall(
            search_index(index, vectors_df.filter("vec_id % 20 = 0"), block_rows=100),
            vectors,
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1, 0]),
        (5, [1, 0]),
        (9, [2, 7]),
        (-1, [2, -7]),
        (3, [-1, 0]),
        (8, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [inf, 1], [-inf, 1]]
    vectors_df = create_vector_df(
        spark, *zip(*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0]))
    )

    neighbours = sorted(search_index(build_index(vectors_df), vectors_df).collect())

    assert (
        {row.query_id for row in neighbours}
        == {row.vec_id for row in neighbours}
        == {-1, 3, 5, 9}
    )
    assert [row for row in neighbours if row.query_id == 5] == [
        (5, 1, -1, 2.0),
        (5, 2, 9, 2.0),
        (5, 3, 3, -1.0),
    ]


def test_relaxed_pruning_keeps_more_edges_within_max_degree():
    vectors = np.random.default_rng(2).normal(size=(600, 3))

    strict, relaxed = (
        build_graph(vectors, GraphConfig(degree=24, alpha=alpha))
        for alpha in (1.0, 1.5)
    )

    degrees = [
        (edges != np.arange(600)[:, None]).sum(axis=1) for edges in (strict, relaxed)
    ]
    assert (
        1 <= degrees[0].min()
        and degrees[0].mean() < degrees[1].mean()
        and degrees[1].max() <= 24
    )
