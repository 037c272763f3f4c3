"""Approximate maximum inner product search over a sharded proximity graph index.

Vectors are hash-partitioned by id, so duplicate vectors cannot skew a shard. Queries are sent to every shard in
blocks, and the per-shard results are merged by exact score.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import mix64, lengths_to_offsets, concat_ranges, find_runs
from tillwatch.llm.proximity_graph import (
    GraphConfig,
    beam_search,
    build_graph,
    insertion_order,
)
from tillwatch.storage import materialize

# Vectors of different lengths cannot be compared, so each length is sharded separately.
MAX_DISTINCT_DIMENSIONS = 1_000

_NODE_SCHEMA = pa.schema(
    {
        "n_dimensions": pa.int32(),
        "shard": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "edges": pa.list_(pa.int32()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_QUERIES_PER_BATCH = 128


def build_index(
    vectors: DataFrame, shard_rows: int = 8_192, config: GraphConfig = GraphConfig()
) -> DataFrame:
    """Index the valid rows of ``vectors`` (vec_id, embedding) into a materialized table with one row per graph node.

    Identical vectors within a shard share a node. A row is skipped if its id is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite value. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_counts = _aggregate_by_dimension(valid_df, count("*"))
    n_shards = {
        n_dimensions: math.ceil(n_rows / shard_rows)
        for n_dimensions, n_rows in row_counts.items()
    }

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        points, point_indices = np.unique(
            _to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        point_indices, ids = np.unique(
            np.column_stack([point_indices, table["vec_id"].to_numpy()]), axis=0
        ).T
        run_starts, n_copies = find_runs(point_indices)
        order = insertion_order(points, mix64(ids[run_starts]))
        ids, points = (
            pa.ListArray.from_arrays(lengths_to_offsets(n_copies), ids).take(order),
            points[order],
        )
        key_columns = [pa.repeat(value, len(points)) for value in key]
        edges = build_graph(points, config)
        return pa.table(
            [*key_columns, np.arange(len(points)), ids, list(points), list(edges)],
            schema=_NODE_SCHEMA,
        )

    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), _lookup_by_dimension(n_shards)).cast("int")
    )
    shards = _repartition_and_group(
        sharded_df, sum(n_shards.values()), "n_dimensions", "shard"
    )
    return materialize(
        shards.applyInArrow(build_shard, from_arrow_schema(_NODE_SCHEMA)),
        "vector-index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (vec_id, embedding), excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner product). Ties go to
    the smaller id. A query returns all candidates if there are fewer than ``k``, and no rows if there are none or if
    ``build_index`` would skip it as invalid. Rows that share an id are deduplicated, keeping the highest score.
    """
    valid_df = _filter_valid_vectors(queries)
    n_shards = _aggregate_by_dimension(index, F.max("shard") + 1)
    n_blocks = max(math.ceil(valid_df.count() / block_rows), 1)

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(block)):
            return _HIT_SCHEMA.empty_table()
        shard = _Shard(nodes)
        return pa.concat_tables(
            shard.nearest(batch, k, beam_width)
            for batch in block.to_batches(_QUERIES_PER_BATCH)
        )

    keys = ("n_dimensions", "shard", "block")
    n_groups = n_blocks * sum(n_shards.values())
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    query_df = valid_df.withColumn(
        "shard", explode(sequence(lit(0), _lookup_by_dimension(n_shards) - 1))
    )
    query_df = query_df.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks)))
    grouped = _repartition_and_group(nodes, n_groups, *keys).cogroup(
        _repartition_and_group(query_df, n_groups, *keys)
    )
    hits = grouped.applyInArrow(search_shard, from_arrow_schema(_HIT_SCHEMA))
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class _Shard:
    """An index shard loaded into a task's memory."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        ids = nodes["vec_ids"].combine_chunks()
        self._ids = ids.flatten().to_numpy()
        self._id_offsets = lengths_to_offsets(ids.value_lengths())
        self._points = _to_matrix(nodes["vector"])
        self._edges = _to_matrix(nodes["edges"])

    def nearest(self, query_batch: pa.RecordBatch, k: int, beam_width: int) -> pa.Table:
        query_ids = query_batch["vec_id"].to_numpy()
        queries = _to_matrix(query_batch["vector"])
        candidates = beam_search(
            self._points, self._edges, queries, max(beam_width, k + 1)
        )
        query_idx, node_idx = (candidates >= 0).nonzero()[0], candidates[
            candidates >= 0
        ]
        # Sum the dimensions in a fixed order, so that identical vectors get exactly the same score in every shard.
        score = sum(
            query_col[query_idx] * node_col[node_idx]
            for query_col, node_col in zip(queries.T, self._points.T)
        )
        # Duplicates tie on score, so only a node's k smallest ids are needed, plus one in case the query is among them.
        n_copies = np.minimum(np.diff(self._id_offsets)[node_idx], k + 1)
        vec_id = self._ids[concat_ranges(self._id_offsets[node_idx], n_copies)]
        query_idx, score = query_idx.repeat(n_copies), score.repeat(n_copies)

        hit_idx = np.lexsort((-score, vec_id, query_idx))
        hit_idx = hit_idx[find_runs(query_idx[hit_idx], vec_id[hit_idx])[0]]
        hit_idx = hit_idx[vec_id[hit_idx] != query_ids[query_idx[hit_idx]]]
        hit_idx = hit_idx[np.lexsort((-score[hit_idx], query_idx[hit_idx]))]
        run_starts, n_hits = find_runs(query_idx[hit_idx])
        hit_idx = hit_idx[concat_ranges(run_starts, np.minimum(n_hits, k))]
        return pa.table(
            [query_ids[query_idx[hit_idx]], vec_id[hit_idx], score[hit_idx]],
            schema=_HIT_SCHEMA,
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if the array has a null and no match.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, float("inf")).isNotNull()
    valid_df = vectors.where(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return valid_df.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("n_dimensions"),
    )


def _aggregate_by_dimension(df: DataFrame, agg_expr: Column) -> dict[int, int]:
    rows = df.groupBy("n_dimensions").agg(agg_expr).take(MAX_DISTINCT_DIMENSIONS + 1)
    if len(rows) > MAX_DISTINCT_DIMENSIONS:
        raise ValueError(
            f"The vectors have more than {MAX_DISTINCT_DIMENSIONS} different lengths."
        )
    return dict(rows)


def _lookup_by_dimension(mapping: dict[int, int]) -> Column:
    """Look up each row's ``n_dimensions`` in ``mapping``, returning null if it is missing."""
    keys, values = (
        lit(list(items)).cast("array<int>") for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), "n_dimensions")


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group with an explicit partition count, so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(max(4 * n_groups, 1), *keys).groupBy(*keys)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
