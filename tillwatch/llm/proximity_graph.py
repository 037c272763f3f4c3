"""A directed graph for greedy nearest-neighbour search, built by robust pruning (Subramanya et al., 2019).

Points are inserted in batches (Manohar et al., 2024), using beam search to find candidate neighbours. Pruning
repeatedly selects the nearest candidate and drops those that are ``alpha`` times closer to it than to the point,
which leaves edges in diverse directions. All searches in a batch are vectorized and run in lockstep.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import concat_ranges, find_runs

_SEARCHES_PER_BATCH = 128
_EXPANDED_PER_STEP = 4
_PRODUCTS_PER_BATCH = 512
_NODES_PER_PRUNE_BATCH = 64

# Use several entry points per beam slot so that a search does not get stuck in a dense cluster.
_ENTRY_POINTS_PER_BEAM_SLOT = 4
_N_HIGH_NORM_ENTRY_POINTS = 256


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters: maximum out-degree, beam width and pruning relaxation factor."""

    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2


def insertion_order(vectors: np.ndarray, random_keys: np.ndarray) -> np.ndarray:
    """Return an insertion order shuffled by ``random_keys``, with the highest-norm vectors interleaved at the front.

    The first nodes are the search entry points, and high-norm vectors tend to have the largest inner products.
    """
    ranks = np.argsort(np.argsort(random_keys, kind="stable")).astype(float)
    high_norm_nodes = np.lexsort((ranks, -np.linalg.norm(vectors, axis=1)))[
        :_N_HIGH_NORM_ENTRY_POINTS
    ]
    ranks[high_norm_nodes] = np.arange(len(high_norm_nodes)) - 0.5
    return np.argsort(ranks)


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build adjacency lists for distinct ``vectors`` given in ``insertion_order``. Unused slots hold self-loops.

    Edges are chosen by cosine similarity. Norms still count at search time, since searches rank by inner product.
    """
    points = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    # Allocate twice the degree so that adjacency lists only need occasional pruning.
    edges = np.arange(len(points), dtype=np.int32)[:, None].repeat(
        2 * config.degree, axis=1
    )

    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(2 * n_inserted, n_inserted + _SEARCHES_PER_BATCH, len(points)),
        )
        candidates = beam_search(
            points[:n_inserted], edges, points[batch], config.build_beam
        )
        _prune(
            points,
            edges,
            batch,
            np.where(candidates < 0, batch[:, None], candidates),
            config,
        )
        _add_reverse_edges(points, edges, batch, config)
        n_inserted += len(batch)
    overfull = np.flatnonzero(edges[:, config.degree] != np.arange(len(points)))
    _prune(points, edges, overfull, edges[overfull], config)
    return edges[:, : config.degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's approximate top ``width`` nodes by inner product, best first and padded with -1."""
    blocks = [
        queries[start : start + _SEARCHES_PER_BATCH]
        for start in range(0, len(queries), _SEARCHES_PER_BATCH)
    ]
    return np.concatenate(
        [_search_block(points, edges, block, width) for block in blocks]
    )


def _search_block(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    results = np.empty((len(queries), width), np.int64)
    active = np.arange(len(queries))
    beam = np.full(results.shape, -1)
    costs = np.full(results.shape, np.inf, points.dtype)
    pending = np.zeros(results.shape, bool)
    visited = np.zeros(len(queries) * len(points), np.uint16)
    candidates = np.tile(
        np.arange(min(_ENTRY_POINTS_PER_BEAM_SLOT * width, len(points), 1 << 15)),
        (len(queries), 1),
    )
    while len(active):
        # Deduplicate candidates: tag each visit with its candidate position, so only one tag per node survives.
        visit_keys = (active[:, None] * len(points) + candidates).ravel()
        unseen = np.flatnonzero(visited.take(visit_keys) == 0)
        visited[visit_keys[unseen]] = tags = unseen % candidates.shape[1] + 1
        unseen = unseen[visited.take(visit_keys[unseen]) == tags]
        rows = unseen // candidates.shape[1]
        nodes = candidates.take(unseen)
        new_costs = -_inner_products(points, nodes, queries, active[rows])

        better = new_costs < costs[rows, -1]
        rows = rows[better]
        nodes = nodes[better]
        new_costs = new_costs[better]
        n_new = np.bincount(rows, minlength=len(active))
        slots = (rows, concat_ranges(np.full(len(active), width), n_new))
        pad_shape = (len(active), n_new.max())
        beam = np.hstack([beam, np.full(pad_shape, -1)])
        costs = np.hstack([costs, np.full(pad_shape, np.inf, costs.dtype)])
        pending = np.hstack([pending, np.zeros(pad_shape, bool)])
        beam[slots], costs[slots], pending[slots] = nodes, new_costs, True
        best = (
            np.argsort(costs, axis=1, kind="stable")[:, :width]
            + np.arange(len(active))[:, None] * costs.shape[1]
        )
        beam = beam.take(best)
        costs = costs.take(best)
        pending = pending.take(best)

        unfinished = pending.any(axis=1)
        results[active[~unfinished]] = beam[~unfinished]
        active = active[unfinished]
        beam = beam[unfinished]
        costs = costs[unfinished]
        pending = pending[unfinished]
        to_expand = (
            np.arange(len(active))[:, None],
            np.argsort(~pending, axis=1, kind="stable")[:, :_EXPANDED_PER_STEP],
        )
        pending[to_expand] = False
        candidates = np.hstack(edges[np.maximum(beam[to_expand], 0).T])
    return results


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (node, query) pair, in chunks that fit in the CPU cache."""
    products = np.empty(len(nodes), points.dtype)
    for start in range(0, len(nodes), _PRODUCTS_PER_BATCH):
        chunk = slice(start, start + _PRODUCTS_PER_BATCH)
        np.einsum(
            "nd,nd->n",
            points.take(nodes[chunk], 0),
            queries.take(query_ids[chunk], 0),
            out=products[chunk],
        )
    return products


def _prune(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    config: GraphConfig,
) -> None:
    """Replace the edges of ``nodes`` with a diverse subset of their candidates. Self-references are padding."""
    for start in range(0, len(nodes), _NODES_PER_PRUNE_BATCH):
        batch = nodes[start : start + _NODES_PER_PRUNE_BATCH]
        batch_candidates = candidates[start : start + _NODES_PER_PRUNE_BATCH]
        vectors = points[batch_candidates]
        rows = np.arange(len(batch))
        node_dist = np.where(
            batch_candidates == batch[:, None],
            np.inf,
            1 - np.einsum("ncd,nd->nc", vectors, points[batch]),
        )
        pairwise_dist = 1 - vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        selected_dist = np.full(batch_candidates.shape, np.inf)
        n_selected = np.zeros(len(batch), int)
        edges[batch] = batch[:, None]
        # Run the strict pass first so that long-range edges are selected before the relaxed pass fills the list.
        # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
        for slack in (1, config.alpha**2):
            while True:
                eligible_dist = np.where(
                    slack * selected_dist > node_dist, node_dist, np.inf
                )
                nearest = eligible_dist.argmin(axis=1)
                (active,) = (
                    (eligible_dist[rows, nearest] < np.inf)
                    & (n_selected < config.degree)
                ).nonzero()
                if not len(active):
                    break
                nearest = nearest[active]
                edges[batch[active], n_selected[active]] = batch_candidates[
                    active, nearest
                ]
                n_selected[active] += 1
                node_dist[active, nearest] = np.inf
                selected_dist[active] = np.minimum(
                    selected_dist[active], pairwise_dist[active, nearest]
                )


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, config: GraphConfig
) -> None:
    """Add the reverse of the batch's new edges, and prune any adjacency lists that overflow."""
    rows, columns = (edges[batch] != batch[:, None]).nonzero()
    targets = edges[batch[rows], columns]
    order = np.argsort(targets, kind="stable")
    run_starts, n_new = find_runs(targets[order])
    targets = targets[order[run_starts]]
    capacity = edges.shape[1]
    n_old = np.count_nonzero(edges[targets] != targets[:, None], axis=1)
    extended = np.hstack([edges[targets], targets[:, None].repeat(n_new.max(), axis=1)])
    extended[np.arange(len(targets)).repeat(n_new), concat_ranges(n_old, n_new)] = (
        batch[rows[order]]
    )
    edges[targets] = extended[:, :capacity]
    overfull = n_old + n_new > capacity
    _prune(points, edges, targets[overfull], extended[overfull], config)
