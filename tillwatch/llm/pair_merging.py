"""Byte pair encoding (BPE) merges, applied lowest rank first using a segment tree over each piece's positions.

Most pieces are a few bytes long, so thousands of trees are updated together with vectorised operations. A long piece
needs many iterations and gains little from batching, so it uses a scalar loop. Both paths return the same token ids.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges
from tillwatch.llm.texts import Texts


class PairRanks:
    """Vectorised lookup of the merged token's rank for pairs of token ids. ``none`` is the sentinel for no token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.none = len(ranks)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] * (self.none + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # get_indexer returns -1 for unknown pairs, which selects the trailing sentinel.
        self._pairs, self._ranks = pd.Index(list(pair_ranks), np.int64), np.array(
            [*pair_ranks.values(), self.none]
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left * (self.none + 1) + right)]


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first, in O(n log n).

    Tokens are indexed by the position of their first byte. Each leaf holds ``rank * width + position`` for the pair
    starting at that position, and each internal node holds the minimum of its children, so the root identifies the
    next merge. A merge updates three leaves: those of the left token, the right token and the preceding token.
    """
    n_bytes = len(piece)
    no_rank = len(ranks)
    get_rank = ranks.get
    width = 1 << (n_bytes - 1).bit_length()
    no_pair = no_rank * width
    tree = [no_pair] * (2 * width)
    for position in range(n_bytes - 1):
        tree[width + position] = (
            get_rank(piece[position : position + 2], no_rank) * width + position
        )
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_leaf(position: int, value: int) -> None:
        node = width + position
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    next_pos = list(range(1, n_bytes + 1))
    prev_pos = list(range(-1, n_bytes))
    while tree[1] < no_pair:
        start = tree[1] % width
        right_start = next_pos[start]
        stop = next_pos[start] = next_pos[right_start]
        prev_pos[stop] = start
        update_leaf(right_start, no_pair)
        if start:
            prev_start = prev_pos[start]
            update_leaf(
                prev_start,
                get_rank(piece[prev_start:stop], no_rank) * width + prev_start,
            )
        update_leaf(
            start,
            (
                get_rank(piece[start : next_pos[stop]], no_rank) * width + start
                if stop < n_bytes
                else no_pair
            ),
        )

    ids, start = [], 0
    while start < n_bytes:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def merge_pairs_batched(pieces: Texts, ranks: PairRanks) -> pa.LargeListArray:
    """Vectorised ``merge_pairs``. Each iteration applies one merge to every piece that still has a mergeable pair.

    The trees are concatenated into one array per level and are wider than the longest piece. Positions past the end
    of a piece are padded with the sentinel, so no pair crosses a piece boundary.
    """
    lengths = np.diff(pieces.offsets)
    width = 1 << int(lengths.max(initial=0)).bit_length()
    positions = np.arange(len(pieces) * width)
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)
    ids = np.full(len(positions), ranks.none)
    ids[concat_ranges(positions[::width], lengths)] = ranks.of_byte[pieces.data]

    def compute_leaves(starts: np.ndarray) -> np.ndarray:
        return ranks(ids[starts], ids[next_pos[starts]]) * len(positions) + starts

    levels = [compute_leaves(positions)]
    while len(levels[-1]) > len(pieces):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    roots = levels[-1]
    while len(best_pairs := roots[roots < ranks.none * len(positions)]):
        merged_ids, start = np.divmod(best_pairs, len(positions))
        right_start = next_pos[start]
        ids[start], ids[right_start] = merged_ids, ranks.none
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        changed = np.column_stack([prev_pos[start], start, right_start]).ravel()
        levels[0][changed] = minima = compute_leaves(changed)
        for children, parents in pairwise(levels):
            np.minimum(minima, children[changed ^ 1], out=minima)
            changed >>= 1
            parents[changed] = minima

    is_token = ids != ranks.none
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_token.reshape(-1, width).sum(axis=1)),
        ids[is_token].astype(np.int32),
    )
