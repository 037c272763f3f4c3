"""Non-recursive suffix array construction by greedy grouping (Baier, 2016; Bertram, Ellert and Fischer, 2021).

Suffixes are initially grouped by first byte. A group is a range of slots in the suffix array whose members share
a prefix, called their context. Phase 1 processes groups in descending order. By the time a group is processed, its
context is the longest Lyndon prefix of its members. Each member points to its previous smaller suffix, whose context
ends exactly where the member starts, and which therefore moves to a new group with the extended context. Phase 2
processes groups in ascending order. A Lyndon prefix is followed by a smaller suffix, whose rank is already known
and serves as the sort key within the group.

Groups must be processed sequentially, but texts are independent. Many short texts are therefore sorted in lockstep,
with each array operation vectorized over the current group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import concat_ranges, offsets_to_row_indices, find_runs
from tillwatch.llm.texts import Texts


class _GroupBatch(NamedTuple):
    """The groups processed in one step, at most one per text.

    Each member consists of one or more repetitions of its context, then the suffix ``follower`` from a lower group.
    ``tier`` orders members by group and then by repetition count.
    """

    first_slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    tier: np.ndarray
    follower: np.ndarray


def build_suffix_arrays(texts: Texts) -> np.ndarray:
    """Return each text's suffix array as positions in ``texts.data``, concatenated at the same offsets as the texts."""
    n_bytes = len(texts.data)
    text_indices = offsets_to_row_indices(texts.offsets)
    # Reserve a suffix id before and after each text for a sentinel: an empty suffix that sorts before all others.
    suffixes = np.arange(n_bytes) + text_indices + 1
    n_suffix_ids = n_bytes + len(texts) + 1

    groups = _SuffixGroups(suffixes, text_indices * 256 + texts.data, n_suffix_ids)
    batches = list(_iter_groups_descending(groups, texts.offsets, n_suffix_ids))

    rank = np.full(n_suffix_ids, -1)
    for batch in reversed(batches):
        order = np.argsort(batch.tier * n_suffix_ids + rank[batch.follower])
        rank[batch.members[order]] = concat_ranges(batch.first_slots, batch.sizes)
    positions = np.empty(n_bytes, np.int64)
    positions[rank[suffixes]] = np.arange(n_bytes)
    return positions


class _SuffixGroups:
    """Suffix groups, each identified by its first slot.

    Member lists are stored in a single append-only pool with lazy deletion: a suffix that changes group stays in its
    old list and is skipped on read.
    """

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray, n_suffix_ids: int):
        n_slots = len(suffixes)
        id_bits = n_suffix_ids.bit_length()
        self.group_of = np.full(n_suffix_ids, -1)
        self.ending_at, self._stop, self._list_start, self._list_size = np.zeros(
            (4, n_slots + 1), np.int64
        )
        self._pool = np.empty(2 * n_slots, np.int64)
        self._n_pooled = 0
        packed = np.sort(keys << id_bits | suffixes)
        self._open(packed & ((1 << id_bits) - 1), np.arange(n_slots), packed >> id_bits)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of ``groups`` in text order, along with each member's group."""
        sizes = self._list_size[groups]
        suffixes = self._pool[concat_ranges(self._list_start[groups], sizes)]
        group_ids = groups.repeat(sizes)
        (valid_indices,) = (self.group_of[suffixes] == group_ids).nonzero()
        return suffixes[valid_indices], group_ids[valid_indices]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the upper end of their old groups, in ascending order of ``repeats``."""
        old_groups = self.group_of[suffixes]
        keys = old_groups * len(self.group_of) + repeats
        order = np.argsort(keys, kind="stable")[np.count_nonzero(old_groups < 0) :]
        old_groups = old_groups[order]
        run_starts, n_moved = find_runs(old_groups)
        split_groups = old_groups[run_starts]
        stops = self._stop[split_groups] = self._stop[split_groups] - n_moved
        non_empty = stops > split_groups
        self.ending_at[stops[non_empty]] = split_groups[non_empty]
        self._open(suffixes[order], concat_ranges(stops, n_moved), keys[order])

    def _open(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys)
        groups = slots[run_starts]
        stops = groups + sizes
        self.group_of[suffixes] = groups.repeat(sizes)
        self._stop[groups], self.ending_at[stops] = stops, groups
        self._list_start[groups], self._list_size[groups] = (
            self._n_pooled + run_starts,
            sizes,
        )
        self._pool[self._n_pooled : self._n_pooled + len(suffixes)] = suffixes
        self._n_pooled += len(suffixes)


def _iter_groups_descending(
    groups: _SuffixGroups, offsets: np.ndarray, n_suffix_ids: int
) -> Iterator[_GroupBatch]:
    """Yield groups in descending order (phase 1). Unprocessed suffixes form a doubly linked list, in which a member's
    left neighbour is either its previous smaller suffix or another member with the same previous smaller suffix.
    """
    left = np.arange(-1, n_suffix_ids - 1)
    right = np.arange(1, n_suffix_ids + 1)
    starts, stops = offsets[:-1], offsets[1:]
    while (unfinished := stops > starts).any():
        starts = starts[unfinished]
        stops = stops[unfinished]
        current = groups.ending_at[stops]
        members, group_ids = groups.members(current)

        neighbour = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = neighbour[1:] != members[:-1]
        (boundaries,) = is_boundary.nonzero()
        run_starts = boundaries[:-1]
        run_stops = boundaries[1:]
        repeats = run_stops - run_starts
        previous_smaller = neighbour[run_starts]
        follower = right[members[run_stops - 1]]
        right[previous_smaller], left[follower] = follower, previous_smaller
        groups.promote(previous_smaller, repeats)

        remaining_repeats = run_stops.repeat(repeats) - np.arange(1, len(members) + 1)
        yield _GroupBatch(
            current,
            stops - current,
            members,
            group_ids + remaining_repeats,
            follower.repeat(repeats),
        )
        stops = current
