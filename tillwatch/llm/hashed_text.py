"""Document-level n-gram feature hashing."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_runs,
    window_hashes,
    window_starts,
)

N_BUCKETS = 1 << 18


class Tokens(NamedTuple):
    """Flattened integer tokens for a batch of texts, with the start offset of each text."""

    symbols: np.ndarray
    offsets: np.ndarray

    def ngrams(self, order: int) -> "Tokens":
        """Return the hash of each n-gram of ``order`` tokens, without crossing text boundaries."""
        starts, counts = window_starts(self.offsets, order)
        return Tokens(
            window_hashes(self.symbols, order)[starts], lengths_to_offsets(counts)
        )

    def only(self, mask: np.ndarray) -> "Tokens":
        """Filter each text's tokens by a boolean ``mask``."""
        return Tokens(
            self.symbols[mask], lengths_to_offsets(row_sums(mask, self.offsets))
        )

    def is_echo(self) -> np.ndarray:
        """Return a mask of tokens that repeat the previous token in the same text."""
        is_repeat = np.zeros(len(self.symbols) + 1, bool)
        is_repeat[1:-1] = self.symbols[1:] == self.symbols[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def buckets(self, n_buckets: int, salt: int) -> np.ndarray:
        """Hash each token into one of ``n_buckets`` (a power of two). Each ``salt`` gives a different mapping."""
        hashes = self.symbols.astype(np.uint64) + np.uint64(salt + 1 << 32)
        hashes *= np.uint64(GOLDEN_GAMMA)
        hashes >>= np.uint64(65 - n_buckets.bit_length())
        return hashes.view(np.int64)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format with one row per text and ``N_BUCKETS`` columns."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``, given one weight per column."""
        return row_sums(
            weights.take(self.buckets) * self.values, self.offsets, np.float64
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ weights``, the weighted sum of the rows."""
        return np.bincount(
            self.buckets, weights.repeat(np.diff(self.offsets)) * self.values, N_BUCKETS
        )


def build_frequency_matrix(feature_groups: Sequence[Tokens]) -> SparseRows:
    """Build one row per text holding the square root of each bucket's relative frequency in each feature group.

    Each group therefore contributes a unit L2-norm vector regardless of text length, and frequent tokens do not
    dominate.
    """
    n_texts = len(feature_groups[0].offsets) - 1
    n_groups = len(feature_groups)
    key_type = np.min_scalar_type(n_texts * n_groups * N_BUCKETS)
    keys = np.concatenate(
        [
            (
                (offsets_to_row_indices(tokens.offsets) * n_groups + salt) * N_BUCKETS
                + tokens.buckets(N_BUCKETS, salt)
            )
            for salt, tokens in enumerate(feature_groups)
        ],
        dtype=key_type,
        casting="unsafe",
    )
    keys.sort()
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]
    offsets = np.searchsorted(
        keys, np.arange(n_texts * n_groups + 1, dtype=key_type) * N_BUCKETS
    )
    frequencies = counts / row_sums(counts, offsets).repeat(np.diff(offsets))
    return SparseRows(
        offsets[::n_groups],
        (keys & (N_BUCKETS - 1)).astype(np.int32),
        np.sqrt(frequencies, dtype="f4"),
    )


def to_code_points(strings: Sequence[str]) -> Tokens:
    """Convert each string to its Unicode code points."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Tokens(code_points, lengths_to_offsets([len(string) for string in strings]))


class Alphabet:
    """A lazily populated lookup table of which code points are letters."""

    def __init__(self) -> None:
        self._known = np.empty(0, np.int8)

    def is_letter(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each code point is in a Unicode letter category."""
        if not len(self._known):
            self._known = np.full(sys.maxunicode + 1, -1, np.int8)
        for code_point in np.unique(code_points[self._known.take(code_points) < 0]):
            self._known[code_point] = chr(code_point).isalpha()
        return self._known.take(code_points).view(bool)
