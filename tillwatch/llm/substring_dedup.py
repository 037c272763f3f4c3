"""Word-level substring deduplication using super-k-mer partitioning, as in k-mer counting (Li et al., 2013).

Consecutive windows that share a minimiser form a super-k-mer. ``passages`` shuffles it as one packed string to the
minimiser's bucket, so all occurrences of a window are co-located. Each bucket then unpacks and sorts its windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    extract_windows,
    window_hashes,
    window_starts,
)
from tillwatch.llm.frames import ID_ONLY, CHUNK_BYTES
from tillwatch.llm.passages import (
    SPAN_LIST_TYPE,
    Partitioning,
    Units,
    deduplicate_passages,
    build_span_lists,
    retained_mask,
)
from tillwatch.llm.texts import Spans, Texts

_SORT_BATCH_BYTES = 1 << 19


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    keep: Sequence[str] = ID_ONLY,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and must match exactly. Returns one row per document with the ``keep`` columns,
    ``n_words``, ``n_removed``, the maximal removed ``spans`` as word offsets, and ``kept_text`` (the remaining words
    joined by single spaces). Windows are matched against the original input and never cross document boundaries.
    Repetition within a single document is not removed.

    Null text is treated as empty, and texts shorter than a window keep all their words. Texts are searched in full
    regardless of length. Rows with a null ``doc_id`` are excluded from matching. Rows that share an id, including
    duplicate rows, each get a result and are not deduplicated against each other. Empty input produces empty output.
    """
    return deduplicate_passages(
        docs,
        _SuperKmerDedup(window, anchor=window - 3 * window // 5),
        keep,
        partitioning,
    )


@dataclass(frozen=True)
class _SuperKmerDedup:
    window: int
    anchor: int

    result = pa.schema(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "spans": SPAN_LIST_TYPE,
            "kept_text": pa.string(),
        }
    )

    def units(self, texts: Texts) -> Units:
        words = texts.words()
        chunks = (
            texts.rows(start, stop)
            for start, stop in iter_batch_ranges(texts.offsets, CHUNK_BYTES)
        )
        word_hashes = np.concatenate(
            [np.empty(0, np.uint64), *(chunk.hashes(chunk.words()) for chunk in chunks)]
        )

        def extract_text(starts: np.ndarray, stops: np.ndarray) -> Texts:
            return Texts.from_arrow(
                _join_words(
                    texts, words, concat_ranges(starts, stops - starts), stops - starts
                )
            )

        return Units(word_hashes, words.offsets, extract_text)

    def unit_offsets(self, texts: Texts) -> np.ndarray:
        return texts.words().offsets

    def first_owners(
        self, strings: Texts, owners: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        anchor_offsets = np.append(find_runs(anchors)[0], len(strings))
        min_owners = [np.empty(0, np.int64)]
        for start, stop in iter_batch_ranges(
            strings.offsets[anchor_offsets], _SORT_BATCH_BYTES
        ):
            row_start = anchor_offsets[start]
            row_stop = anchor_offsets[stop]
            min_owners.append(
                self._sort_windows(
                    strings.rows(row_start, row_stop), owners[row_start:row_stop]
                )
            )
        return np.concatenate(min_owners)

    def _sort_windows(self, strings: Texts, owners: np.ndarray) -> np.ndarray:
        """Return each window's smallest owner. Sorts by hash, then sorts ties by content to rule out collisions."""
        words = strings.words()
        word_ids, _ = strings.cut(words.starts, words.stops).numbered()
        starts, n_windows = window_starts(words.offsets, self.window)
        hashes = window_hashes(word_ids, self.window)[starts]
        order = np.argsort(hashes)
        _, hash_counts = find_runs(hashes[order])
        candidates = order[(hash_counts > 1).repeat(hash_counts)]

        contents = extract_windows(word_ids, starts[candidates], self.window)
        order = np.argsort(contents)
        run_starts, counts = find_runs(contents[order])
        min_owners = owners.repeat(n_windows)
        min_owners[candidates[order]] = np.minimum.reduceat(
            min_owners[candidates[order]], run_starts
        ).repeat(counts)
        return min_owners

    def report(self, texts: Texts, removed: Spans) -> list:
        words = texts.words()
        n_words = np.diff(words.offsets)
        n_removed = row_sums(removed.stops - removed.starts, removed.offsets)
        kept_text = _join_words(
            texts, words, retained_mask(removed, len(words.starts)), n_words - n_removed
        )
        return [
            n_words,
            n_removed,
            build_span_lists(removed, words.offsets[:-1]),
            kept_text.view(pa.large_string()),
        ]


def _join_words(
    texts: Texts, words: Spans, selected: np.ndarray, counts: np.ndarray
) -> pa.LargeBinaryArray:
    """Join the ``selected`` words with spaces, where ``counts`` gives the number of words in each output string."""
    tokens = texts.cut(words.starts[selected], words.stops[selected]).to_arrow()
    token_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(counts), tokens)
    return pc.binary_join(token_lists, pa.scalar(b" ", pa.large_binary()))
