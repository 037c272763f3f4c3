"""Byte-level substring deduplication using suffix arrays (based on Lee et al., 2022).

A single task cannot build a suffix array over the whole corpus, so ``passages`` partitions candidate text into buckets
that co-locate equal substrings. Each bucket is split into shards on anchor boundaries, and ``suffix_sorting`` builds a
suffix array per shard. Adjacent suffixes that share a window-length prefix are duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillwatch.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
    extract_windows,
    window_starts,
)
from tillwatch.llm.frames import ID_ONLY, apply_preserving_columns
from tillwatch.llm.passages import (
    SPAN_LIST_TYPE,
    Partitioning,
    Units,
    deduplicate_passages,
    build_span_lists,
    retained_mask,
)
from tillwatch.llm.suffix_sorting import build_suffix_arrays
from tillwatch.llm.texts import Spans, Texts

# Sorting takes one step per group in the longest shard, and about 150 bytes of memory per byte in the batch.
_SHARD_BYTES = 1 << 10
_SORT_BATCH_BYTES = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    keep: Sequence[str] = ID_ONLY,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also appears in a document with a smaller id.

    Returns one row per document with the ``keep`` columns, ``n_bytes``, ``n_removed``, the maximal removed ``spans``,
    ``kept_bytes`` (the exact remaining bytes), and ``kept_text`` (those bytes decoded, dropping partial characters).
    Substrings are matched against the original input, may overlap, and never cross document boundaries.
    Repetition within a single document is not removed.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are searched in full
    regardless of length. Rows with a null ``doc_id`` are excluded from matching. Rows that share an id, including
    duplicate rows, each get a result and are not deduplicated against each other. Empty input produces empty output.
    """
    return deduplicate_passages(
        docs,
        _SuffixArrayDedup(min_bytes, anchor=min_bytes - 3 * min_bytes // 5),
        keep,
        partitioning,
    )


def strip_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate ``text`` with ``remove_repeated_bytes``, preserving all rows and columns. Null text stays null."""

    def deduplicate_text(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn("has_text", col("text").isNotNull())
        deduped_df = remove_repeated_bytes(
            flagged_df,
            min_bytes,
            [name for name in flagged_df.columns if name != "text"],
        )
        return deduped_df.withColumn("text", when(col("has_text"), col("kept_text")))

    return apply_preserving_columns(docs, deduplicate_text)


@dataclass(frozen=True)
class _SuffixArrayDedup:
    window: int
    anchor: int

    result = pa.schema(
        {
            "n_bytes": pa.int64(),
            "n_removed": pa.int64(),
            "spans": SPAN_LIST_TYPE,
            "kept_bytes": pa.binary(),
            "kept_text": pa.string(),
        }
    )

    def units(self, texts: Texts) -> Units:
        return Units(texts.data, texts.offsets, texts.cut)

    def unit_offsets(self, texts: Texts) -> np.ndarray:
        return texts.offsets

    def first_owners(
        self, strings: Texts, owners: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        n_windows = np.diff(strings.offsets) - self.window + 1
        anchor_starts, n_strings = find_runs(anchors)
        n_bytes = np.diff(strings.offsets[np.append(anchor_starts, len(strings))])
        # Batch shards of similar size together. Skip anchors with a single window, which have nothing to compare.
        by_size = np.argsort(n_bytes)[np.count_nonzero(n_bytes == self.window) :]
        order = concat_ranges(anchor_starts[by_size], n_strings[by_size])
        reordered = strings.cut(strings.offsets[order], strings.offsets[order + 1])
        anchor_starts = lengths_to_offsets(n_strings[by_size])[:-1]
        shard_offsets = np.append(
            anchor_starts[
                find_runs(reordered.offsets[anchor_starts] // _SHARD_BYTES)[0]
            ],
            len(reordered),
        )
        shards = Texts(reordered.data, reordered.offsets[shard_offsets])

        min_owners = owners.repeat(n_windows)
        window_offsets = lengths_to_offsets(n_windows)
        for start, stop in iter_batch_ranges(shards.offsets, _SORT_BATCH_BYTES):
            row_start = shard_offsets[start]
            row_stop = shard_offsets[stop]
            suffixes = build_suffix_arrays(shards.rows(start, stop))
            batch_rows = order[row_start:row_stop]
            indices = concat_ranges(window_offsets[batch_rows], n_windows[batch_rows])
            min_owners[indices] = self._read_owners(
                suffixes, reordered.rows(row_start, row_stop), owners[batch_rows]
            )
        return min_owners

    def _read_owners(
        self, suffixes: np.ndarray, strings: Texts, owners: np.ndarray
    ) -> np.ndarray:
        """Return each window's smallest owner by scanning the suffix array, where equal windows are adjacent."""
        starts, n_windows = window_starts(strings.offsets, self.window)
        position_to_window = np.full(len(strings.data), -1)
        position_to_window[starts] = np.arange(len(starts))
        windows = position_to_window[suffixes]
        windows = windows[windows >= 0]
        run_starts, counts = find_runs(
            extract_windows(strings.data, starts[windows], self.window)
        )
        min_owners = np.empty(len(starts), np.int64)
        min_owners[windows] = np.minimum.reduceat(
            owners.repeat(n_windows)[windows], run_starts
        ).repeat(counts)
        return min_owners

    def report(self, texts: Texts, removed: Spans) -> list:
        n_bytes = np.diff(texts.offsets)
        n_removed = row_sums(removed.stops - removed.starts, removed.offsets)
        kept_bytes = Texts(
            texts.data[retained_mask(removed, len(texts.data))],
            lengths_to_offsets(n_bytes - n_removed),
        )
        # Replace each removed span with 0xFF (never valid UTF-8) so two partial characters cannot form a new one.
        gap_offsets = (
            removed.starts - lengths_to_offsets(removed.stops - removed.starts)[:-1]
        )
        delimited = Texts(
            np.insert(kept_bytes.data, gap_offsets, 0xFF),
            kept_bytes.offsets + removed.offsets,
        )
        kept_text = [
            text.decode(errors="ignore") for text in delimited.to_arrow().to_pylist()
        ]
        return [
            n_bytes,
            n_removed,
            build_span_lists(removed, texts.offsets[:-1]),
            kept_bytes.to_arrow(),
            kept_text,
        ]
