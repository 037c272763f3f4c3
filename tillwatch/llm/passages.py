"""Co-locate identical text windows for the operators that remove passages seen in an earlier document.

A text is a sequence of units (bytes or words), and a window is a fixed number of units. Its anchor, or minimiser, is
the n-gram within it that has the lowest hash. Identical windows have the same anchor, and consecutive windows usually
share one, so each such run of windows is shuffled as a single string to its anchor's bucket.

1. Hash-partition the documents into blocks of a few megabytes.
2. Aggregate anchor statistics, about five bytes per run, to find anchors that occur in multiple documents. Only their
   runs can contain duplicate windows, so most of the text needs no further shuffle.
3. Shuffle these candidate runs to their buckets, where the operator's method finds each window's earliest document.
4. Send the duplicate windows back to their blocks as spans to remove.

Runs overlap, so their total size can be several times the corpus, and a query retains its shuffle files until it ends.
Only a small corpus is therefore processed in one query, with one shuffle of its texts. For a larger corpus, each block
writes run metadata that stores overlapping text once. The runs are then shuffled in waves, each a separate query over
a subset of the anchors, and the texts are repartitioned for the last step. Only one query's shuffle files are on disk
at a time.

Hashes are used only for routing. A collision adds a little work but never changes the result.

Hot passages do not skew the buckets. Runs are deduplicated before each shuffle, and a very frequent anchor (hot, or
``_CROWDED``) is split: each of its windows is routed by its own hash.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import (
    distinct,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    window_hashes,
    sliding_window_min,
)
from tillwatch.llm.frames import (
    passthrough_columns,
    column,
    extend_batch,
    extend_schema,
)
from tillwatch.llm.parcels import Groups, serialize_records, deserialize_records
from tillwatch.llm.texts import Spans, Texts
from tillwatch.operators.reshape import union_by_name
from tillwatch.storage import (
    materialize,
    eager_shuffle_cleanup,
    temporary_folder,
    write_table,
)

# Anchor statuses, stored in the ``verdict`` column.
_UNIQUE, _SHARED, _CROWDED = range(3)

# The ``mark`` column is a packed key. From high to low bits: bucket id, anchor hash, run checksum.
_ANCHOR_BITS, _CONTEXT_BITS = 28, 8

_ANCHOR_STATS_SCHEMA = pa.schema(
    {"to": pa.int32(), "block": pa.int32(), "mark": pa.int64(), "verdict": pa.int8()}
)
_ANCHOR_DECISION_SCHEMA = pa.schema(
    {"to": pa.int32(), "anchor": pa.int64(), "verdict": pa.int8()}
)
_RUN_SCHEMA = pa.schema(
    {
        "to": pa.int32(),
        "block": pa.int32(),
        "first": pa.int32(),
        "n_windows": pa.int32(),
        "doc_id": pa.int64(),
        "anchor": pa.uint16(),
        "text": pa.large_binary(),
    }
)
# Each run starts ``gap`` windows after the previous one ends. The first of overlapping runs stores their merged text.
_RUN_METADATA_SCHEMA = pa.schema(
    {
        "gap": pa.int32(),
        "n_windows": pa.int32(),
        "doc_id": pa.int64(),
        "bucket": pa.int32(),
        "anchor": pa.uint16(),
        "crowded": pa.bool_(),
        "text": pa.large_binary(),
    }
)
_BLOCK_METADATA_SCHEMA = pa.schema(
    {"group": pa.int32(), "parcel": pa.binary(), "load": pa.int64()}
)
_DUPLICATE_WINDOW_SCHEMA = pa.schema(
    {"to": pa.int32(), "first": pa.int32(), "n_windows": pa.int32()}
)

SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))

_UNITS_PER_PASS = 1 << 15
_RUNS_PER_PASS = 1 << 14

# Size of a shuffled run record, excluding its text.
_RUN_HEADER_BYTES = 30

UnitDecoder = Callable[[np.ndarray, np.ndarray], Texts]


class Units(NamedTuple):
    """Texts split into units. ``symbols`` holds one integer per unit, and ``spell`` decodes unit ranges to strings."""

    symbols: np.ndarray
    offsets: np.ndarray
    spell: UnitDecoder


class DedupMethod(Protocol):
    """Operator-specific logic for splitting texts, matching windows within a bucket and building the result."""

    window: int
    anchor: int
    result: pa.Schema

    def units(self, texts: Texts) -> Units:
        """Split texts into units."""

    def unit_offsets(self, texts: Texts) -> np.ndarray:
        """Return only the ``offsets`` of the texts' units."""

    def first_owners(
        self, strings: Texts, doc_ids: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return the lowest document id containing each window of each string. ``anchors`` is sorted ascending."""

    def report(self, texts: Texts, removed: Spans) -> Sequence:
        """Build the ``result`` columns from the merged spans to remove, given as unit offsets across all texts."""


@dataclass(frozen=True)
class Partitioning:
    """Settings for partitioning and skew handling. They do not affect the result.

    Blocks hold about ``block_bytes`` of text, and there are as many buckets as blocks. An anchor is split once its
    runs have ``max_contexts`` of 256 possible checksums, or once it has ``max_entries`` entries in the statistics.
    Above ``single_query_bytes`` of text, runs are shuffled in waves of about ``wave_size`` times the text size each.
    """

    block_bytes: int = 4 << 20
    fan_out: int = 1024
    max_contexts: int = 160
    max_entries: int = 16_384
    single_query_bytes: int = 64 << 20
    wave_size: float = 1.0

    def __post_init__(self) -> None:
        if self.block_bytes < 1 or self.wave_size <= 0 or self.fan_out < 2:
            raise ValueError(
                "block_bytes and wave_size must be positive, and fan_out at least 2."
            )


def deduplicate_passages(
    docs: DataFrame,
    method: DedupMethod,
    keep: Sequence[str],
    partitioning: Partitioning,
) -> DataFrame:
    """Return each document's ``keep`` columns and the method's result for passages found in earlier documents.

    Rows with a null ``doc_id`` are excluded from matching. Rows with the same id are evaluated independently and are
    not deduplicated against each other. ``docs`` is read more than once, so it must be deterministic.
    """
    if not 1 <= method.anchor <= method.window:
        raise ValueError(
            "The anchor must be at least one unit long and fit into the window."
        )
    keep = passthrough_columns(keep, method.result.names)
    aliases = {
        name: name if name == "text" else f"carried_{i}" for i, name in enumerate(keep)
    }
    n_bytes, n_rows = docs.agg(
        zeroifnull(F.sum(octet_length("text"))), count("*")
    ).first()
    groups = Groups.at_least(
        1 + (n_bytes + 8 * n_rows) // partitioning.block_bytes, partitioning.fan_out
    )
    steps = _Steps(method, partitioning, len(groups), list(aliases.values()))

    def assign_blocks() -> DataFrame:
        return docs.select(
            pmod(xxhash64("doc_id", "text"), lit(len(groups)))
            .cast("int")
            .alias("group"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").alias("text"),
            *(
                column(name).alias(alias)
                for name, alias in aliases.items()
                if name != "text"
            ),
        )

    def group_by_block() -> GroupedData:
        """Group by block with the fresh column references each use needs. Equal plans share one shuffle per query."""
        return groups.gather(assign_blocks())

    anchor_stats = groups.send(
        group_by_block(), steps.list_anchors, _ANCHOR_STATS_SCHEMA, steps.thin_census
    )
    decisions = groups.send(
        groups.gather(anchor_stats), steps.judge_anchors, _ANCHOR_DECISION_SCHEMA
    )
    blocks_with_decisions = group_by_block().cogroup(groups.gather(decisions))
    if n_bytes <= partitioning.single_query_bytes:
        duplicate_windows = _find_duplicate_windows(
            blocks_with_decisions, steps.pick_runs, groups, steps
        )
    else:
        metadata = blocks_with_decisions.applyInArrow(
            lambda rows, payloads: steps.note_runs(rows, payloads),
            from_arrow_schema(_BLOCK_METADATA_SCHEMA),
        )
        duplicate_windows = _find_duplicate_windows_batched(
            metadata, n_bytes * partitioning.wave_size, groups, steps
        )
    schema = extend_schema(assign_blocks(), steps.payload, method.result)
    blocks_with_duplicates = group_by_block().cogroup(groups.gather(duplicate_windows))
    result_df = blocks_with_duplicates.applyInArrow(
        lambda rows, payloads: steps.report(rows, payloads), schema
    )
    return result_df.toDF(*keep, *method.result.names)


def _find_duplicate_windows(
    source: DataFrame | PandasCogroupedOps,
    make_runs: Callable[..., pa.Table],
    groups: Groups,
    steps: "_Steps",
) -> DataFrame:
    """Shuffle the runs built from ``source`` to their buckets and return the duplicate windows as payloads."""
    buckets = groups.gather(
        groups.send(source, make_runs, _RUN_SCHEMA, _deduplicate_runs)
    )
    return groups.send(buckets, steps.find_late_windows, _DUPLICATE_WINDOW_SCHEMA)


def _find_duplicate_windows_batched(
    metadata: DataFrame, wave_bytes: float, groups: Groups, steps: "_Steps"
) -> DataFrame:
    """Run and materialise ``_find_duplicate_windows`` in waves that each shuffle ``wave_bytes`` across all stages."""
    spark = metadata.sparkSession
    with temporary_folder(spark, "passages") as temp_dir, eager_shuffle_cleanup(spark):
        metadata = write_table(metadata, f"{temp_dir}/notes")
        (shuffle_bytes,) = metadata.agg(F.sum("load")).first()
        n_waves = max(math.ceil(shuffle_bytes * groups.n_digits / wave_bytes), 1)
        wave_mappers = (
            partial(steps.spell_runs, wave, n_waves) for wave in range(n_waves)
        )
        return union_by_name(
            materialize(
                _find_duplicate_windows(metadata, mapper, groups, steps), "late-windows"
            )
            for mapper in wave_mappers
        )


class _Runs(NamedTuple):
    """Runs of windows in a block. ``first`` is the unit offset in the block; ``anchor`` is prefixed with the bucket id.

    ``holder`` is the document's row index while anchor statistics are collected, and its id afterwards.
    """

    holder: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def only(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(values[mask] for values in self))


@dataclass(frozen=True)
class _Steps:
    """Executor-side steps, each applied to one block or bucket."""

    method: DedupMethod
    partitioning: Partitioning
    n_groups: int
    payload: list[str]

    def list_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        """Return a block's anchor statistics, with one entry per distinct anchor and run checksum."""
        units = self.method.units(
            Texts.from_arrow(rows["text"].filter(rows["doc_id"].is_valid()))
        )
        runs, checksums = self._runs_of(units)
        keys = runs.anchor << _CONTEXT_BITS | checksums
        order = np.argsort(keys)
        keys = keys[order]
        statuses = self._verdicts(
            keys, runs.holder[order], np.full(len(keys), _UNIQUE), len(keys) + 1
        )
        keys[statuses == _CROWDED] &= -1 << _CONTEXT_BITS
        key_starts, _ = find_runs(keys)
        bucket = keys[key_starts] >> (_ANCHOR_BITS + _CONTEXT_BITS)
        return pa.table(
            [
                bucket,
                np.full(len(key_starts), block),
                keys[key_starts],
                statuses[key_starts],
            ],
            _ANCHOR_STATS_SCHEMA.names,
        )

    def thin_census(self, stats: pa.Table) -> pa.Table:
        """Update anchor statuses. To avoid skew, forward one entry per hot anchor and redistribute the rest."""
        stats = stats.take(np.argsort(stats["mark"].to_numpy()))
        destinations, blocks, keys, statuses = (
            values.to_numpy() for values in stats.columns
        )
        statuses = self._verdicts(keys, blocks, statuses, self.partitioning.max_entries)
        destinations = np.where(statuses == _CROWDED, blocks, destinations)
        anchor_starts, _ = find_runs(keys >> _CONTEXT_BITS)
        destinations[anchor_starts] = keys[anchor_starts] >> (
            _ANCHOR_BITS + _CONTEXT_BITS
        )
        return pa.table(
            [destinations, blocks, keys, statuses], schema=_ANCHOR_STATS_SCHEMA
        )

    def judge_anchors(self, _bucket: int, payloads: pa.Table) -> pa.Table:
        """Return the status of each shared or hot anchor, addressed to the blocks that contain it."""
        stats = self.thin_census(deserialize_records(payloads, _ANCHOR_STATS_SCHEMA))
        stats = stats.filter(stats["verdict"].to_numpy() != _UNIQUE)
        anchors = stats["mark"].to_numpy() >> _CONTEXT_BITS
        return pa.table(
            [stats["block"], anchors, stats["verdict"]], _ANCHOR_DECISION_SCHEMA.names
        )

    def pick_runs(self, block: int, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Return a block's runs that may contain a duplicate window, each as one string."""
        _, units, runs, is_hot = self._suspects(rows, payloads)
        return self._wave_of(block, units.spell, runs, is_hot, wave=0, n_waves=1)

    def note_runs(self, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Return one row of metadata for the runs ``pick_runs`` would emit, with estimated bytes in ``load``."""
        block = rows["group"][0].as_py()
        window = self.method.window
        texts, units, runs, is_hot = self._suspects(rows, payloads)

        runs_to_split, _ = self._to_split(block, units.spell, runs.only(is_hot))
        n_records = len(runs.first) + (runs_to_split.n_windows - 1).sum()
        n_units = runs.n_windows.sum() + n_records * (window - 1)
        shuffle_bytes = int(
            n_units / max(len(units.symbols), 1) * len(texts.data)
            + n_records * _RUN_HEADER_BYTES
        )

        stops = runs.first + runs.n_windows
        merged_spans = merge_spans(runs.first, stops + window - 1)
        excerpts = (
            units.spell(*merged_spans)
            .to_arrow()
            .take(pc.index_in(runs.first, pa.array(merged_spans[0])))
        )
        position_cols = [
            runs.first - np.append(0, stops)[:-1],
            runs.n_windows,
            runs.holder,
        ]
        metadata_cols = [
            *position_cols,
            runs.anchor >> _ANCHOR_BITS,
            runs.anchor.astype(np.uint16),
            is_hot,
            excerpts,
        ]
        payload = serialize_records(
            pa.record_batch(metadata_cols, _RUN_METADATA_SCHEMA.names).cast(
                _RUN_METADATA_SCHEMA
            )
        )
        return pa.table(
            [[block], [payload], [shuffle_bytes]], schema=_BLOCK_METADATA_SCHEMA
        )

    def spell_runs(
        self, wave: int, n_waves: int, block: int, payloads: pa.Table
    ) -> pa.Table:
        """Rebuild a block's runs for this wave from stored metadata, each as one string."""
        metadata = deserialize_records(payloads, _RUN_METADATA_SCHEMA)
        gaps, n_windows, doc_ids, bucket, anchor = (
            values.to_numpy().astype(np.int64) for values in metadata.columns[:5]
        )
        runs = _Runs(
            doc_ids,
            np.cumsum(gaps + n_windows) - n_windows,
            n_windows,
            bucket << _ANCHOR_BITS | anchor,
        )
        excerpt_starts = runs.first[metadata["text"].is_valid().to_numpy()]
        excerpts = self.method.units(Texts.from_arrow(metadata["text"].drop_null()))

        def decode(starts: np.ndarray, stops: np.ndarray) -> Texts:
            shift = (excerpt_starts - excerpts.offsets[:-1])[
                np.searchsorted(excerpt_starts, starts, "right") - 1
            ]
            return excerpts.spell(starts - shift, stops - shift)

        return self._wave_of(
            block, decode, runs, metadata["crowded"].to_numpy(), wave, n_waves
        )

    def find_late_windows(self, _bucket: int, payloads: pa.Table) -> pa.Table:
        """Find a bucket's windows that occur in an earlier document. The method receives each distinct run once."""
        records = deserialize_records(payloads, _RUN_SCHEMA)
        duplicates = [
            records.filter(records["text"].is_null()).select(
                ["block", "first", "n_windows"]
            )
        ]
        candidates = records.filter(records["text"].is_valid())
        candidates = candidates.take(
            np.argsort(candidates["anchor"].to_numpy(), kind="stable")
        )
        block, starts, n_windows, doc_ids, anchors = (
            candidates[name].to_numpy() for name in _RUN_SCHEMA.names[1:-1]
        )
        text_ids, strings = Texts.from_arrow(candidates["text"]).numbered()
        first_rows = _min_by_group(np.arange(len(text_ids)), text_ids)
        min_doc_ids = self.method.first_owners(
            strings, _min_by_group(doc_ids, text_ids), anchors[first_rows]
        )
        window_offsets = lengths_to_offsets(n_windows[first_rows])[text_ids]
        for chunk_start in range(0, len(text_ids), _RUNS_PER_PASS):
            chunk = np.arange(
                chunk_start, min(chunk_start + _RUNS_PER_PASS, len(text_ids))
            )
            run_idx = chunk.repeat(n_windows[chunk])
            window_idx = concat_ranges(np.zeros_like(chunk), n_windows[chunk])
            is_duplicate = (
                min_doc_ids[window_offsets[run_idx] + window_idx] < doc_ids[run_idx]
            )
            span_starts, lengths = find_runs(run_idx, is_duplicate)
            span_starts, lengths = (
                span_starts[is_duplicate[span_starts]],
                lengths[is_duplicate[span_starts]],
            )
            duplicates.append(
                pa.table(
                    [
                        block[run_idx[span_starts]],
                        starts[run_idx[span_starts]] + window_idx[span_starts],
                        lengths,
                    ],
                    schema=duplicates[0].schema,
                )
            )
        return pa.concat_tables(duplicates).rename_columns(
            _DUPLICATE_WINDOW_SCHEMA.names
        )

    def report(self, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and build the output row for each document."""
        rows = _sort_block(rows)
        duplicates = deserialize_records(payloads, _DUPLICATE_WINDOW_SCHEMA)
        texts = Texts.from_arrow(rows["text"])
        offsets = self.method.unit_offsets(texts)
        starts = duplicates["first"].to_numpy().astype(np.int64)
        stops = starts + duplicates["n_windows"].to_numpy() + self.method.window - 1
        # Shift each text by its row index so that spans from adjacent texts are not merged.
        shift = np.searchsorted(offsets, starts, "right") - 1
        shifted_offsets = offsets + np.arange(len(offsets))
        starts, stops = merge_spans(starts + shift, stops + shift)
        shift = np.searchsorted(shifted_offsets, starts, "right") - 1
        removed = Spans(
            starts - shift, stops - shift, np.searchsorted(starts, shifted_offsets)
        )
        return pa.table(
            extend_batch(
                rows,
                self.payload,
                self.method.result,
                self.method.report(texts, removed),
            )
        )

    def _suspects(
        self, rows: pa.Table, payloads: pa.Table
    ) -> tuple[Texts, Units, _Runs, np.ndarray]:
        """Return a block's texts, units, candidate runs (those with a shared or hot anchor) and a mask of hot runs."""
        rows = _sort_block(rows)
        rows = rows.slice(0, len(rows) - rows["doc_id"].null_count)
        texts = Texts.from_arrow(rows["text"])
        units = self.method.units(texts)
        runs, _ = self._runs_of(units)
        decisions = deserialize_records(payloads, _ANCHOR_DECISION_SCHEMA)
        statuses = (
            decisions["verdict"]
            .take(pc.index_in(runs.anchor, decisions["anchor"]))
            .fill_null(_UNIQUE)
            .to_numpy()
        )
        runs = runs.only(statuses != _UNIQUE)
        statuses = statuses[statuses != _UNIQUE]
        return (
            texts,
            units,
            runs._replace(holder=rows["doc_id"].to_numpy()[runs.holder]),
            statuses == _CROWDED,
        )

    def _wave_of(
        self,
        block: int,
        decode: UnitDecoder,
        runs: _Runs,
        crowded: np.ndarray,
        wave: int,
        n_waves: int,
    ) -> pa.Table:
        """Build the run records for one wave. Waves are assigned by anchor, so identical windows share a wave."""

        def build_wave_records(subset: _Runs) -> pa.Table:
            return self._records(
                block,
                decode,
                subset.only(subset.anchor.astype(np.uint16) % n_waves == wave),
            )

        runs_to_split, duplicates = self._to_split(block, decode, runs.only(crowded))
        duplicates = duplicates.filter(
            duplicates["anchor"].to_numpy() % n_waves == wave
        )
        return pa.concat_tables(
            [
                build_wave_records(runs.only(~crowded)),
                duplicates,
                build_wave_records(self._single_windows(decode, runs_to_split)),
            ]
        )

    def _records(self, block: int, decode: UnitDecoder, runs: _Runs) -> pa.Table:
        """Convert runs to shuffle records and apply map-side deduplication."""
        doc_ids, starts, n_windows, anchor = runs
        strings = decode(starts, starts + n_windows + self.method.window - 1).to_arrow()
        position_cols = [
            anchor >> _ANCHOR_BITS,
            np.full(len(starts), block),
            starts,
            n_windows,
        ]
        return _deduplicate_runs(
            pa.table(
                [*position_cols, doc_ids, anchor.astype(np.uint16), strings],
                _RUN_SCHEMA.names,
            ).cast(_RUN_SCHEMA)
        )

    def _to_split(
        self, block: int, decode: UnitDecoder, crowded: _Runs
    ) -> tuple[_Runs, pa.Table]:
        """Return the hot runs to split into single windows, and records for the rest, which are exact duplicates."""
        records = self._records(block, decode, crowded)
        needs_split = records["text"].is_valid().to_numpy()
        return crowded.only(needs_split), records.filter(~needs_split)

    def _runs_of(self, units: Units) -> tuple[_Runs, np.ndarray]:
        """Return the runs of windows that share an anchor, each at most two window lengths, and their checksums."""
        window = self.method.window
        n_grams = self.method.window - self.method.anchor + 1
        change_points = [np.empty(0, np.int64)]
        minima = [np.empty(0, np.uint64)]
        checksums = np.zeros(len(units.symbols) + 1, np.uint8)
        for chunk_start in range(0, len(units.symbols) - window + 1, _UNITS_PER_PASS):
            ngram_hashes = window_hashes(
                units.symbols[chunk_start : chunk_start + _UNITS_PER_PASS + window - 1],
                self.method.anchor,
            )
            checksums[chunk_start + 1 : chunk_start + 1 + len(ngram_hashes)] = (
                ngram_hashes >> np.uint64(40)
            )
            min_hashes = sliding_window_min(ngram_hashes, n_grams)
            change_idx, _ = find_runs(min_hashes)
            change_points.append(change_idx + chunk_start)
            minima.append(min_hashes[change_idx])
        change_points = np.concatenate(change_points)
        minima = np.concatenate(minima)
        change_idx, _ = find_runs(minima)
        change_points = change_points[change_idx]
        minima = minima[change_idx]

        text_stops = np.maximum(units.offsets[1:] - window + 1, units.offsets[:-1])
        bounds = distinct(np.concatenate([change_points, units.offsets, text_stops]))
        n_parts = (np.diff(bounds) + window - 1) // window
        bounds = np.append(
            bounds[:-1].repeat(n_parts)
            + window * concat_ranges(np.zeros_like(n_parts), n_parts),
            bounds[-1],
        )
        row_idx = np.arange(len(text_stops)).repeat(
            np.diff(np.searchsorted(bounds, units.offsets))
        )
        (valid_idx,) = (bounds[:-1] < text_stops[row_idx]).nonzero()
        starts = bounds[valid_idx]
        stops = bounds[valid_idx + 1]
        anchor = self._addressed(
            minima[np.searchsorted(change_points, starts, "right") - 1]
        )
        np.cumsum(checksums, dtype=np.uint8, out=checksums)
        return (
            _Runs(row_idx[valid_idx], starts, stops - starts, anchor),
            checksums[stops + n_grams - 1] - checksums[starts],
        )

    def _single_windows(self, decode: UnitDecoder, crowded: _Runs) -> _Runs:
        """Explode runs into single-window runs, using the hash of the whole window as the anchor."""
        window = self.method.window
        lengths = crowded.n_windows + window - 1
        hashes = window_hashes(
            self.method.units(decode(crowded.first, crowded.first + lengths)).symbols,
            window,
        )
        anchor = self._addressed(
            hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], crowded.n_windows)]
        )
        starts = concat_ranges(crowded.first, crowded.n_windows)
        return _Runs(
            crowded.holder.repeat(crowded.n_windows),
            starts,
            np.ones_like(starts),
            anchor,
        )

    def _addressed(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes uniformly to keys made up of a bucket id and the anchor bits."""
        return (mix64(hashes) % np.uint64(self.n_groups << _ANCHOR_BITS)).view(np.int64)

    def _verdicts(
        self,
        keys: np.ndarray,
        source_ids: np.ndarray,
        prior_statuses: np.ndarray,
        max_entries: int,
    ) -> np.ndarray:
        """Classify the anchor of each sorted key as unique, shared or hot, never downgrading ``prior_statuses``."""
        anchor_starts, n_entries = find_runs(keys >> _CONTEXT_BITS)
        _, n_contexts = find_runs(keys[find_runs(keys)[0]] >> _CONTEXT_BITS)
        is_shared = np.logical_or.reduceat(
            source_ids != source_ids[anchor_starts].repeat(n_entries), anchor_starts
        )
        is_hot = (n_contexts >= self.partitioning.max_contexts) | (
            n_entries >= max_entries
        )
        statuses = np.select([is_hot, is_shared], [_CROWDED, _SHARED], _UNIQUE)
        return (
            np.maximum(statuses, np.maximum.reduceat(prior_statuses, anchor_starts))
            .astype(np.int8)
            .repeat(n_entries)
        )


def build_span_lists(removed: Spans, text_starts: np.ndarray) -> pa.Array:
    """Return each text's removed spans as a list of ``start`` and ``length``, in units relative to that text."""
    starts = removed.starts - text_starts.repeat(np.diff(removed.offsets))
    spans = pa.StructArray.from_arrays(
        [starts, removed.stops - removed.starts], ["start", "length"]
    )
    return pa.LargeListArray.from_arrays(removed.offsets, spans)


def retained_mask(removed: Spans, n_units: int) -> np.ndarray:
    """Return a boolean mask of the units outside all removed spans."""
    bounds = np.concatenate(
        [[0], np.column_stack([removed.starts, removed.stops]).ravel(), [n_units]]
    )
    return (np.arange(len(bounds) - 1) % 2 == 0).repeat(np.diff(bounds))


def _deduplicate_runs(records: pa.Table) -> pa.Table:
    """Null out the text of runs that exactly match an earlier document's run, and reroute them to their own block."""
    text_ids, _ = Texts.from_arrow(records["text"]).numbered()
    doc_ids = records["doc_id"].to_numpy()
    is_duplicate = doc_ids > _min_by_group(doc_ids, text_ids)[text_ids]
    destinations = np.where(
        is_duplicate, records["block"].to_numpy(), records["to"].to_numpy()
    )
    texts = records["text"].take(
        pa.array(np.arange(len(is_duplicate)), mask=is_duplicate)
    )
    return pa.table([destinations, *records.columns[1:-1], texts], schema=_RUN_SCHEMA)


def _min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value per group. Group ids must be dense and start at zero."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def _sort_block(rows: pa.Table) -> pa.RecordBatch:
    """Sort a block deterministically, with null ids last, so all steps and task retries see the same order."""
    sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return pa.record_batch(
        [values.combine_chunks() for values in sorted_rows.columns],
        sorted_rows.column_names,
    )
