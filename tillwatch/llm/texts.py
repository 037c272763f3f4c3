"""Batches of texts stored in one byte buffer, so tasks can use vectorized operations instead of loops."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)


class Spans(NamedTuple):
    """Byte ranges within texts. The spans of text ``i`` have indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a batch from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def decoded(self) -> list[str]:
        """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.to_arrow().to_pylist()]

    def rows(self, start: int, stop: int) -> Texts:
        """Return a zero-copy slice of texts ``start`` to ``stop - 1``."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Copy the given byte ranges into a new batch, one text per range. Ranges may overlap."""
        # With these offsets, the odd-indexed entries are the requested ranges. The other entries are never read.
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        return Texts.from_arrow(
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, 2 * len(starts), 2))
        )

    def ascii_lower(self) -> Texts:
        """Return the texts with ASCII letters converted to lowercase."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) >= 5)

    def stretches(self, mask: np.ndarray) -> Spans:
        """Find the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        stops = np.flatnonzero(mask > continues_run[1:]) + 1
        return Spans(starts, stops, np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        """Split each text on ASCII whitespace and return the word spans."""
        return self.stretches(self.in_word())

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes. Hashes are deterministic across tasks."""
        lengths = spans.stops - spans.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(np.zeros_like(lengths), n_blocks) << 3
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            spans.starts.repeat(n_blocks) + block_offsets
        ]
        blocks <<= (
            np.maximum(block_offsets + 8 - lengths.repeat(n_blocks), 0) << 3
        ).view(np.uint64)
        blocks += block_offsets.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
        return mix64(
            row_sums(mix64(blocks), lengths_to_offsets(n_blocks), np.uint64)
            + lengths.view(np.uint64)
        )

    def numbered(self) -> tuple[np.ndarray, Texts]:
        """Dictionary-encode the texts, returning each text's index and the distinct texts in order of appearance."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), Texts.from_arrow(encoded.dictionary)
