"""Harmonic packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) of the capacity and at most 1/k of it belongs to size class k, and a sequence of class k
holds exactly k pieces. Pieces are classified independently, so each task packs its documents in one streaming pass,
with one open sequence per class and no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.frames import cache_on_workers, portions
from tillwatch.llm.texts import Texts
from tillwatch.llm.vocabulary import ID_TYPE
from tillwatch.sources.tables import estimate_size_bytes

Tokenize = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

# Each task ends with a partially filled sequence per class. This minimum input size keeps that overhead negligible.
MIN_TASK_BYTES = 4 << 20

_CHUNK_BYTES = 1 << 19
_SEQUENCES_PER_TASK = 1 << 33


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for splitting documents into pieces and assigning size classes.

    ``max_slack`` is the maximum padding per document. A piece that would leave more of its slot unused is split at
    the next class's exact size; ``max_slack=capacity`` splits only documents that exceed the capacity.
    Pieces of at most ``capacity / n_classes`` tokens form the last class, which uses next-fit packing.
    """

    capacity: int = 2048
    n_classes: int = 12
    max_slack: int = 24

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.n_classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and n_classes must be positive, and max_slack must not be negative."
            )

    def size_class(self, length: int) -> int:
        """Return the size class for a piece of ``length`` tokens."""
        return min(self.capacity // length, self.n_classes)

    def next_piece(self, remaining: int) -> int:
        """Return the length of the next piece of a document with ``remaining`` tokens left."""
        if remaining >= self.capacity:
            return self.capacity
        size_class = self.size_class(remaining)
        if (
            size_class == self.n_classes
            or self.capacity // size_class - remaining <= self.max_slack
        ):
            return remaining
        return self.capacity // (size_class + 1)


def pack_sequences(
    docs: DataFrame,
    tokenize: Tokenize,
    eos_id: int,
    config: HarmonicPackingConfig = HarmonicPackingConfig(),
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each and pack them. Returns one row per sequence.

    ``ids`` holds the sequence's tokens as little-endian 32-bit integers, without padding. ``pieces`` records their
    lineage: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.
    ``sequence_id`` is unique but not consecutive. Packing depends on the input's partitioning and row order, so read
    the input from a stored table if task retries must produce the same sequences.

    A null or empty text produces only ``eos_id``. Long texts are split into as many pieces as needed. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Empty input produces no sequences, and other
    columns are ignored.
    """
    get_tokenizer = cache_on_workers(docs.sparkSession, tokenize)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(config, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        for rows, texts in portions(batches, _CHUNK_BYTES, max_rows=None):
            ids, offsets = get_tokenizer()(texts)
            ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, start, stop in zip(
                rows["doc_id"].to_pylist(), offsets, offsets[1:]
            ):
                packer.add(doc_id, ids[start:stop])
            yield packer.take_closed()
        packer.close_all()
        yield packer.take_closed()

    n_partitions = min(
        max(estimate_size_bytes(docs) // MIN_TASK_BYTES, 1), np.iinfo(np.int32).max
    )
    input_df = docs.select(col("doc_id").cast("long"), "text").coalesce(n_partitions)
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position, token ``ids`` and their CRC-32."""
    bytes_per_id = ID_TYPE.itemsize
    ids = col("ids").substr(
        (col("offset") * bytes_per_id + 1).cast("int"),
        (col("length") * bytes_per_id).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


@dataclass
class _OpenSequence:
    ids: bytearray = field(default_factory=bytearray)
    pieces: list[tuple] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize


class _Packer:
    """Per-task packing state: the open sequences and a buffer of closed sequences waiting to be emitted."""

    def __init__(self, config: HarmonicPackingConfig, first_sequence_id: int):
        self._rule = config
        self._next_id = first_sequence_id
        self._open = {
            size_class: _OpenSequence() for size_class in range(1, config.n_classes + 1)
        }
        self._closed: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            length = self._rule.next_piece(len(ids) - start)
            size_class = self._rule.size_class(length)
            if self._open[size_class].n_tokens + length > self._rule.capacity:
                self._close(size_class)
            sequence = self._open[size_class]
            sequence.pieces.append((doc_id, start, length, len(ids), sequence.n_tokens))
            sequence.ids += ids[start : start + length].tobytes()
            if len(sequence.pieces) == size_class < self._rule.n_classes:
                self._close(size_class)
            start += length

    def close_all(self) -> None:
        for size_class, sequence in self._open.items():
            if sequence.pieces:
                self._close(size_class)

    def take_closed(self) -> pa.RecordBatch:
        closed, self._closed = self._closed, []
        return pa.RecordBatch.from_struct_array(
            pa.array(closed, pa.struct(_SEQUENCE_SCHEMA))
        )

    def _close(self, size_class: int) -> None:
        sequence, self._open[size_class] = self._open[size_class], _OpenSequence()
        self._closed.append(
            (self._next_id, size_class, bytes(sequence.ids), sequence.pieces)
        )
        self._next_id += 1
