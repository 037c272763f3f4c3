"""Byte-level BPE: encoding by merge ranks with a segment tree, and decoding."""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import iter_batch_ranges, lengths_to_offsets, row_sums
from tillwatch.llm.frames import (
    ID_ONLY,
    passthrough_columns,
    column,
    extend_batch,
    extend_schema,
    map_texts,
)
from tillwatch.llm.pair_merging import PairRanks, merge_pairs_batched, merge_pairs
from tillwatch.llm.texts import Texts

# The pre-tokenisation pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})
_DECODED_SCHEMA = pa.schema({"decoded": pa.binary()})

# Exclusive upper bounds of the length buckets. Pieces in the same bucket are merged in vectorised batches.
_TREE_WIDTHS = (8, 16, 32)

# Pieces are deduplicated within each text chunk before merging. Nothing is cached across chunks.
_CHUNK_BYTES = 2 << 20
_PIECES_PER_BATCH = 1 << 12
_IDS_PER_BATCH = 1 << 17


class BytePairCodec:
    """A BPE codec in which a token's id is also its merge rank. It is serialised to the tasks that use it."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "Ranks must run from 0 without gaps and cover all 256 single bytes."
            )
        self.tokens = sorted(ranks, key=ranks.get)
        self._spellings = pa.array(self.tokens, pa.large_binary())
        self._splitter = regex.compile(pattern)
        self._ranks = ranks
        self._pair_ranks = PairRanks(ranks)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a rank file in which each line holds a base64-encoded token followed by its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the flattened token ids with the offsets of each text."""
        match_lists = [
            self._splitter.findall(text, concurrent=False) for text in texts.decoded()
        ]
        matches = pa.array(match_lists, pa.large_list(pa.large_string()))
        piece_indices, pieces = Texts.from_arrow(matches.flatten()).numbered()
        ids = self._ids_of(pieces.to_arrow()).take(piece_indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths())[
                lengths_to_offsets(matches.value_lengths())
            ],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._spellings).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        to_merge = np.flatnonzero(vocab_ids < 0)
        lengths = pc.binary_length(pieces).to_numpy()
        to_merge = to_merge[np.argsort(lengths[to_merge])]
        *short_buckets, long_bucket = np.split(
            to_merge, np.searchsorted(lengths[to_merge], _TREE_WIDTHS)
        )

        id_lists = [
            pa.LargeListArray.from_arrays(
                np.arange(len(in_vocab) + 1), vocab_ids[in_vocab]
            )
        ]
        for bucket in short_buckets:
            for start in range(0, len(bucket), _PIECES_PER_BATCH):
                batch = Texts.from_arrow(
                    pieces.take(bucket[start : start + _PIECES_PER_BATCH])
                )
                id_lists.append(merge_pairs_batched(batch, self._pair_ranks))
        id_lists.append(
            pa.array(
                [
                    merge_pairs(piece, self._ranks)
                    for piece in pieces.take(long_bucket).to_pylist()
                ],
                id_lists[0].type,
            )
        )
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate([in_vocab, to_merge]))
        )


def encode(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Tokenise each text and return the ``keep`` columns with its token ``ids``.

    Each match of the split pattern is merged independently, and rank ties merge leftmost first. Special tokens are
    not recognised and are encoded as ordinary text. A null or empty text yields no ids, and long texts are never
    truncated. Rows are independent, so duplicate rows and null ids pass through, and empty input gives empty output.
    """

    def encode_chunk(texts: Texts) -> list[pa.Array]:
        ids, offsets = codec(texts)
        return [pa.LargeListArray.from_arrays(offsets, ids)]

    return map_texts(
        docs, encode_chunk, _ENCODED_SCHEMA, keep, _CHUNK_BYTES, max_rows=None
    )


def decode(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Decode each row's ``ids`` and return the ``keep`` columns with the ``decoded`` bytes.

    The result is binary because a truncated id list may end mid-character. It is null if the list is null or
    contains a null or unknown id.
    """
    keep, tokens = passthrough_columns(keep, _DECODED_SCHEMA.names), pa.array(
        codec.tokens, pa.large_binary()
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        is_unknown = (ids < 0) | (ids >= len(tokens))
        token_bytes = Texts.from_arrow(tokens.take(np.where(is_unknown, 0, ids)))
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False) | (
            row_sums(is_unknown, offsets) > 0
        )
        decoded = Texts(token_bytes.data, token_bytes.offsets[offsets]).to_arrow()
        return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))

    def decode_batches(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start, stop in iter_batch_ranges(
                lengths_to_offsets(batch["ids"].value_lengths().fill_null(0)),
                _IDS_PER_BATCH,
            ):
                chunk = batch.slice(start, stop - start)
                yield extend_batch(
                    chunk, keep, _DECODED_SCHEMA, [decode_ids(chunk["ids"])]
                )

    input_df = encoded_df.select(*map(column, dict.fromkeys([*keep, "ids"])))
    return input_df.mapInArrow(
        decode_batches, extend_schema(input_df, keep, _DECODED_SCHEMA)
    )
