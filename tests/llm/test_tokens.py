"""Tests for byte-level BPE against tiktoken, and for sequence packing against the tokenizers library."""

import random
import tracemalloc
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import sorted_rows, edge_case_documents, table
from tests.support import physical_plan
from tillwatch.llm import jobs, vocabulary
from tillwatch.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, decode, encode
from tillwatch.llm.packing import HarmonicPackingConfig, pack_sequences
from tillwatch.llm.pair_merging import PairRanks, merge_pairs_batched, merge_pairs
from tillwatch.llm.texts import Texts
from tillwatch.llm.vocabulary import WordTokenizer, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [*"aAJIsté1٣.,'!Σ東🙂 \t\n\r\x0b\x1c\x85\xa0\u2028\u3000"]
EDGE_CASE_FRAGMENTS += [*"\u0301\u030c\u0307\u0338<", "'ll", "<|endoftext|>", "\x01"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    | st.text(),
    max_size=4,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def byte_ids(codec):
    ranks = {token: rank for rank, token in enumerate(codec.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def by_word():
    return WordTokenizer(resolve_tokenizer_path(jobs.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def tokenize_strings(tokenize, strings):
    ids, offsets = tokenize(Texts.from_arrow(pa.array(strings, pa.string())))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=500, derandomize=True)
@given(strings=EDGE_CASE_TEXTS)
def test_tokenizers_match_reference_libraries(
    codec, byte_ids, by_word, word_ids, strings
):
    assert tokenize_strings(codec, strings) == [byte_ids(string) for string in strings]
    assert tokenize_strings(by_word, strings) == [
        word_ids(string) for string in strings
    ]


def naive_bpe_merge(piece, ranks):
    tokens = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return [ranks[token] for token in tokens]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=30
    ),
    pieces=st.lists(st.text("ab", min_size=1, max_size=40).map(str.encode), max_size=6),
)
def test_batched_and_scalar_merges_pick_leftmost_lowest_rank_pair(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate([*tokens, *(bytes([byte]) for byte in range(256))])
    }

    batched_ids = merge_pairs_batched(
        Texts.from_arrow(pa.array(pieces, pa.binary())), PairRanks(ranks)
    ).to_pylist()

    assert batched_ids == [naive_bpe_merge(piece, ranks) for piece in pieces]
    assert batched_ids == [merge_pairs(piece, ranks) for piece in pieces]


def test_encodes_piece_lengths_around_tree_width_boundaries(codec, byte_ids):
    rng = random.Random(8)
    text = " ".join(
        "".join(rng.choices("aeinst", k=length)) for length in [*range(1, 70)] * 300
    )

    assert tokenize_strings(codec, [text]) == [byte_ids(text)]


def test_encoding_matches_tiktoken_and_decoding_restores_bytes(
    spark, codec, byte_ids, sample_documents
):
    documents = [
        *edge_case_documents(),
        *sample_documents,
        (0, "a" * 50_001),
        (0, "=" * 999 + " " * 999),
    ]

    rows = decode(
        encode(table(spark, documents), codec), codec, keep=["doc_id", "ids"]
    ).collect()

    assert sorted_rows(rows) == sorted_rows(
        (doc_id, byte_ids(text or ""), (text or "").encode())
        for doc_id, text in documents
    )


def test_invalid_token_ids_decode_to_null(spark, codec, byte_ids):
    id_lists = [byte_ids("🙂")[:1], [], None, [1, None], [1, -1], [len(codec.tokens)]]

    rows = decode(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>"), codec
    ).collect()

    assert [row.decoded for row in sorted(rows)] == [
        codec.tokens[id_lists[0][0]],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="single bytes"):
        BytePairCodec({b"a": 0})


def test_packs_each_sample_token_exactly_once_with_little_padding(
    spark, sample_dir, sample_documents, word_ids
):
    result = jobs.packed_pieces(spark, sample_dir)

    ids_by_doc = {
        doc_id: np.array([*word_ids(text), 1], "<u4")
        for doc_id, text in sample_documents
    }
    pieces = result.collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.97 * 2048 * len(sequence_lengths)
    assert "Exchange" not in physical_plan(result)


@pytest.mark.parametrize("max_slack", [0, 64])
def test_each_partition_packs_fixed_piece_count_per_size_class(
    spark, codec, byte_ids, monkeypatch, max_slack
):
    monkeypatch.setattr("tillwatch.llm.packing.MIN_TASK_BYTES", 1)
    rng = random.Random(4)
    documents = [
        *edge_case_documents(),
        *((100 + n, " x" * rng.randrange(150)) for n in range(400)),
    ]
    config = HarmonicPackingConfig(capacity=64, n_classes=5, max_slack=max_slack)

    sequences = pack_sequences(
        table(spark, documents).repartition(3), codec, 1, config
    ).collect()

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for k in range(1, 5):
        piece_lists = [
            sequence.pieces for sequence in sequences if sequence.size_class == k
        ]
        assert piece_lists and sum(len(pieces) != k for pieces in piece_lists) <= 3
        assert all(
            64 / (k + 1) < piece.length <= 64 / k
            for pieces in piece_lists
            for piece in pieces
        )
    packed_tokens = [
        (piece.doc_id, piece.start + index, token)
        for sequence in sequences
        for piece in sequence.pieces
        for index, token in enumerate(
            np.frombuffer(sequence.ids, "<u4")[piece.offset :][: piece.length].tolist()
        )
    ]
    assert max(len(sequence.ids) for sequence in sequences) == 4 * 64
    assert sorted_rows(packed_tokens) == sorted_rows(
        (doc_id, *token)
        for doc_id, text in documents
        for token in enumerate([*byte_ids(text or ""), 1])
    )


def test_tokenizer_memory_does_not_grow_with_distinct_words():
    tokenize = WordTokenizer(resolve_tokenizer_path(jobs.PACKING_VOCABULARY))
    texts = Texts.from_arrow(
        pa.array([" ".join(f"w{number}" for number in range(50_000))])
    )

    tracemalloc.start()
    tokenize(texts)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert retained_bytes < 1 << 20


def test_tokenizer_handles_cache_collisions_and_oversized_words(monkeypatch):
    monkeypatch.setattr(vocabulary, "_N_SLOTS", 7)
    path = resolve_tokenizer_path(jobs.PACKING_VOCABULARY)
    rng = random.Random(3)
    tokenize = WordTokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    words = ["".join(rng.choices("aeinst東", k=length)) for length in range(1, 30)]

    for _ in range(50):
        text = " ".join(rng.choices(words, k=12))
        ids, _ = tokenize(Texts.from_arrow(pa.array([text])))
        assert (
            ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )
