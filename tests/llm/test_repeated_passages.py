"""Tests for suffix sorting and byte- and word-level passage deduplication against brute-force references."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    sorted_rows,
    replace_random_words,
    expected_byte_dedup,
    expected_word_dedup,
    edge_case_documents,
    generate_text,
    table,
    words,
)
from tests.support import physical_plan
from tillwatch.llm import passages, substring_dedup
from tillwatch.llm.passages import Partitioning
from tillwatch.llm.substring_dedup import remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_bytes
from tillwatch.llm.suffix_sorting import build_suffix_arrays
from tillwatch.llm.texts import Texts

PARTITIONINGS = {
    "one block": Partitioning(),
    "relayed, with split anchors": Partitioning(
        block_bytes=20_000, fan_out=3, max_contexts=4, max_entries=6
    ),
    "in waves, with split anchors": Partitioning(
        block_bytes=20_000, max_contexts=4, single_query_bytes=0, wave_size=3
    ),
}


def overlapping_documents():
    """Return the edge-case documents plus exact duplicates, near duplicates and many documents sharing one passage."""
    rng = random.Random(5)
    passage = generate_text(10, 65)
    original = generate_text(11, 400)
    texts = [
        f"{generate_text(100 + n, rng.randrange(60))} {passage} {generate_text(200 + n, rng.randrange(60))}"
        for n in range(40)
    ]
    texts += [replace_random_words(original, n, rng.randrange(6)) for n in range(25)]
    texts += [" ".join(rng.choices("ab", [30, 1], k=150)) for _ in range(15)]
    texts += [" ".join(words(original)[100 : 100 + n]) for n in (49, 50, 51)]
    rng.shuffle(texts)
    return edge_case_documents() + list(enumerate(texts, 100))


def collect_sorted_rows(df):
    return sorted_rows(
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab\0", max_size=60).map(str.encode),
        max_size=5,
    )
)
def test_suffix_arrays_sort_every_suffix(strings):
    texts = Texts.from_arrow(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for offset, string in zip(texts.offsets, strings)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]

    assert build_suffix_arrays(texts).tolist() == expected


@pytest.mark.parametrize("layout", PARTITIONINGS)
def test_repeated_bytes_match_brute_force(spark, layout):
    documents = overlapping_documents()

    result = remove_repeated_bytes(
        table(spark, documents), partitioning=PARTITIONINGS[layout]
    )

    assert collect_sorted_rows(result) == sorted_rows(
        expected_byte_dedup(documents, 50)
    )


@pytest.mark.parametrize("layout", PARTITIONINGS)
def test_repeated_words_match_brute_force(spark, layout):
    documents = overlapping_documents()

    result = remove_repeated_words(
        table(spark, documents), partitioning=PARTITIONINGS[layout]
    )

    assert collect_sorted_rows(result) == sorted_rows(
        expected_word_dedup(documents, 50)
    )


def test_batched_execution_cleans_up_intermediate_shuffle_files(spark):
    documents = [(n, generate_text(n % 20, 600)) for n in range(40)]
    base_partitioning = Partitioning(block_bytes=20_000, fan_out=4)

    def measure_retained_shuffle(partitioning):
        existing_files = list_shuffle_files(spark)
        result = remove_repeated_bytes(
            table(spark, documents), partitioning=partitioning
        )
        assert collect_sorted_rows(result) == sorted_rows(
            expected_byte_dedup(documents, 50)
        )
        return (
            sum(
                path.stat().st_size
                for path in list_shuffle_files(spark) - existing_files
            ),
            result.inputFiles(),
        )

    unbatched_bytes, _ = measure_retained_shuffle(base_partitioning)
    batched_bytes, input_files = measure_retained_shuffle(
        replace(base_partitioning, single_query_bytes=0, wave_size=6)
    )

    assert (
        len({Path(name).parent for name in input_files if "late-windows" in name}) > 1
    )
    assert batched_bytes < unbatched_bytes / 4


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    def two_bit_hashes(symbols, width, original_hash=passages.window_hashes):
        return original_hash(symbols, width) >> np.uint64(62)

    monkeypatch.setattr(passages, "window_hashes", two_bit_hashes)
    monkeypatch.setattr(substring_dedup, "window_hashes", two_bit_hashes)
    documents = [
        (n, replace_random_words(generate_text(1, 60), n, 8)) for n in range(8)
    ]

    assert collect_sorted_rows(
        remove_repeated_bytes(table(spark, documents), 20)
    ) == sorted_rows(expected_byte_dedup(documents, 20))
    assert collect_sorted_rows(
        remove_repeated_words(table(spark, documents), 4)
    ) == sorted_rows(expected_word_dedup(documents, 4))


def test_matches_do_not_cross_documents_and_texts_are_shuffled_once(spark):
    result = remove_repeated_bytes(
        table(spark, enumerate(["..ab", "cd..", "abcd", "xabcd", "abcdx"])), 4
    )

    assert sorted((row.doc_id, row.kept_text) for row in result.collect()) == [
        *enumerate(["..ab", "cd..", "abcd", "x", "x"])
    ]
    assert physical_plan(result).count(") ReusedExchange") == 2


def test_drops_partial_utf8_characters_and_preserves_conflicting_columns(spark):
    # The removed span includes the last byte of "é" and the first of "ñ". The leftover bytes would decode as "ñ".
    documents = [(1, "©--middle--ö"), (2, "<é--middle--ñ>"), (3, None)]
    docs = table(spark, documents, kept_text=["a", "b", "c"], group=[1, 2, 3])

    result = strip_repeated_bytes(docs, 12)

    assert result.columns == docs.columns
    assert sorted_rows(result.collect()) == [
        (1, "©--middle--ö", "a", 1),
        (2, "<>", "b", 2),
        (3, None, "c", 3),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_overwrites_conflicting_passthrough_columns_and_handles_empty_input(
    spark, remove
):
    docs = table(spark, [(None, "a"), (None, None)], N_REMOVED=["x", "y"], group=[7, 8])

    result = remove(docs, keep=docs.columns)

    assert sorted_rows(result.select("text", "group", "n_removed").collect()) == [
        ("a", 7, 0),
        (None, 8, 0),
    ]
    assert remove(table(spark, [])).collect() == []
