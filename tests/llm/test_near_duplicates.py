"""Tests for min-max hashing and connected components against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    sorted_rows,
    brute_force_components,
    replace_random_words,
    edge_case_documents,
    generate_text,
    shingles,
    table,
)
from tillwatch.llm import jobs, near_duplicates
from tillwatch.llm.components import connected_components
from tillwatch.llm.near_duplicates import (
    MinMaxHashing,
    find_near_duplicates,
    remove_near_duplicates,
)
from tillwatch.storage import materialize


def numbered(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def expected_rows(documents):
    components = brute_force_components(documents)
    return sorted_rows(
        (
            doc_id,
            len(shingles(text)),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, text in documents
    )


def test_groups_match_brute_force_on_sample(spark, sample_dir, sample_documents):
    assert sorted_rows(
        jobs.near_duplicate_groups(spark, sample_dir).collect()
    ) == expected_rows(sample_documents)


def test_chains_clusters_and_borderline_pairs_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("tillwatch.llm.frames.MAX_BROADCAST_IDS", 0)
    rng = random.Random(2)
    texts = [numbered(1000 + 10 * step, 1100 + 10 * step) for step in range(20)]
    texts += [
        replace_random_words(generate_text(50, 120), seed, rng.randint(2, 4))
        for seed in range(120)
    ]
    texts += [numbered(0, 104), numbered(0, 79), numbered(200, 304), numbered(200, 278)]
    texts += [
        "Two  Words",
        "two\twords",
        "two words more",
        "É",
        "é",
        *["a b c d e f"] * 80,
    ]
    rng.shuffle(texts)
    documents = edge_case_documents() + list(enumerate(texts, 100))

    assert sorted_rows(
        find_near_duplicates(table(spark, documents)).collect()
    ) == expected_rows(documents)


def test_skewed_boilerplate_and_near_duplicates_avoid_pair_explosion(
    spark, monkeypatch
):
    texts = [
        f"{numbered(0, 84)} {numbered(1000 * n, 1000 * n + 20)}" for n in range(1, 601)
    ]
    texts += [
        replace_random_words(generate_text(1, 200), seed, 1) for seed in range(600)
    ]
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)

    assert (
        find_near_duplicates(table(spark, enumerate(texts))).filter("kept").count()
        == 601
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashing = MinMaxHashing(n_bands=1000)
    values = np.arange(1000, dtype=np.uint64)

    left_signature, right_signature = hashing.signatures([values[:800], values[200:]])

    assert (left_signature == right_signature).mean(axis=0) == pytest.approx(
        [0.6, 0.6], abs=0.04
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    documents = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    docs = table(spark, documents, kept=["x"] * 7, count=[1] * 7)

    result = remove_near_duplicates(docs)

    assert result.columns == docs.columns
    assert sorted_rows(result.collect()) == sorted_rows(
        (*document, "x", 1) for document in [documents[0], *documents[3:]]
    )


def test_connected_components_converges_quickly_on_long_shuffled_chain(spark):
    nodes = random.Random(3).sample(range(200), 200)
    checkpoints = []
    edges = spark.createDataFrame(
        [sorted(pair) for pair in zip(nodes, nodes[1:])], "low long, high long"
    )

    def checkpoint(df):
        checkpoints.append(materialize(df, "links"))
        return checkpoints[-1]

    assert sorted(connected_components(edges, checkpoint).collect()) == [
        (node, 0) for node in range(1, 200)
    ]
    assert len(checkpoints) < 12


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinMaxHashing(threshold=Fraction(0))
