"""Tests for the built-in jobs and the corpus pipeline on realistic, edge-case and empty tables."""

import hashlib
import zlib

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    sorted_rows,
    replace_random_words,
    expected_byte_dedup,
    expected_word_dedup,
    edge_case_documents,
    table,
    words,
)
from tillwatch.llm import jobs, jobs_sql, packing
from tillwatch.storage import materialize

PIECE_COLUMNS = "doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset"
EXPECTED_COLUMNS = {
    jobs.document_languages: "doc_id, held_out boolean, lang_pred string, score double, rejected boolean",
    jobs.quality_grades: "doc_id, expected_grade double, tail_probability double, kept boolean",
    jobs.quality_verdicts: "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, "
    "base_failed boolean, kept boolean, probability double",
    jobs.balanced_shards: "doc_id, size, text_crc32, law string, shard int, slot, grown_shard int",
    jobs.packed_pieces: PIECE_COLUMNS,
    jobs.near_duplicate_groups: "doc_id, n_shingles, component_id, kept boolean",
    jobs.repeated_bytes: "doc_id, n_bytes, n_removed, n_spans, kept_sha256 string",
    jobs.byte_pair_round_trip: "doc_id, n_tokens, ids_sha256 string, decoded_sha256 string",
    jobs.nearest_neighbours: "query_id, rank int, vec_id, score double",
    jobs.repeated_words: "doc_id, n_words, n_removed, kept_sha256 string",
    corpus_pipeline.run: f"{PIECE_COLUMNS}, ids binary",
}
REFERENCE_QUERIES = {
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_words: jobs_sql.WORDS_LEFT_PER_DOCUMENT,
}


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, job
):
    result = job(spark, empty_corpus)

    assert (
        ", ".join(
            f"{name} {dtype}".removesuffix(" bigint") for name, dtype in result.dtypes
        )
        == EXPECTED_COLUMNS[job]
    )
    assert result.collect() == []


@pytest.mark.parametrize(
    "job", list(EXPECTED_COLUMNS)[:-1], ids=lambda job: job.__name__
)
def test_job_handles_edge_case_rows_and_conflicting_columns(spark, odd_corpus, job):
    result = job(spark, odd_corpus)

    if job is jobs.nearest_neighbours:
        assert result.collect() == [(0, 1, 1, 4.0)]
    else:
        rows = (
            result.filter("start = 0").collect()
            if job is jobs.packed_pieces
            else result.collect()
        )
        expected_ids = (
            jobs.read_table(spark, odd_corpus, "documents").select("doc_id").collect()
        )
        assert sorted_rows(row[:1] for row in rows) == sorted_rows(expected_ids)


def test_passage_dedup_matches_brute_force_on_sample(
    spark, sample_dir, sample_documents
):
    expected_byte_rows = [
        (*counts, len(spans), sha256_hex(kept_bytes))
        for *counts, spans, kept_bytes in expected_byte_dedup(sample_documents, 50)
    ]
    expected_word_rows = [
        (*counts, sha256_hex(kept_text.encode()))
        for *counts, _, kept_text in expected_word_dedup(sample_documents, 50)
    ]

    assert sorted_rows(jobs.repeated_bytes(spark, sample_dir).collect()) == sorted_rows(
        expected_byte_rows
    )
    assert sorted_rows(jobs.repeated_words(spark, sample_dir).collect()) == sorted_rows(
        expected_word_rows
    )


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    result = job(spark, sample_dir)

    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REFERENCE_QUERIES[job])
        assert result.columns == expected.columns and sorted_rows(
            result.collect()
        ) == sorted_rows(expected.fetchall())


def test_checksums_cover_full_text(spark, tmp_path):
    table(spark, [(1, "Hello world"), (2, None), (3, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    round_trip = sorted(jobs.byte_pair_round_trip(spark, str(tmp_path)).collect())
    manifest = sorted(jobs.balanced_shards(spark, str(tmp_path)).collect())

    assert round_trip[:2] == [
        (1, 2, sha256_hex(b"15496 995"), sha256_hex(b"Hello world")),
        (2, 0, sha256_hex(b""), sha256_hex(b"")),
    ]
    assert [row[1:4] for row in manifest[1:]] == [
        (8, 0, "bytes"),
        (10, zlib.crc32("é".encode()), "bytes"),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_preserves_columns_of_edge_case_documents(
    spark, odd_corpus, name, stage
):
    docs = jobs.read_table(spark, odd_corpus, "documents")

    result = stage(spark, docs, odd_corpus)

    rows = result.collect()
    assert result.dtypes == docs.dtypes and {row[4:] for row in rows} == {
        tuple(docs.columns[4:])
    }
    assert any(row.text is None for row in rows) == name.endswith("dedup")


def test_each_stage_removes_its_injected_defects(spark, sample_dir, sample_documents):
    labels = {
        row.doc_id: row[1:]
        for row in jobs.read_table(spark, sample_dir, "labels").collect()
    }
    unmodified_ids = {
        row[0]
        for row in expected_byte_dedup(sample_documents, 50)
        if row[2] == 0 and row[1] > 1500
    }
    clean_texts = [
        text
        for doc_id, text in sorted(sample_documents)
        if labels.get(doc_id) == (1, 0) and doc_id in unmodified_ids
    ][:20]
    passage = " ".join(words(clean_texts[3])[:60])
    # Synthetic defects: junk, toxic text, an exact duplicate, a near duplicate and a repeated passage.
    injected = {
        100: "### ".join(words(clean_texts[0])),
        101: " ".join(
            f"{word} idiot scum moron" if n % 40 == 0 else word
            for n, word in enumerate(words(clean_texts[0]))
        ),
        102: clean_texts[1],
        103: replace_random_words(clean_texts[2], 1, 2),
        104: f"{clean_texts.pop()}|{passage}",
    }
    clean_texts[3] = f"{passage} {' '.join(words(clean_texts[3])[60:])}"
    docs = table(spark, [*enumerate(clean_texts), *injected.items()])
    stage_outputs = []

    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir), name)
        stage_outputs.append(docs.collect())

    remaining_ids = [
        {row.doc_id for row in rows} & set(injected) for rows in stage_outputs
    ]
    assert remaining_ids == [{101, 102, 103, 104}, {102, 103, 104}, {104}, {104}, {104}]
    assert dict(stage_outputs[3]) == {
        **dict(enumerate(clean_texts)),
        104: injected[104].removesuffix(passage),
    }


def test_pipeline_packs_only_retained_documents(spark, odd_corpus):
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, odd_corpus).collect()
    }

    short_ids = {
        doc_id
        for doc_id, text in edge_case_documents()
        if doc_id and len(words(text)) < 20
    }
    assert {-5, 20, 21, 22, 23} <= packed_ids and not packed_ids & {
        *short_ids,
        6,
        9,
        10,
    }


def test_packing_stage_uses_small_arrow_batches(spark, monkeypatch):
    def split_with_size_check(
        batches, *args, original_split=packing.portions, **kwargs
    ):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes.")
            yield from original_split([batch], *args, **kwargs)

    monkeypatch.setattr(packing, "portions", split_with_size_check)
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "rpad('the', 4000, ' ') AS text"
    )

    assert corpus_pipeline.pack(spark, docs, "").count() == 2000
