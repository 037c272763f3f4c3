"""Predefined corpus jobs. Each takes a Spark session and a data directory and processes its entire input table.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic) for a subset of
them, and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. The jobs output hashes instead of texts and
token ids, so that two runs can be compared cheaply. The underlying operators return the full data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, zeroifnull

from tillwatch.llm import byte_pairs
from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.neighbours import build_index, search_index
from tillwatch.llm.packing import pack_sequences, explode_sequence_pieces
from tillwatch.llm.quality_classifier import (
    OrdinalModel,
    fit_ordinal_model,
    grade_documents,
    grades_from_labels,
)
from tillwatch.llm.quality_rules import (
    QualityModel,
    apply_quality_rules,
    fit_quality_model,
)
from tillwatch.llm.sharding import assign_shards, record_size
from tillwatch.llm.substring_dedup import remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.vocabulary import WordTokenizer, resolve_tokenizer_path
from tillwatch.sources.tables import repartition_if_needed

N_SHARDS = 24

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that expensive per-text work uses all cores even for a single file."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel | None:
    """Train the junk classifier on the labelled documents."""
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_grading_model(spark: SparkSession, data_dir: str) -> OrdinalModel | None:
    """Train the ordinal classifier (junk, toxic, clean) on the labelled documents."""
    grades = grades_from_labels(read_table(spark, data_dir, "labels"))
    return fit_ordinal_model(read_table(spark, data_dir, "documents"), grades)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens, using the word-level vocabulary."""
    return pack_sequences(
        docs,
        WordTokenizer(resolve_tokenizer_path(PACKING_VOCABULARY)),
        END_OF_DOCUMENT_ID,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    return identify_languages(
        docs,
        fit_language_model(docs.filter(~col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk < toxic < clean) and whether it is likely to be clean."""
    return grade_documents(
        read_table(spark, data_dir, "documents"), train_grading_model(spark, data_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the rules and junk classifier."""
    return apply_quality_rules(
        read_repartitioned_documents(spark, data_dir),
        train_quality_model(spark, data_dir),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (five-word shingles, Jaccard threshold 0.75) and flag the document kept from each group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document. Return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document. Return counts and a hash of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding, ranked by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0),
        N_NEIGHBOURS,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards balanced by bytes, with each document's size, checksum, shard and slot."""
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(entries, N_SHARDS, size=col("size"))
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return explode_sequence_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded bytes."""
    codec = byte_pairs.BytePairCodec.load(resolve_tokenizer_path(BYTE_PAIR_RANKS))
    encoded = byte_pairs.encode(read_repartitioned_documents(spark, data_dir), codec)
    return byte_pairs.decode(encoded, codec, keep=["doc_id", "ids"]).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
