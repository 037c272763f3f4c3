"""Pipeline from raw documents to packed training sequences: two quality filters, two deduplication stages, packing.

Each stage takes a SparkSession, the previous stage's output, and the data directory, whose labelled documents are
used to train the filters. Every stage except the last preserves its input columns, regardless of their names. All
stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm import jobs
from tillwatch.llm.frames import small_arrow_batches
from tillwatch.llm.near_duplicates import remove_near_duplicates
from tillwatch.llm.packing import explode_sequence_pieces
from tillwatch.llm.quality_classifier import filter_by_grade
from tillwatch.llm.quality_rules import filter_by_quality_rules
from tillwatch.llm.suffix_dedup import strip_repeated_bytes
from tillwatch.storage import materialize, temporary_folder, write_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those the quality model rejects. Rows are evaluated independently."""
    return filter_by_quality_rules(docs, jobs.train_quality_model(spark, sf_dir))


def drop_low_grades(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no words or are more likely toxic or junk than clean. Rows are evaluated independently."""
    return filter_by_grade(docs, jobs.train_grading_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id or no words are kept."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte window that also occurs in a document with a smaller id, and update ``n_chars``.

    No rows are dropped, even if their text becomes empty. Null texts stay null.
    """
    deduped_df = strip_repeated_bytes(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece in a training sequence, with its token ids. Null text is treated as empty.

    The result is materialized here using small Arrow batches, because earlier stages leave little off-heap memory.
    """
    with small_arrow_batches(spark):
        return materialize(
            explode_sequence_pieces(jobs.build_training_sequences(docs)), "packing"
        )


STAGES = [
    ("quality_rules", drop_junk),
    ("quality_classifier", drop_low_grades),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor only requires
    recomputing part of one stage. Intermediate outputs are deleted when the run ends.
    """
    docs = jobs.read_repartitioned_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with temporary_folder(spark, "corpus-stages") as staging_dir:
        for name, stage in cleaning_stages:
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return last_stage(spark, docs, sf_dir)
