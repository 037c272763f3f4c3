"""End-to-end pipeline: CSV ingestion, model training, reporting and a streaming replay that generates alerts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tillwatch.functions.transactions import TEST, TRAIN, is_labelled
from tillwatch.models.candidates import BOOSTED_SMALL, FOREST_FULL
from tillwatch.models.evaluation import (
    comparison_report,
    holdout_report,
    evaluate_model,
    score_holdout,
    show_samples,
)
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.training import train_each
from tillwatch.operators.alerts import to_alerts
from tillwatch.operators.preparation import (
    class_balance,
    clean_transactions,
    filter_split,
    prepare_transactions,
)
from tillwatch.session import create_small_dataframe, run_concurrently
from tillwatch.sources.csv_files import read_feed_files, read_source_files
from tillwatch.sources.ordered_export import export_in_time_order
from tillwatch.storage import make_folder, temporary_folder, write_table
from tillwatch.streaming.alerts import (
    build_file_alert_job,
    get_latest_alerts,
    register_alerts,
    sum_traffic_metrics,
)
from tillwatch.streaming.deliveries import replay_files

# Defaults for the export file size (about 100 MB) and the number of files per micro-batch.
ROWS_PER_FILE = 500_000
FILES_PER_TRIGGER = 64

_SUMMARY_FIELDS = {
    "n_kept": "bigint",
    "n_train": "bigint",
    "n_test": "bigint",
    "train_fraud_pct": "double",
    "test_fraud_pct": "double",
    "best_model": "string",
    "roc_auc": "double",
    "pr_auc": "double",
    "n_streamed": "bigint",
    "n_scored": "bigint",
    "n_alerts": "bigint",
    "n_batch_alerts": "bigint",
}


def ingest(spark: SparkSession, sources: Sequence[str], table: str) -> DataFrame:
    """Overwrite ``table`` with the cleaned, well-formed records from the CSV files under ``sources``."""
    return write_table(clean_transactions(read_source_files(spark, sources)), table)


def write_train_test_splits(cleaned_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``side=train`` and ``side=test`` partitions of ``folder`` in one pass and return both."""
    return write_table(prepare_transactions(cleaned_df), folder, partition_by=["side"])


def run_workflow(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    n_files: int | None = None,
    files_per_step: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Run the full pipeline on the CSV files under ``sources`` and return a one-row summary.

    Each run overwrites these directories under ``output``:

    * ``cleaned`` and ``prepared``: the transactions before and after the train/test split;
    * ``models/<name>``: the three candidate models;
    * ``test_files``: the test split as ``n_files`` time-ordered CSV files, moved to its ``streamed`` subdirectory;
    * ``alerts``: alerts from streaming those files through ``FOREST_FULL``, also registered as ``fraud_alerts``;
    * ``reports/<name>``: ``class_balance``, ``model_comparison``, ``holdout``, ``newest_alerts``, ``summary``.
    """
    prepared_df = write_train_test_splits(
        ingest(spark, sources, f"{output}/cleaned"), f"{output}/prepared"
    )
    train_df = filter_split(prepared_df, TRAIN)
    test_df = filter_split(prepared_df, TEST)
    split_stats = {
        row.side: row
        for row in _write_report(
            output, "class_balance", class_balance(prepared_df)
        ).collect()
    }

    n_files = n_files or max(1, math.ceil(split_stats[TEST].n_rows / ROWS_PER_FILE))
    summary = {
        "n_kept": split_stats[TRAIN].n_rows + split_stats[TEST].n_rows,
        "n_train": split_stats[TRAIN].n_rows,
        "n_test": split_stats[TEST].n_rows,
        "train_fraud_pct": split_stats[TRAIN].fraud_pct,
        "test_fraud_pct": split_stats[TEST].fraud_pct,
    }

    def evaluate_on_test_split(name: str, model: FraudModel) -> None:
        if name == BOOSTED_SMALL.name:
            summary.update(_report_holdout_auc(model, test_df, output))
        elif name == FOREST_FULL.name:
            export_in_time_order(
                test_df, f"{output}/test_files", n_files, split_stats[TEST].n_rows
            )
            summary.update(
                _replay_and_compare_alerts(spark, model, output, files_per_step)
            )

    def evaluate_and_save(name: str, model: FraudModel) -> Row:
        train_metrics, *_ = run_concurrently(
            spark,
            lambda: evaluate_model(model, train_df.filter(is_labelled())),
            lambda: model.save(f"{output}/models/{name}"),
            lambda: evaluate_on_test_split(name, model),
        )
        return train_metrics

    comparison_df = _write_report(
        output,
        "model_comparison",
        comparison_report(spark, train_each(train_df, evaluate_and_save)),
    )
    summary["best_model"] = comparison_df.filter("is_best").first().model
    row = [summary[name] for name in _SUMMARY_FIELDS]
    return _write_report(
        output, "summary", create_small_dataframe(spark, [row], _SUMMARY_FIELDS)
    )


def _write_report(output: str, name: str, df: DataFrame) -> DataFrame:
    return write_table(df, f"{output}/reports/{name}")


def _report_holdout_auc(
    model: FraudModel, test: DataFrame, output: str
) -> dict[str, float | None]:
    scored_df = score_holdout(model, test)
    show_samples(scored_df)
    return (
        _write_report(output, "holdout", holdout_report(scored_df))
        .select("roc_auc", "pr_auc")
        .first()
        .asDict()
    )


def _replay_and_compare_alerts(
    spark: SparkSession, model: FraudModel, output: str, files_per_step: int
) -> dict[str, int]:
    """Replay the exported files in time order and return traffic metrics with streaming and batch alert counts.

    The stream appends to a per-run staging table, whose contents overwrite ``alerts`` once the replay completes.
    """
    export_dir = f"{output}/test_files"
    input_dir = f"{output}/test_files/streamed"
    make_folder(spark, input_dir)
    with temporary_folder(spark, "rehearsal") as staging_table:
        job = build_file_alert_job(
            spark, model, input_dir, staging_table, files_per_step, exported=True
        )
        traffic_metrics = sum_traffic_metrics(
            replay_files(job, export_dir, input_dir, files_per_step)
        )
        alerts_df = register_alerts(write_table(job.read_output(), f"{output}/alerts"))
    _write_report(output, "newest_alerts", get_latest_alerts(spark))
    batch_alerts_df = to_alerts(
        model.score(read_feed_files(spark, input_dir, exported=True))
    )
    return {
        **traffic_metrics,
        "n_alerts": alerts_df.count(),
        "n_batch_alerts": batch_alerts_df.count(),
    }
