"""Model evaluation on labelled transactions. All AUC values are exact."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, bround, col, desc, lit, struct

from tillwatch.functions.scores import (
    AUC_DECIMALS,
    CONFUSION_CELLS,
    RATIO_DECIMALS,
    RATIO_METRICS,
    is_flagged,
    ratio_metrics,
)
from tillwatch.functions.transactions import is_labelled
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.alerts import SAMPLE_SIZE, select_inspection_columns
from tillwatch.operators.curves import curve_metrics, exact_curve
from tillwatch.schema import Fields
from tillwatch.session import create_small_dataframe
from tillwatch.storage import materialize

_METRIC_FIELDS = {
    **dict.fromkeys(["n_rows", "n_fraud", *CONFUSION_CELLS], "bigint"),
    "roc_auc": "double",
    "pr_auc": "double",
}


def evaluate_model(model: FraudModel, df: DataFrame) -> Row:
    """Compute the confusion matrix, ROC AUC and PR AUC on the labelled, scorable rows of ``df``.

    If the model was just trained on ``df``, its materialized examples are scored to avoid re-reading and re-encoding.
    """
    examples_df = model.examples_of(df)
    scored_df = (
        model.raw_scores(df.filter(is_labelled()))
        if examples_df is None
        else model.score_examples(examples_df)
    )
    return _aggregate_metrics(scored_df).select(*_METRIC_FIELDS).first()


def evaluate_by_condition(
    model: FraudModel, df: DataFrame, condition: Column
) -> list[Row]:
    """Compute ``evaluate_model`` metrics for rows where ``condition`` is true and where it is false, in one scan."""
    scored_df = model.raw_scores(df.filter(is_labelled()).withColumn("part", condition))
    metrics_df = curve_metrics(exact_curve(scored_df, ["part"]), ["part"])
    metrics_by_group = dict(
        metrics_df.select("part", struct(*_METRIC_FIELDS)).collect()
    )
    empty_metrics = Row(
        **{
            name: 0 if data_type == "bigint" else None
            for name, data_type in _METRIC_FIELDS.items()
        }
    )
    return [metrics_by_group.get(group, empty_metrics) for group in (True, False)]


def metrics_table(
    spark: SparkSession, results: Mapping[tuple, Row], key_fields: Fields
) -> DataFrame:
    """Build a DataFrame from ``evaluate_model`` results keyed by values of the ``key_fields`` columns."""
    return create_small_dataframe(
        spark,
        [(*key, *metrics) for key, metrics in results.items()],
        {**key_fields, **_METRIC_FIELDS},
    )


def metrics_by_model(spark: SparkSession, results: Mapping[str, Row]) -> DataFrame:
    """Build a ``metrics_table`` keyed by model name."""
    return metrics_table(
        spark,
        {(name,): metrics for name, metrics in results.items()},
        {"model": "string"},
    )


def comparison_report(spark: SparkSession, results: Mapping[str, Row]) -> DataFrame:
    """Return one row of rounded metrics per model, marking the best by ROC AUC and breaking ties by name."""
    report_df = metrics_by_model(spark, results).select(
        "model", *_report_columns("roc_auc")
    )
    best_name = report_df.orderBy(desc("roc_auc"), "model").first().model
    return report_df.withColumn("is_best", col("model") == best_name)


def score_holdout(model: FraudModel, test_df: DataFrame) -> DataFrame:
    """Score the labelled, scorable rows of ``test_df`` and materialize the result for reuse."""
    scored_df = model.score(test_df.filter(is_labelled()))
    return materialize(
        scored_df.select("trans_num", "merchant", "amt", "is_fraud", "probability"),
        "holdout",
    )


def holdout_report(scored_df: DataFrame) -> DataFrame:
    """Return one row of rounded metrics, including ROC AUC and PR AUC."""
    return _aggregate_metrics(scored_df).select(*_report_columns("roc_auc", "pr_auc"))


def show_samples(scored_df: DataFrame, n_rows: int = SAMPLE_SIZE) -> None:
    """Print the first scored rows and the first flagged rows, ordered by transaction number, for manual inspection."""
    for df in (scored_df, scored_df.filter(is_flagged())):
        select_inspection_columns(df).orderBy(asc_nulls_last("trans_num")).limit(
            n_rows
        ).show(n_rows, truncate=False)


def _aggregate_metrics(scored_df: DataFrame) -> DataFrame:
    """Aggregate all scores into a single row of metrics, even if the input is empty."""
    return curve_metrics(
        exact_curve(scored_df.withColumn("group", lit(0)), ["group"]), keys=[]
    )


def _report_columns(*auc_columns: str) -> list[Column | str]:
    rounded_aucs = [bround(name, AUC_DECIMALS).alias(name) for name in auc_columns]
    return [
        "n_rows",
        "n_fraud",
        *CONFUSION_CELLS,
        *rounded_aucs,
        *ratio_metrics(*RATIO_METRICS, decimals=RATIO_DECIMALS),
    ]
