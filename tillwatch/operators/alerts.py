"""Analyst reports on scored and flagged transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, count_if, desc, desc_nulls_last, lit

from tillwatch.functions.scores import (
    ALERT_THRESHOLD,
    is_flagged,
    is_scored,
    prediction,
    total_amount,
)
from tillwatch.functions.transactions import is_fraud, label
from tillwatch.operators.ordering import top_per_group
from tillwatch.operators.reshape import union_by_name
from tillwatch.schema import ALERT_FIELDS, EVENT_TIME

# Default row limits for analyst reports.
SAMPLE_SIZE = 10
PAGE_SIZE = 20


def to_alerts(
    scores_df: DataFrame, keep: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Filter a batch or streaming DataFrame to flagged rows, selecting the ``keep`` columns, then the alert fields."""
    return scores_df.filter(is_flagged(threshold)).select(*keep, *ALERT_FIELDS)


def select_inspection_columns(
    scores_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns needed to review a score against the true label."""
    outcome_columns = [
        label().alias("label"),
        "probability",
        prediction().alias("prediction"),
    ]
    return scores_df.select(*keep, "trans_num", "merchant", "amt", *outcome_columns)


def get_earliest_samples(
    score_log_df: DataFrame, limit: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each model's earliest logged rows of each ``kind``: ``scored`` and ``flagged``."""
    samples_df = union_by_name(
        top_per_group(
            score_log_df.filter(condition), ["model"], [asc("score_id")], limit
        ).withColumn("kind", lit(kind))
        for kind, condition in {"scored": is_scored(), "flagged": is_flagged()}.items()
    )
    return select_inspection_columns(samples_df, keep=["kind", "score_id", "model"])


def get_latest_alerts_by_model(
    score_log_df: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each model's latest alerts by transaction time, with its total alert count."""
    alerts_df = to_alerts(score_log_df, keep=["model", "score_id"])
    latest_df = top_per_group(
        alerts_df, ["model"], [desc_nulls_last(EVENT_TIME), asc("score_id")], limit
    )
    totals_df = alerts_df.groupBy("model").agg(count("*").alias("n_alerts"))
    return latest_df.join(totals_df, "model").select(
        "model", "position", "score_id", *ALERT_FIELDS, "n_alerts"
    )


def get_top_alert_merchants(
    score_log_df: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return each model's top merchants by alert count, with confirmed fraud counts and flagged amounts."""
    aggregations = {
        "n_scored": count("*"),
        "n_alerts": count_if(is_flagged()),
        "n_confirmed": count_if(is_flagged() & is_fraud()),
        "alert_amt": total_amount(is_flagged()),
    }
    merchants_df = (
        score_log_df.filter(is_scored() & col("merchant").isNotNull())
        .groupBy("model", "merchant")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(col("n_alerts") > 0)
    )
    top_merchants_df = top_per_group(
        merchants_df, ["model"], [desc("n_alerts"), asc("merchant")], limit
    )
    return top_merchants_df.select("model", "position", "merchant", *aggregations)
