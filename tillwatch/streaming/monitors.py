"""Streaming jobs that maintain data quality and model scoring metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillwatch.functions.scores import (
    confusion_counts,
    is_flagged,
    is_scored,
    ratio_metrics,
    total_amount,
)
from tillwatch.functions.transactions import (
    is_labelled,
    transaction_date,
    transaction_month,
)
from tillwatch.models.features import FULL
from tillwatch.schema import EVENT_TIME
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.sinks import (
    upsert_totals,
    write_snapshots,
    write_batch_summaries,
)

# Kept low because each state partition adds a commit per micro-batch and the state is only one row per model.
METRIC_STATE_PARTITIONS = 2


def build_delivery_monitor(
    feed_df: DataFrame, known_merchants_df: DataFrame, table: str
) -> StreamJob:
    """Build a job that records data quality metrics for each delivery of a feed.

    ``known_merchants_df`` has one row per ``merchant`` and may be of any size. Each micro-batch is
    pre-aggregated by merchant, so high-volume merchants do not skew the join.
    """
    lookup_df = known_merchants_df.select("merchant", lit(True).alias("is_known"))
    is_unseen = col("merchant").isNotNull() & col("is_known").isNull()

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        merchant_stats_df = batch_df.groupBy("batch_no", "merchant").agg(
            count("*").alias("n_rows"),
            count_if(~FULL.is_scorable()).alias("n_unscorable"),
            count_if(~is_labelled()).alias("n_unlabelled"),
            F.min(EVENT_TIME).alias("earliest"),
            F.max(EVENT_TIME).alias("latest"),
        )
        joined_df = merchant_stats_df.join(lookup_df, "merchant", "left")
        return _aggregate_by_delivery(
            joined_df.withColumn(
                "n_unseen_merchant", when(is_unseen, col("n_rows")).otherwise(0)
            )
        )

    job = write_batch_summaries(feed_df, table, summarize_batch)
    # Re-aggregate on read: without atomic directory renames, a delivery can span two micro-batches.
    return replace(job, read_output=lambda: _aggregate_by_delivery(job.read_output()))


def running_metrics(scores: DataFrame, table: str) -> StreamJob:
    """Build a job that maintains each model's cumulative alert count, confusion matrix, precision and recall.

    Counts are held in Spark's state store. Each micro-batch is partially aggregated before the shuffle.
    """
    count_exprs = [
        count("*").alias("n_rows"),
        count_if(is_flagged()).alias("n_alerts"),
        *confusion_counts(),
    ]
    metrics_df = (
        scores.groupBy("model")
        .agg(*count_exprs)
        .select("*", *ratio_metrics("precision", "recall"))
    )
    settings = {"spark.sql.shuffle.partitions": str(METRIC_STATE_PARTITIONS)}
    return replace(write_snapshots(metrics_df, table), settings=settings)


def daily_alert_totals(scores: DataFrame, table: str) -> StreamJob:
    """Build a job that totals scored rows, alerts and flagged amounts by model, date and merchant category.

    Arbitrarily late data must count towards its transaction date, which rules out a watermark. Totals
    are kept in the output table, partitioned by month, instead of the state store.
    """

    def summarize_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter(is_scored() & col(EVENT_TIME).isNotNull())
            .groupBy(
                "model",
                transaction_date().alias("txn_date"),
                "category",
                transaction_month().alias("month"),
            )
            .agg(
                count("*").alias("n_scored"),
                count_if(is_flagged()).alias("n_alerts"),
                total_amount(is_flagged()).alias("alert_amt"),
            )
        )

    job = upsert_totals(
        scores,
        table,
        summarize_batch,
        ["model", "txn_date", "category", "month"],
        partition="month",
    )
    return replace(job, read_output=lambda: job.read_output().drop("month"))


def _aggregate_by_delivery(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("batch_no").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_unscorable", "n_unlabelled", "n_unseen_merchant")
        ),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
