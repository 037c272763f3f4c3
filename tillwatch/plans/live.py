"""Jobs that replay recorded traffic through streaming queries and return their output tables."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.scores import is_flagged, prediction
from tillwatch.models.candidates import BOOSTED_SMALL, FOREST_FULL
from tillwatch.models.features import FULL, Encoder
from tillwatch.models.training import train_each
from tillwatch.operators.alerts import to_alerts
from tillwatch.plans.inputs import (
    feed_backlog,
    queue_feed_deliveries,
    train_rows,
    train_on_history,
    save_temp_model,
)
from tillwatch.schema import ALERT_FIELDS, EVENT_TIME
from tillwatch.session import create_small_dataframe
from tillwatch.sources.line_archive import restore_files
from tillwatch.sources.tables import (
    FEED,
    FEED_ARCHIVE,
    SCORE_LOG,
    load_table,
    repartition_if_needed,
)
from tillwatch.storage import (
    make_unique_path,
    materialize,
    move,
    list_partition_values,
    temporary_folder,
)
from tillwatch.streaming import monitors
from tillwatch.streaming.alerts import (
    ALERT_VIEW,
    LiveAlertView,
    build_file_alert_job,
    get_latest_alerts,
    build_alert_job,
    register_alerts,
    sum_traffic_metrics,
)
from tillwatch.streaming.deliveries import (
    DeliveryQueue,
    assign_delivery_numbers,
    queue_deliveries,
)
from tillwatch.streaming.scoring import build_feed_alert_job, build_feed_score_job
from tillwatch.streaming.service import AlertService, request_stop
from tillwatch.streaming.sinks import append_rows

# Feed jobs are stopped after this delivery and restarted to process the rest.
LAST_DELIVERY_BEFORE_RESTART = 6

# Number of deliveries used to replay the score log and the alert service's input files.
N_DELIVERIES = 4

_ALERT_TOTALS_SQL = (
    f"SELECT count(*), coalesce(sum(amt), 0), max({EVENT_TIME}) FROM {ALERT_VIEW}"
)
_POLL_FIELDS = {
    "poll_no": "int",
    "running": "boolean",
    "n_alerts": "bigint",
    "alert_amt": "double",
    "newest_alert": "timestamp_ntz",
}
_SNAPSHOT_FIELDS = {
    "look_no": "int",
    "batch_no": "int",
    "n_received": "bigint",
    "n_scored": "bigint",
    "n_alerts": "bigint",
    "newest_alert": "timestamp_ntz",
    "n_batch_alerts": "bigint",
}


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's CSV files with the full-feature random forest and return the ``fraud_alerts`` table."""
    model = train_on_history(spark, data_dir, FOREST_FULL)
    with feed_backlog(spark, data_dir) as input_dir:
        job = build_file_alert_job(
            spark, model, input_dir, make_unique_path(spark, "alerts")
        )
        job.run_to_end()
    return register_alerts(job.read_output())


def review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream to completion, then query ``fraud_alerts`` for the 20 latest alerts and the total."""
    stream_fraud_alerts(spark, data_dir)
    return get_latest_alerts(spark)


def live_alert_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert service while the feed's files arrive, then request a graceful shutdown.

    Returns one row per poll of ``fraud_alerts``: one after each delivery of files while the service is
    running, and a final one after it has stopped.
    """
    forest_path = save_temp_model(spark, train_on_history(spark, data_dir, FOREST_FULL))
    table_path = make_unique_path(spark, "alerts")
    archive_df = load_table(spark, data_dir, FEED_ARCHIVE)
    delivery_col = assign_delivery_numbers(
        archive_df.select("file_id").distinct(), "file_id", N_DELIVERIES
    )
    polls = []

    def poll_alerts(service: AlertService) -> None:
        polls.append(
            (len(polls) + 1, service.is_running, *spark.sql(_ALERT_TOTALS_SQL).first())
        )

    with temporary_folder(spark, "feed-files") as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        restore_files(
            archive_df.select(delivery_col.alias("instalment"), "*"), staging_dir
        )
        with AlertService(spark, forest_path, input_dir, table_path) as service:
            for delivery_no in list_partition_values(spark, staging_dir, "instalment"):
                move(
                    spark,
                    f"{staging_dir}/instalment={delivery_no}",
                    f"{input_dir}/{delivery_no}",
                )
                service.catch_up()
                poll_alerts(service)
            request_stop(spark, table_path)
            service.serve_until_asked_to_stop()
            poll_alerts(service)
    return create_small_dataframe(spark, polls, _POLL_FIELDS)


def alerts_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot ``fraud_alerts`` with SQL during one uninterrupted stream, before the first delivery and after each.

    Each snapshot includes the cumulative received and scored row counts, and the batch alert count for the same rows.
    """
    model = train_on_history(spark, data_dir, FOREST_FULL)
    table_path = make_unique_path(spark, "alerts")
    flagged_df = model.score(load_table(spark, data_dir, FEED)).filter(is_flagged())
    batch_alert_counts = dict(flagged_df.groupBy("batch_no").count().collect())
    snapshots = []
    delivered_batches = []
    progress_by_batch = {}

    def take_snapshot(batch_no: int | None) -> None:
        n_alerts, _, latest_alert_time = spark.sql(_ALERT_TOTALS_SQL).first()
        n_expected = sum(
            batch_alert_counts.get(delivery_no, 0) for delivery_no in delivered_batches
        )
        snapshots.append(
            (
                len(snapshots),
                batch_no,
                *sum_traffic_metrics(progress_by_batch.values()).values(),
                n_alerts,
                latest_alert_time,
                n_expected,
            )
        )

    with queue_feed_deliveries(spark, data_dir) as queue:
        job = build_alert_job(model, queue.stream, table_path)
        view = LiveAlertView(job, table_path)
        query = job.start()
        try:
            take_snapshot(None)
            while (batch_no := queue.deliver_next(query)) is not None:
                view.go_live()
                delivered_batches.append(batch_no)
                progress_by_batch.update(
                    (progress.batchId, progress)
                    for progress in query.recentProgress
                    if progress.numInputRows
                )
                take_snapshot(batch_no)
        finally:
            query.stop()
    return create_small_dataframe(spark, snapshots, _SNAPSHOT_FIELDS)


def stream_alerts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts from the typed feed with a saved random forest, restarting the query partway through."""
    forest_path = save_temp_model(spark, train_on_history(spark, data_dir, FOREST_FULL))
    table_path = make_unique_path(spark, "alerts")
    with queue_feed_deliveries(spark, data_dir) as queue:
        queue.play(
            build_feed_alert_job(queue.stream, forest_path, table_path),
            through=LAST_DELIVERY_BEFORE_RESTART,
        )
        return queue.play(build_feed_alert_job(queue.stream, forest_path, table_path))


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the saved random forest, then resume with the saved boosted model into the same table."""
    train_df = train_rows(spark, data_dir)
    candidates = [FOREST_FULL, BOOSTED_SMALL]
    forest_path, boosted_path = train_each(
        train_df, lambda _, model: save_temp_model(spark, model), candidates
    ).values()
    table_path = make_unique_path(spark, "scores")
    with queue_feed_deliveries(spark, data_dir) as queue:
        forest_job = build_feed_score_job(
            queue.stream, forest_path, FOREST_FULL.name, table_path
        )
        queue.play(forest_job, through=LAST_DELIVERY_BEFORE_RESTART)
        return queue.play(
            build_feed_score_job(
                queue.stream, boosted_path, BOOSTED_SMALL.name, table_path
            )
        )


def stream_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with the boosted model in streaming and batch mode, and join the results for comparison."""
    model = train_on_history(spark, data_dir, BOOSTED_SMALL)
    with queue_feed_deliveries(spark, data_dir) as queue:
        scores_df = model.score(queue.stream).select(
            "arrival_no", "trans_num", "is_fraud", "probability"
        )
        stream_output_df = queue.play(
            append_rows(scores_df, make_unique_path(spark, "scores"))
        )
    batch_df = model.score(repartition_if_needed(load_table(spark, data_dir, FEED)))
    batch_scores_df = batch_df.select(
        "arrival_no", col("probability").alias("batch_probability")
    )
    return stream_output_df.join(batch_scores_df, "arrival_no", "left").withColumn(
        "prediction", prediction()
    )


def stream_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the streaming feed as 15-feature vectors, using the same encoding as training."""
    encoder = Encoder.fit(train_rows(spark, data_dir), FULL)
    with queue_feed_deliveries(spark, data_dir) as queue:
        vectors_df = encoder.encode(queue.stream).select(
            "arrival_no", *encoder.slot_columns()
        )
        return queue.play(append_rows(vectors_df, make_unique_path(spark, "vectors")))


def stream_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, unscorable, unlabelled and unseen-merchant rows in each delivery."""
    known_merchants_df = materialize(
        train_rows(spark, data_dir).select("merchant").distinct(), "known-merchants"
    )
    with queue_feed_deliveries(spark, data_dir) as queue:
        return queue.play(
            monitors.build_delivery_monitor(
                queue.stream,
                known_merchants_df,
                make_unique_path(spark, "delivery-counts"),
            )
        )


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts from precomputed scores, restarting the query halfway through."""
    with _queue_score_log(spark, data_dir, *ALERT_FIELDS) as queue:
        job = append_rows(
            to_alerts(queue.stream, keep=["score_id", "model"]),
            make_unique_path(spark, "alerts"),
        )
        queue.play(job, through=N_DELIVERIES // 2)
        return register_alerts(queue.play(job))


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's alert count, confusion matrix, precision and recall as scores arrive."""
    with _queue_score_log(spark, data_dir, "probability", "is_fraud") as queue:
        return queue.play(
            monitors.running_metrics(
                queue.stream, make_unique_path(spark, "running-metrics")
            )
        )


def stream_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily alert totals per model and merchant category as scores arrive, without dropping late data."""
    with _queue_score_log(
        spark, data_dir, "probability", EVENT_TIME, "category", "amt"
    ) as queue:
        return queue.play(
            monitors.daily_alert_totals(
                queue.stream, make_unique_path(spark, "daily-alerts")
            )
        )


def _queue_score_log(
    spark: SparkSession, data_dir: str, *columns: str
) -> AbstractContextManager[DeliveryQueue]:
    score_log_df = load_table(spark, data_dir, SCORE_LOG).select(
        "score_id", "model", *columns
    )
    return queue_deliveries(
        score_log_df, assign_delivery_numbers(score_log_df, "score_id", N_DELIVERIES)
    )
