"""Generate and query fraud alerts from incoming feed files."""

import threading
import time
from collections.abc import Iterable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.functions.scores import ALERT_THRESHOLD
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.alerts import PAGE_SIZE, to_alerts
from tillwatch.schema import ALERT_FIELDS, EVENT_TIME
from tillwatch.session import create_small_dataframe
from tillwatch.sources.csv_files import stream_feed_files
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.sinks import append_rows

ALERT_VIEW = "fraud_alerts"

# Name of the observed metrics that report the rows read and scored in each micro-batch.
TRAFFIC_METRICS = "traffic"

_LATEST_FIRST = f"{EVENT_TIME} DESC NULLS LAST, trans_num ASC NULLS LAST"
_LATEST_ALERTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY {_LATEST_FIRST}) AS position,
           page.*,
           (SELECT count(*) FROM {ALERT_VIEW}) AS n_alerts
    FROM (SELECT * FROM {ALERT_VIEW} ORDER BY {_LATEST_FIRST} LIMIT :size) AS page
"""


def build_file_alert_job(
    spark: SparkSession,
    model: FraudModel,
    input_dir: str,
    table: str,
    files_per_step: int | None = 1,
    threshold: float = ALERT_THRESHOLD,
    exported: bool = False,
) -> StreamJob:
    """Build a job that scores feed files arriving in ``input_dir`` and appends alerts to ``table``.

    The job is stateless and needs no shuffle. A row triggers an alert if it has a feature vector and scores
    above ``threshold``.
    """
    return build_alert_job(
        model,
        stream_feed_files(spark, input_dir, files_per_step, exported),
        table,
        threshold,
    )


def build_alert_job(
    model: FraudModel,
    feed_df: DataFrame,
    table: str,
    threshold: float = ALERT_THRESHOLD,
) -> StreamJob:
    """Build an alert job for any stream of cleaned transactions. See ``build_file_alert_job``."""
    scored_df = model.score_all(feed_df).select(*ALERT_FIELDS)
    count_exprs = [
        count("*").alias("n_streamed"),
        count("probability").alias("n_scored"),
    ]
    return append_rows(
        to_alerts(
            scored_df.observe(TRAFFIC_METRICS, *count_exprs), threshold=threshold
        ),
        table,
    )


def sum_traffic_metrics(
    progress_updates: Iterable[StreamingQueryProgress],
) -> dict[str, int]:
    """Sum the number of rows an alert job read and scored across the given progress updates."""
    totals = {"n_streamed": 0, "n_scored": 0}
    for progress in progress_updates:
        for name in totals if progress.numInputRows else ():
            totals[name] += progress.observedMetrics[TRAFFIC_METRICS][name]
    return totals


class LiveAlertView:
    """Exposes an alert job's committed output, as of query time, through the ``fraud_alerts`` view.

    The view is defined in SQL over the table path, so Spark re-resolves the path and commit log on every query.
    Schema inference needs at least one file, so the view is an empty placeholder until the job writes one.
    """

    def __init__(self, job: StreamJob, table: str) -> None:
        self._job, self._table = job, table
        self._is_live = False
        self._lock = threading.Lock()
        register_alerts(create_small_dataframe(job.spark, [], ALERT_FIELDS))

    def follow(self, query: StreamingQuery, poll_seconds: float = 0.05) -> None:
        """Activate the view if the table has a file; otherwise poll in the background until ``query`` commits one."""

        def wait_for_first_file() -> None:
            while not self.go_live() and query.isActive:
                time.sleep(poll_seconds)

        if not self.go_live():
            InheritableThread(
                wait_for_first_file, session=self._job.spark, daemon=True
            ).start()

    def go_live(self) -> bool:
        """Point the view at the table if it has a committed file, and return whether the view is live."""
        with self._lock:
            if not self._is_live and self._job.read_output().inputFiles():
                source = "parquet.`" + self._table.replace("`", "``") + "`"
                self._job.spark.sql(
                    f"CREATE OR REPLACE TEMPORARY VIEW {ALERT_VIEW} AS SELECT * FROM {source}"
                )
                self._is_live = True
            return self._is_live


def register_alerts(alerts_df: DataFrame) -> DataFrame:
    """Register ``alerts_df`` as the ``fraud_alerts`` temporary view."""
    alerts_df.createOrReplaceTempView(ALERT_VIEW)
    return alerts_df.sparkSession.table(ALERT_VIEW)


def get_latest_alerts(spark: SparkSession, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the latest registered alerts, each with its ``position`` and the total alert count."""
    return spark.sql(_LATEST_ALERTS_SQL, args={"size": limit})
