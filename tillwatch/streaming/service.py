"""The long-running alert service."""

import time
import uuid

from pyspark.sql import SparkSession

from tillwatch.functions.scores import ALERT_THRESHOLD
from tillwatch.models.fraud_model import FraudModel
from tillwatch.storage import list_names, make_folder, make_marker
from tillwatch.streaming.alerts import LiveAlertView, build_file_alert_job
from tillwatch.streaming.job import catch_up

_STOP_REQUESTS = "_stop_requests"


class AlertService:
    """Scores feed files arriving in ``input_dir`` with a saved model. Starts on construction and runs until stopped.

    Committed alerts are available through the ``fraud_alerts`` view in this session, or by reading ``table``
    from any other session. A new service on the same table resumes from the checkpoint. When used as a
    context manager, the service stops on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        input_dir: str,
        table: str,
        files_per_step: int | None = 1,
        interval: str = "0 seconds",
        threshold: float = ALERT_THRESHOLD,
        exported: bool = False,
    ) -> None:
        self._spark = spark
        self._requests = f"{table}/{_STOP_REQUESTS}"
        make_folder(spark, self._requests)
        self._earlier_requests = set(list_names(spark, self._requests))

        make_folder(spark, input_dir)
        job = build_file_alert_job(
            spark,
            FraudModel.load(model_path),
            input_dir,
            table,
            files_per_step,
            threshold,
            exported,
        )
        self._view = LiveAlertView(job, table)
        self._query = job.start(interval)
        self._view.follow(self._query)

    def __enter__(self) -> "AlertService":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @property
    def is_running(self) -> bool:
        """Whether the streaming query is active (not stopped or failed)."""
        return self._query.isActive

    def catch_up(self) -> None:
        """Block until all available files are processed."""
        catch_up(self._query)
        self._view.go_live()

    def serve_until_asked_to_stop(self, poll_seconds: float = 1.0) -> None:
        """Block until ``request_stop`` is called for this table. Query failures propagate to the caller."""
        try:
            while (
                set(list_names(self._spark, self._requests)) <= self._earlier_requests
            ):
                if self._query.awaitTermination(poll_seconds):
                    break
        finally:
            self.stop()

    def stop(self, grace_seconds: float = 60.0) -> None:
        """Stop gracefully, waiting up to ``grace_seconds`` for available data to be processed.

        An interrupted micro-batch commits no alerts and is reprocessed on restart.
        """
        deadline = time.monotonic() + grace_seconds
        while (
            self.is_running
            and self._query.status["isDataAvailable"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        self._query.stop()
        self._view.go_live()


def request_stop(spark: SparkSession, table: str) -> None:
    """Signal the service writing ``table`` to stop, from any process. Services started later ignore the request."""
    make_marker(spark, f"{table}/{_STOP_REQUESTS}/{uuid.uuid4().hex}")
