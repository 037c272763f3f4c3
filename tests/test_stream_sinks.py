"""Tests for delivery ordering, stream restarts and idempotent micro-batch replay after a crash."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from tests.samples import create_df, make_transaction, write_parquet
from tests.support import assert_same_rows
from tillwatch.operators.alerts import to_alerts
from tillwatch.schema import RECEIVED_FIELDS, SCORE_FIELDS, to_ddl
from tillwatch.session import session_settings
from tillwatch.streaming import sinks
from tillwatch.streaming.deliveries import assign_delivery_numbers, queue_deliveries
from tillwatch.streaming.monitors import (
    daily_alert_totals,
    build_delivery_monitor,
    running_metrics,
)

JANUARY = datetime(2024, 1, 31, 23, 59)
MAY = datetime(2024, 5, 1)


class ScoreInbox:
    """A directory of score files with a streaming source that reads one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = (
            spark.readStream.schema(to_ddl(SCORE_FIELDS))
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, *timestamps: datetime) -> None:
        """Write a Parquet file with one true-positive score per timestamp."""
        rows = [
            make_transaction(time=ts, model="m", probability=0.9, amt=10.0, is_fraud=1)
            for ts in timestamps
        ]
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            SCORE_FIELDS,
        )


@pytest.fixture
def inbox(spark, tmp_path) -> ScoreInbox:
    return ScoreInbox(spark, tmp_path / "inbox")


@pytest.fixture
def table(tmp_path) -> Path:
    return tmp_path / "table"


def simulate_crash_before_commit(table: Path, step: int) -> None:
    """Delete the commit log entry for micro-batch ``step`` to simulate a crash after its output was written."""
    for path in (table / "_progress" / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(step):
            path.unlink()


def append_alerts(stream, table):
    return sinks.append_rows(to_alerts(stream), table)


@pytest.mark.parametrize(
    "make_job", [append_alerts, running_metrics, daily_alert_totals]
)
def test_batch_replay_and_idle_restart_are_idempotent(inbox, table, make_job):
    inbox.deliver(JANUARY, MAY)
    inbox.deliver(JANUARY)
    job = make_job(inbox.stream, str(table))
    job.run_to_end()
    expected = job.read_output().collect()

    simulate_crash_before_commit(table, step=1)
    replay_query = job.run_to_end()
    job.run_to_end()

    assert [progress.batchId for progress in replay_query.recentProgress] == [1]
    assert_same_rows(job.read_output().collect(), expected)


def test_running_metrics_update_incrementally_per_batch(spark, inbox, table):
    job = running_metrics(inbox.stream, str(table))
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    for total in (2, 4):
        inbox.deliver(JANUARY, MAY)
        query = job.run_to_end()

        assert [progress.numInputRows for progress in query.recentProgress] == [2]
        assert_same_rows(
            job.read_output().collect(), [("m", total, total, total, 0, 0, 0, 1.0, 1.0)]
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_read_output_skips_incomplete_snapshot(inbox, table):
    job = running_metrics(inbox.stream, str(table))
    inbox.deliver(JANUARY)
    job.run_to_end()

    (table / "step=1" / "_temporary").mkdir(parents=True)

    assert [row.n_rows for row in job.read_output().collect()] == [1]


def test_late_row_rewrites_only_its_month_partition(inbox, table):
    job = daily_alert_totals(inbox.stream, str(table))
    inbox.deliver(JANUARY, datetime(2024, 1, 2), MAY)
    job.run_to_end()
    may_files = set((table / "month=2024-05-01").iterdir())

    inbox.deliver(JANUARY)
    job.run_to_end()

    totals = job.read_output().select("txn_date", "n_alerts", "alert_amt").collect()
    assert_same_rows(
        totals,
        [(date(2024, 1, 2), 1, 10.0), (JANUARY.date(), 2, 20.0), (MAY.date(), 1, 10.0)],
    )
    assert set((table / "month=2024-05-01").iterdir()) == may_files


def test_totals_recover_from_staging_failure(inbox, table, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("made-up storage failure")

    job = daily_alert_totals(inbox.stream, str(table))
    inbox.deliver(JANUARY)
    job.run_to_end()
    inbox.deliver(JANUARY)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(sinks, "make_marker", raise_storage_error)
        job.run_to_end()
    assert job.read_output().first().n_alerts == 1

    job.run_to_end()

    assert [row.n_alerts for row in job.read_output().collect()] == [2]


def test_each_micro_batch_reads_one_full_delivery_in_ascending_order(spark, table):
    rows = [
        make_transaction(batch_no=batch_no)
        for batch_no in (10, 2, -1, 9)
        for _ in range(6)
    ]
    feed_df = create_df(spark, rows, RECEIVED_FIELDS).repartition(3)

    with queue_deliveries(feed_df, col("batch_no")) as queue:
        job = build_delivery_monitor(
            queue.stream, feed_df.select("merchant").distinct(), str(table)
        )
        partial_output = queue.play(job, through=2).collect()
        queue.play(job)

    assert sorted(row.batch_no for row in partial_output) == [-1, 2]
    full_output = (
        spark.read.parquet(str(table)).select("step", "batch_no", "n_rows").collect()
    )
    assert_same_rows(full_output, [(0, -1, 6), (1, 2, 6), (2, 9, 6), (3, 10, 6)])


def test_deliveries_are_ordered_and_balanced_with_skewed_positions(spark):
    log_df = spark.range(400).select(
        (col("id") * col("id") * col("id")).alias("position")
    )

    delivery_numbers = [
        row[0]
        for row in log_df.orderBy("position")
        .select(assign_delivery_numbers(log_df, "position", 4))
        .collect()
    ]

    assert delivery_numbers == sorted(delivery_numbers)
    assert all(
        delivery_numbers.count(number) == pytest.approx(100, abs=10)
        for number in (1, 2, 3, 4)
    )


def test_large_single_partition_delivery_is_processed_in_parallel(spark, table):
    df = spark.range(200_000, numPartitions=1)

    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "1"}
    ), queue_deliveries(df, lit(1)) as queue:
        output_df = queue.play(
            sinks.append_rows(
                queue.stream.withColumn("task", spark_partition_id()), str(table)
            )
        )

    n_rows, n_ids, n_tasks = output_df.agg(
        count("*"), count_distinct("id"), count_distinct("task")
    ).first()
    assert n_rows == n_ids == 200_000
    assert n_tasks == spark.sparkContext.defaultParallelism
