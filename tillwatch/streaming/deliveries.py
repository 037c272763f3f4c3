"""Replay historical tables and files through a streaming job in order, for backfills and simulations."""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.session import session_settings
from tillwatch.storage import (
    list_names,
    make_folder,
    move,
    list_partition_values,
    temporary_folder,
)
from tillwatch.streaming.job import StreamJob, catch_up

_DELIVERY = "delivery"

# A Parquet row group is read by a single task, and at the default size holds over a million transactions.
# This limit gives row groups of about 4 MB, Spark's minimum file split size.
ROWS_PER_GROUP = 50_000


class DeliveryQueue:
    """Queue of deliveries staged outside the input directory that ``stream`` reads.

    A delivery is a directory of one or more files, depending on its size. Small row groups allow parallel reads
    even when a source table sorted by arrival puts the whole delivery in one file. Each delivery is moved into
    the input directory with a single directory rename.
    """

    def __init__(self, rows: DataFrame, delivery: Column, folder: str) -> None:
        self._spark = rows.sparkSession
        self._waiting_room = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"

        writer = rows.withColumn(_DELIVERY, delivery).write.option(
            "parquet.block.row.count.limit", ROWS_PER_GROUP
        )
        writer.partitionBy(_DELIVERY).parquet(self._waiting_room)
        self._waiting = deque(
            list_partition_values(self._spark, self._waiting_room, _DELIVERY)
        )

        make_folder(self._spark, self._inbox)
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def play(self, job: StreamJob, through: int | None = None) -> DataFrame:
        """Run ``job`` on pending deliveries up to and including ``through``, then stop it and return its output."""
        query = job.start()
        try:
            catch_up(query)
            while self._waiting and (through is None or self._waiting[0] <= through):
                self.deliver_next(query)
        finally:
            query.stop()
        return job.read_output()

    def deliver_next(self, query: StreamingQuery) -> int | None:
        """Publish the next delivery, wait for the running ``query`` to commit it, and return its number."""
        if not self._waiting:
            return None
        delivery_no = self._waiting.popleft()
        move(
            self._spark,
            f"{self._waiting_room}/{_DELIVERY}={delivery_no}",
            f"{self._inbox}/{delivery_no}",
        )
        catch_up(query)
        return delivery_no


def replay_files(
    job: StreamJob, staging_dir: str, input_dir: str, files_per_step: int
) -> Iterator[StreamingQueryProgress]:
    """Replay CSV files through ``job`` in filename order, yielding the progress of each non-empty micro-batch.

    Files are moved from ``staging_dir`` to ``input_dir`` in groups. Spark would otherwise order them by
    modification time, which depends on when the parallel write tasks finished.
    """
    file_names = [
        name for name in list_names(job.spark, staging_dir) if name.endswith(".csv")
    ]
    # Each file in a group may get its own micro-batch, so retain enough progress updates to cover them all.
    progress_settings = {
        "spark.sql.streaming.numRecentProgressUpdates": str(2 * files_per_step + 10)
    }
    with session_settings(job.spark, progress_settings):
        query, last_batch_id = job.start(), -1
        try:
            for offset in range(0, len(file_names), files_per_step):
                for name in file_names[offset : offset + files_per_step]:
                    move(job.spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
                catch_up(query)
                for progress in query.recentProgress:
                    if progress.batchId > last_batch_id and progress.numInputRows:
                        last_batch_id = progress.batchId
                        yield progress
        finally:
            query.stop()


@contextmanager
def queue_deliveries(rows: DataFrame, delivery: Column) -> Iterator[DeliveryQueue]:
    """Yield a queue backed by a temporary copy of ``rows``, partitioned by the integer ``delivery`` expression."""
    with temporary_folder(rows.sparkSession, "deliveries") as folder:
        yield DeliveryQueue(rows, delivery, folder)


def assign_delivery_numbers(
    rows: DataFrame, order_col: str, n_deliveries: int
) -> Column:
    """Return 1-based delivery numbers that bucket ``rows`` by approximate quantiles of ``order_col``."""
    boundaries = rows.approxQuantile(
        order_col, [i / n_deliveries for i in range(1, n_deliveries)], 0.01
    )
    return sum(
        ((col(order_col) > boundary).cast("int") for boundary in boundaries),
        start=lit(1),
    )
