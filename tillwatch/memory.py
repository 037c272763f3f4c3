"""Executor storage memory reservations for concurrent jobs that cache their input."""

import statistics
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_reservations: list[int] = []
_reservations_changed = threading.Condition()


def cache_capacity(spark: SparkSession) -> int:
    """Return the total on-heap storage memory of the active executors, in bytes."""
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    capacities = [
        executor.totalOnHeapStorageMemory() for executor in tracker.getExecutorInfos()
    ]
    # Executors are all the same size. The driver is also listed, but only runs tasks when it is the sole entry.
    return statistics.median_low(capacities or [0]) * max(len(capacities) - 1, 1)


@contextmanager
def room_to_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of storage memory for a ``with`` block, waiting for other threads to release it if needed.

    A request that exceeds the total capacity is granted once no other reservations remain. Blocks must not be nested.
    """
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reservations
            or sum(_reservations) + n_bytes <= cache_capacity(spark)
        )
        _reservations.append(n_bytes)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(n_bytes)
            _reservations_changed.notify_all()
