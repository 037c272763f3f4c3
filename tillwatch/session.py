"""SparkSession builders and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import Fields, to_ddl

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Lets streaming query sessions share generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Lets Spark clean up a checkpointed training set once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, using the master set by ``spark-submit``."""
    settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillwatch").config(map=settings).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with minimal logging and no UI."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Avoid allocating and zeroing a 64 MB page for every small task.
            "spark.buffer.pageSize": "4m",
            # On a local filesystem, the default checkpoint file manager spawns several processes per file.
            "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_FILE_MANAGER,
            **(settings or {}),
        }
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that the resulting Spark jobs run concurrently.

    The threads inherit the caller's job group, tags and scheduler pool.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns), to_ddl(fields))
