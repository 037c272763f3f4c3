"""Utilities for tables and temporary directories on storage shared by all executors.

Intermediate data is stored under ``spark.checkpoint.dir``, so it survives executor loss. Paths are resolved
through the Hadoop FileSystem API and may use any scheme that the cluster supports.
"""

import atexit
import hashlib
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.tillwatch.outputFolder"

_FALLBACK_FOLDER_SETTING = "spark.tillwatch.fallbackFolder"
_RUN_FOLDER_SETTING = "spark.tillwatch.runFolder"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data.

    It must be configured on a cluster. Local mode falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or spark.conf.get(
        _FALLBACK_FOLDER_SETTING, None
    )
    if folder is None:
        folder = sc.getCheckpointDir() or _local_folder(sc.master)
        spark.conf.set(_FALLBACK_FOLDER_SETTING, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the deterministic path where built-in jobs write the table or model ``name`` for ``data_dir``.

    The format is ``<output root>/<data directory name>-<path hash>/<name>``. The output root is set by
    ``spark.tillwatch.outputFolder`` and defaults to ``outputs`` in the shared directory.
    """
    output_root = (
        spark.conf.get(OUTPUT_FOLDER_SETTING, None)
        or f"{shared_folder(spark).rstrip('/')}/outputs"
    )
    source = _qualify_path(spark, data_dir)
    slug = "".join(
        char if char.isalnum() else "-" for char in source.rpartition("/")[2]
    )
    return f"{output_root.rstrip('/')}/{slug}-{hashlib.sha256(source.encode()).hexdigest()[:8]}/{name}"


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a path under the shared directory that is unique across jobs and runs."""
    folder = spark.conf.get(_RUN_FOLDER_SETTING, None) or shared_folder(spark)
    return f"{folder.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the context exits."""
    folder = make_unique_path(spark, purpose)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Write intermediate tables and checkpoints to a per-run directory that is deleted when the context exits.

    DataFrames are lazy and may depend on those tables, so show or write results inside the context. The
    directory applies to all threads of the session while the context is active.
    """
    shared_dir = shared_folder(spark)
    sc = spark.sparkContext
    with temporary_folder(spark, "run") as run_dir, session_settings(
        spark, {_RUN_FOLDER_SETTING: run_dir}
    ):
        sc.setCheckpointDir(run_dir)
        try:
            yield
        finally:
            sc.setCheckpointDir(shared_dir)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each query instead of at garbage collection."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as an intermediate table, giving the planner accurate size statistics."""
    return write_table(df, make_unique_path(df.sparkSession, purpose))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, comparing fully qualified paths."""
    return f"{_qualify_path(spark, path)}/".startswith(
        f"{_qualify_path(spark, folder)}/"
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the integer partition ``column`` under ``folder`` in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(name[len(prefix) :])
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="tillwatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return str(fs.makeQualified(hadoop_path)).rstrip("/")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
