"""DataFrame and Arrow helpers shared by the corpus operators."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import iter_batch_ranges
from tillwatch.llm.texts import Texts
from tillwatch.operators.reshape import prevent_pushdown
from tillwatch.session import session_settings

Value = TypeVar("Value")

ID_ONLY = ("doc_id",)

# Texts are processed in chunks that fit in a CPU core's cache. An oversized text gets its own chunk.
CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 256

_SMALL_BATCH_BYTES = 4_000_000

# A broadcast hash table of two million ids takes tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000


def column(name: str) -> Column:
    """Return a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(keep: Sequence[str], output_cols: Iterable[str]) -> list[str]:
    """Return the names in ``keep`` that do not collide with ``output_cols``, ignoring case as Spark does."""
    reserved = {name.lower() for name in output_cols}
    return [name for name in keep if name.lower() not in reserved]


def extend_schema(
    df: DataFrame, keep: Sequence[str], added_schema: pa.Schema
) -> StructType:
    """Build a schema from the ``keep`` fields of ``df``, followed by the fields of ``added_schema``."""
    return StructType(
        [*(df.schema[name] for name in keep), *from_arrow_schema(added_schema)]
    )


def extend_batch(
    batch: pa.RecordBatch,
    keep: Sequence[str],
    added_schema: pa.Schema,
    values: Sequence,
) -> pa.RecordBatch:
    """Select the ``keep`` columns of ``batch`` and append ``values``, named and typed by ``added_schema``."""
    arrays = [
        (
            value.cast(field.type)
            if isinstance(value, pa.Array)
            else pa.array(value, field.type, from_pandas=True)
        )
        for field, value in zip(added_schema, values, strict=True)
    ]
    return pa.record_batch(
        [*(batch[name] for name in keep), *arrays], [*keep, *added_schema.names]
    )


def portions(
    stream: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int | None = CHUNK_ROWS,
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split Arrow batches into chunks and yield each with the bytes of its ``text`` column."""
    for batch in stream:
        texts = Texts.from_arrow(batch["text"])
        for start, stop in iter_batch_ranges(texts.offsets, max_bytes, max_rows):
            yield batch.slice(start, stop - start), texts.rows(start, stop)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python workers to a few megabytes.

    Spark's default batch of 10,000 texts is held twice in executor off-heap memory and once more in the Python worker.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SMALL_BATCH_BYTES)}
    )


def release_memory() -> None:
    """Run garbage collection and release this process's unused allocator memory to the OS.

    Arrow's default allocator still retains tens of megabytes, so this also switches Arrow to the system allocator,
    which NumPy uses too.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def cache_on_workers(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast ``value`` and return a getter for tasks to call.

    Each Python worker deserialises the value once and reuses it across tasks, along with any state it has cached.
    A plain broadcast would do the same, but only for classes installed on the executors.

    Workers are reused across operators, so each first releases memory left by the previous operator.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_cached_value() -> Value:
        if "unpacked" not in broadcast.value:
            release_memory()
            broadcast.value["unpacked"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["unpacked"]

    return get_cached_value


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Sequence],
    added_schema: pa.Schema,
    keep: Sequence[str] = ID_ONLY,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Return each document's ``keep`` columns and the columns ``func`` computes from its text. NaN becomes null."""
    keep, get_func = passthrough_columns(keep, added_schema.names), cache_on_workers(
        docs.sparkSession, func
    )

    def map_batches(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in portions(stream, max_bytes, max_rows):
            yield extend_batch(chunk, keep, added_schema, get_func()(texts))

    input_df = docs.select(*map(column, dict.fromkeys([*keep, "text"])))
    return input_df.mapInArrow(map_batches, extend_schema(input_df, keep, added_schema))


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters or rewrites documents, and return exactly the columns of ``docs``.

    Columns other than ``doc_id`` and ``text`` are temporarily aliased to avoid collisions with the transform's own.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with a materialised table of ``doc_id`` values.

    The ids are counted and, up to ``MAX_BROADCAST_IDS``, broadcast to avoid shuffling the texts. Larger tables use
    a shuffle join.
    """
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with an aggregate that has one row per join key.

    Spark's skew-join optimisation applies only if both sides come directly from a shuffle. The key is wrapped in an
    opaque expression so Spark cannot reuse the aggregate's partitioning, at the cost of reshuffling the small side.
    """
    return df.join(
        summary_df.withColumn(join_key, prevent_pushdown(col(join_key))), join_key, how
    )
