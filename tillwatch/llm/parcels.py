"""Multi-stage shuffle that batches many small records into compressed payloads instead of one row each.

Records are produced in numbered groups, and their ``to`` column holds the destination group. All records sent from
one group to another form a single Spark shuffle row. With millions of groups each payload would hold only one record,
so a group sends to at most ``fan_out`` others, and routing takes one shuffle per digit of the group id in that base.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.arrays import find_runs

_PAYLOAD_SCHEMA = pa.schema({"group": pa.int32(), "parcel": pa.binary()})

_GROUPS_PER_TASK = 16


@dataclass(frozen=True)
class Groups:
    """Shuffle groups with ids from 0 to ``radix ** n_digits - 1``."""

    radix: int
    n_digits: int

    @classmethod
    def at_least(cls, n_groups: int, fan_out: int) -> "Groups":
        """Create at least ``n_groups`` groups, using the fewest shuffle stages that ``fan_out`` allows."""
        n_digits = next(digits for digits in count(1) if fan_out**digits >= n_groups)
        return cls(
            next(radix for radix in count(1) if radix**n_digits >= n_groups), n_digits
        )

    def __len__(self) -> int:
        return self.radix**self.n_digits

    def gather(self, df: DataFrame) -> GroupedData:
        """Repartition and group by the ``group`` column, using enough partitions to keep tasks short."""
        n_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            len(self) // _GROUPS_PER_TASK,
        )
        return df.repartition(n_partitions, "group").groupBy("group")

    def send(
        self,
        source: DataFrame | GroupedData | PandasCogroupedOps,
        mapper: Callable[..., pa.Table],
        schema: pa.Schema,
        combiner: Callable[[pa.Table], pa.Table] = lambda records: records,
    ) -> DataFrame:
        """Call ``mapper(group, *tables)`` on each group of ``source`` and return the records as payloads to ``gather``.

        If ``source`` is not grouped, each row is treated as a whole group.

        ``combiner`` runs at each intermediate stage and may reduce skew by changing the destination of records with
        a hot key. Rerouted records are delivered to some group, but not necessarily the one specified.
        """

        def map_group(key: tuple, *tables: pa.Table) -> pa.Table:
            return self._pack(
                mapper(key[0].as_py(), *tables).cast(schema), key[0].as_py(), 1
            )

        def map_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in map(pa.table, batches):
                for i, group in enumerate(rows["group"]):
                    yield from map_group((group,), rows.slice(i, 1)).to_batches()

        def make_forwarder(stage: int) -> Callable[[tuple, pa.Table], pa.Table]:
            return lambda key, payloads: self._pack(
                combiner(deserialize_records(payloads, schema)), key[0].as_py(), stage
            )

        if isinstance(source, DataFrame):
            payload_df = source.mapInArrow(map_rows, from_arrow_schema(_PAYLOAD_SCHEMA))
        elif isinstance(source, GroupedData):
            payload_df = source.applyInArrow(
                lambda key, rows: map_group(key, rows),
                from_arrow_schema(_PAYLOAD_SCHEMA),
            )
        else:
            payload_df = source.applyInArrow(
                lambda key, left, right: map_group(key, left, right),
                from_arrow_schema(_PAYLOAD_SCHEMA),
            )
        for stage in range(2, self.n_digits + 1):
            payload_df = self.gather(payload_df).applyInArrow(
                make_forwarder(stage), from_arrow_schema(_PAYLOAD_SCHEMA)
            )
        return payload_df

    def _pack(self, records: pa.Table, group_id: int, stage: int) -> pa.Table:
        """Build one payload per next hop: ``group_id`` with its last ``stage`` digits taken from the destination."""
        modulus = self.radix**stage
        next_hops = group_id - group_id % modulus + records["to"].to_numpy() % modulus
        order = np.argsort(next_hops, kind="stable")
        sorted_batch = pa.record_batch(
            [values.combine_chunks().take(order) for values in records.columns],
            records.schema,
        )
        starts, sizes = find_runs(next_hops[order])
        compress = zstandard.ZstdCompressor(level=3).compress
        payloads = [
            compress(sorted_batch.slice(start, size).serialize())
            for start, size in zip(starts, sizes)
        ]
        return pa.table([next_hops[order[starts]], payloads], schema=_PAYLOAD_SCHEMA)


def serialize_records(records: pa.RecordBatch) -> bytes:
    """Serialise records into one compressed payload that a group can store for a later step."""
    return zstandard.ZstdCompressor(level=3).compress(records.serialize())


def deserialize_records(payloads: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress and deserialise a group's payloads into one table of records."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        pa.py_buffer(decompress(payload)) for payload in payloads["parcel"].to_pylist()
    )
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers], schema
    ).combine_chunks()
