"""Streaming job definition and execution helpers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import session_settings


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming job configured with an output table and checkpoint location."""

    spark: SparkSession
    writer: DataStreamWriter
    # Returns the output committed as of the call.
    read_output: Callable[[], DataFrame]
    # SQL settings that apply to this job only.
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Run in the background until stopped, using the given processing-time trigger interval."""
        return self._start(processingTime=interval)

    def run_to_end(self) -> StreamingQuery:
        """Process all available input and return the terminated query."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def _start(self, **trigger_options: object) -> StreamingQuery:
        with session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger_options).start()


def catch_up(query: StreamingQuery) -> None:
    """Block until all input that arrived before this call is committed."""
    # The first call can return on a source poll that began before the latest input arrived; the second cannot.
    query.processAllAvailable()
    query.processAllAvailable()
