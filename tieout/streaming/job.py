"""A resumable streaming query that writes its micro-batches to ``tieout.sources.batch_tables`` tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.workspace import Workspace


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` handler, and a reader for the current result."""

    workspace: Workspace
    stream: DataFrame
    output_mode: str
    handle_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.

        A stateful query keeps the shuffle partition count that was configured when it first started.
        """
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.handle_batch
        )
        writer = writer.option("checkpointLocation", self.workspace.path("checkpoint"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
