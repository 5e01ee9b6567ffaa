"""Run a streaming query into a stored table, resuming from its checkpoint on restart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import overridden
from holdfast.sources.staging import scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and a reader for its output.

    The checkpoint is stored in ``folder``, alongside the output tables. After a restart, Spark
    replays the unfinished micro-batch with the same batch ID, so ``apply_batch`` must be
    idempotent.
    """

    source: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``.

        Without an interval, process the available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._apply_in_scope)
            .trigger(**trigger)
        )
        # A streaming query copies the session config when it starts.
        with overridden(self.source.sparkSession, self.settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def _apply_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.apply_batch(batch_df, batch_id)
