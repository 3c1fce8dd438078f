"""Checkpoint, trigger and sink configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airside.session import temporary_settings

# Micro-batch writes rely on AQE to balance tasks, which Spark doesn't do for cached plans by default.
_AQE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with a durable ``checkpoint`` directory.

    The checkpoint is tied to one job and its tables for their entire lifetime. With a trigger ``interval`` such as
    ``"10 seconds"`` the query runs until stopped; without one it processes the available input and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def append_files(self, stream: DataFrame, output_dir: str) -> StreamingQuery:
        """Append a stream to a Parquet file sink. Spark's metadata log exposes only committed files to readers."""
        return self._start(
            stream.writeStream.format("parquet").option("path", output_dir)
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. The last batch is replayed after a crash."""

        def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
            # Micro-batches run in the query's cloned session, so these settings don't affect other queries.
            with temporary_settings(batch.sparkSession, _AQE_SETTINGS):
                process_batch(batch, batch_id)

        return self._start(stream.writeStream.foreachBatch(process_batch_with_aqe))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
