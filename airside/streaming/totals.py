"""Approximate counts over the entire stream using bounded state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    nth_value,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airside.functions.numbers import or_zero
from airside.schema import LONG, TEXT, columns
from airside.sources.tables import Table
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner


@dataclass(frozen=True)
class NoisyFlights(EventJob):
    """Find the most frequent flight ids in the stream using a fixed number of counters.

    Each micro-batch is merged into a Misra-Gries summary (Agarwal et al., "Mergeable summaries", 2012). Estimates
    never overcount, and undercount by at most ``max_error`` times the total event count. Every id with a share of
    at least ``min_share`` is reported, and none with less than ``min_share - max_error``.
    """

    min_share: float = 0.005
    max_error: float = 0.0005

    def _generation(self, batch_id: int) -> Table:
        """Return the summary table for a batch.

        Batches alternate between two directories, so a replayed batch can still read the previous batch's summary.
        The row with a null flight id holds the exact total event count.
        """
        return Table(
            f"{self.folder}/turn_{batch_id % 2}",
            columns(flight_id=TEXT, events=LONG, batch_id=LONG),
        )

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        return progress.for_each_batch(events.select("flight_id").dropna(), self._merge)

    def _merge(self, flight_ids: DataFrame, batch_id: int) -> None:
        increments = flight_ids.select(
            explode(array("flight_id", lit(None))).alias("flight_id"),
            lit(1).alias("events"),
        )
        previous_summary = (
            self._generation(batch_id - 1)
            .read_or_empty(flight_ids.sparkSession)
            .select("flight_id", "events")
        )
        num_counters = round(1 / self.max_error) + 1
        sort_order = (desc("events"), asc_nulls_first("flight_id"))
        merged = (
            increments.union(previous_summary)
            .groupBy("flight_id")
            .agg(F.sum("events").alias("events"))
        )
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = when(
            col("flight_id").isNotNull(),
            nth_value("events", num_counters).over(global_window),
        )
        decremented = (
            merged.orderBy(*sort_order)
            .limit(num_counters)
            .withColumn("events", col("events") - or_zero(decrement))
        )
        summary = decremented.filter(col("events") > 0).withColumn(
            "batch_id", lit(batch_id).cast(LONG)
        )
        self._generation(batch_id).overwrite(summary)

    def read(self, spark: SparkSession) -> DataFrame:
        summaries = (
            self._generation(0)
            .read_or_empty(spark)
            .union(self._generation(1).read_or_empty(spark))
        )
        latest_total = (
            summaries.filter(col("flight_id").isNull())
            .agg(F.max(struct("batch_id", "events")))
            .scalar()
        )
        return (
            summaries.withColumn("newest", latest_total)
            .filter(
                col("flight_id").isNotNull()
                & (col("batch_id") == col("newest.batch_id"))
            )
            .filter(
                col("events")
                >= (self.min_share - self.max_error) * col("newest.events")
            )
            .selectExpr(
                "flight_id", "events AS approx_events", "newest.events AS total_events"
            )
        )
