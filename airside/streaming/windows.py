"""Event-time window aggregations.

One topic partition can lag days behind another, so a watermark would drop events that reached the broker on time.
Windows are therefore never finalized: each micro-batch merges its partial sums into the affected day partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airside.functions.calendar import utc_date
from airside.operators.events import is_within_time_tolerance
from airside.schema import DATE, INSTANT, INT, LONG, NUMBER, TEXT, columns
from airside.sources.versioned import VersionedTable
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner

_COUNT_COLUMNS = ("events", "delayed_events", "cancelled_events")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "delay_sum", "delays_known", "set_aside")


@dataclass(frozen=True)
class AirlineKpis(EventJob):
    """Compute event counts and average delay per airline in tumbling windows, including open windows.

    An event outside the time tolerance counts only towards ``set_aside``, in the window of its broker timestamp.
    """

    length: str = "5 minutes"

    @property
    def _figures(self) -> VersionedTable:
        sum_fields = dict.fromkeys(_SUM_COLUMNS, LONG)
        schema = columns(
            window_start=INSTANT,
            airline=TEXT,
            **sum_fields,
            avg_delay_minutes=NUMBER,
            day=DATE
        )
        return VersionedTable(self.folder, schema, ("day",))

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        return progress.for_each_batch(
            events.withColumn("timely", is_within_time_tolerance()), self._count
        )

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        is_timely = col("timely")
        status = col("status")
        delay = when(is_timely, col("delay_minutes"))
        timestamped = batch.withColumn(
            "counted_at",
            when(is_timely, col("event_time")).otherwise(col("broker_time")),
        )
        partial_sums = (
            _assign_windows(timestamped, F.window("counted_at", self.length))
            .groupBy("day", "window_start", "airline")
            .agg(
                count_if(is_timely).alias("events"),
                count_if(is_timely & (status == "DELAYED")).alias("delayed_events"),
                count_if(is_timely & (status == "CANCELLED")).alias("cancelled_events"),
                F.sum(delay).alias("delay_sum"),
                count(delay).alias("delays_known"),
                count_if(~is_timely).alias("set_aside"),
            )
        )
        self._figures.merge(partial_sums, self._added_up, batch_id)

    @staticmethod
    def _added_up(partial_sums: DataFrame) -> DataFrame:
        totals = partial_sums.groupBy("day", "window_start", "airline").agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        return totals.withColumn(
            "avg_delay_minutes", try_divide("delay_sum", "delays_known")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        kpis = self._figures.read_or_empty(spark).filter(col("events") > 0)
        return kpis.select(
            "window_start", "airline", *_COUNT_COLUMNS, "avg_delay_minutes"
        )

    def events_set_aside(self, spark: SparkSession) -> int:
        """Count the events excluded for being too late, too early or missing a timestamp."""
        return (
            self._figures.read_or_empty(spark).agg(F.sum("set_aside")).first()[0] or 0
        )


@dataclass(frozen=True)
class BusiestRoutes(EventJob):
    """Find the top routes by event count in each sliding window, including open windows."""

    length: str = "60 minutes"
    slide: str = "15 minutes"
    size: int = 10

    @property
    def _ranking(self) -> VersionedTable:
        """The route counts, sorted by rank within files. All are kept, since a later batch can raise any route's rank."""
        schema = columns(
            window_start=INSTANT,
            route_rank=INT,
            origin=TEXT,
            destination=TEXT,
            events=LONG,
            day=DATE,
        )
        return VersionedTable(self.folder, schema, ("day",), sort_by=("route_rank",))

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        return progress.for_each_batch(
            events.filter(is_within_time_tolerance()).dropna(
                subset=["origin", "destination"]
            ),
            self._count,
        )

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        windowed = _assign_windows(
            batch, F.window("event_time", self.length, self.slide)
        )
        counts = windowed.groupBy("day", "window_start", "origin", "destination").agg(
            count("*").alias("events")
        )
        self._ranking.merge(counts, self._ranked, batch_id)

    @staticmethod
    def _ranked(counts: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("events"), "origin", "destination"
        )
        return (
            counts.groupBy("day", "window_start", "origin", "destination")
            .agg(F.sum("events").alias("events"))
            .withColumn("route_rank", row_number().over(rank_window))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self._ranking.read_or_empty(spark)
            .filter(col("route_rank") <= self.size)
            .drop("day")
        )


def _assign_windows(events: DataFrame, window: Column) -> DataFrame:
    """Return one row per event and containing window, adding ``window_start`` and its UTC date as ``day``."""
    start = col("window.start")
    return events.withColumn("window", window).withColumns(
        {"window_start": start, "day": utc_date(start)}
    )
