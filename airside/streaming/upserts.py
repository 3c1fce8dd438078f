"""Streaming jobs that keep one row per flight or event, accept arbitrarily late data, and write incrementally."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from airside.operators.skew import bloom_filter_predicate
from airside.schema import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_FLIGHT_KEY,
    INSTANT,
    TOPIC_POSITION_COLUMNS,
    TOPIC_POSITION_SCHEMA,
    columns,
)
from airside.sources.deltas import DeltaTable
from airside.sources.scratch import steps
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner

# Maximum event-time ranges per batch. More ranges would slightly improve data skipping but lengthen the predicate.
_MAX_TIME_RANGES = 16

_MICROSECONDS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class StatusBoard(EventJob):
    """Track the latest event per flight. Each batch appends its own latest events, which are merged on read."""

    @property
    def _board(self) -> DeltaTable:
        schema = columns(EVENT_SCHEMA, TOPIC_POSITION_SCHEMA, broker_time=INSTANT)
        return DeltaTable(self.folder, schema, ("flight_id",), self._latest)

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        return progress.for_each_batch(
            events.dropna(subset=["flight_id", "event_time"]), self._board.add
        )

    @staticmethod
    def _latest(events: DataFrame) -> DataFrame:
        latest = F.max(
            struct(
                "event_time",
                "broker_time",
                *TOPIC_POSITION_COLUMNS,
                "status",
                "delay_minutes",
            )
        ).alias("latest")
        return (
            events.groupBy(*EVENT_FLIGHT_KEY)
            .agg(latest)
            .select(*EVENT_FLIGHT_KEY, "latest.*")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._board.read(spark).select(*EVENT_FIELDS, *TOPIC_POSITION_COLUMNS)


@dataclass(frozen=True)
class DistinctEvents(EventJob):
    """Deduplicate events across batches, regardless of how late the duplicates arrive.

    Tracking every event would require unbounded streaming state. Since duplicates share an event time, each batch
    reads only stored events in its own time ranges and prunes them with a Bloom filter of the batch before shuffling.
    """

    @property
    def _events(self) -> DeltaTable:
        return DeltaTable(self.folder, EVENT_SCHEMA, ("event_time",))

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        return progress.for_each_batch(
            events.select(struct(*EVENT_FIELDS).alias("event")), self._append_unseen
        )

    def _append_unseen(self, batch: DataFrame, batch_id: int) -> None:
        with steps() as store:
            incoming = store(
                batch.distinct(), untimed=count_if(isnull("event.event_time"))
            )
            null_time_filter = isnull("event_time") & bool(incoming.metrics["untimed"])
            range_filters = _build_time_range_filters(incoming.rows.select("event.*"))
            existing = self.read(batch.sparkSession).filter(
                reduce(or_, range_filters, null_time_filter)
            )
            candidates = existing.select(struct(*EVENT_FIELDS).alias("event")).filter(
                bloom_filter_predicate(incoming, "event")
            )
            self._events.add(
                incoming.rows.join(candidates, "event", "left_anti").select("event.*"),
                batch_id,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._events.read(spark)


def _build_time_range_filters(events: DataFrame) -> list[Column]:
    """Return range predicates that cover every non-null ``event_time`` and exclude the largest gaps between events."""
    hourly_bounds = (
        events.select(unix_micros("event_time").alias("time"))
        .dropna()
        .groupBy(floor(col("time") / _MICROSECONDS_PER_HOUR))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    window_spec = Window.orderBy("first")
    gaps = hourly_bounds.select(
        "first",
        lag("last").over(window_spec).alias("before"),
        F.max("last").over(Window.partitionBy()),
    )
    largest_gaps = sorted(
        gaps.orderBy((col("first") - col("before")).desc_nulls_first()).take(
            _MAX_TIME_RANGES
        )
    )
    range_ends = [prev_end for _, prev_end, _ in largest_gaps[1:]] + [
        max_time for _, _, max_time in largest_gaps[-1:]
    ]
    return [
        col("event_time").between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )
        for (start, _, _), end in zip(largest_gaps, range_ends)
    ]
