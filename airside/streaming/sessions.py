"""Sessionization of delay and cancellation events by airport."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from airside.functions.calendar import tumbling_window_index, seconds_between, utc_date
from airside.operators.events import is_within_time_tolerance
from airside.schema import DATE, INSTANT, INT, LONG, TEXT, columns
from airside.sources.versioned import VersionedTable
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner

_SESSION_SCHEMA = columns(
    origin=TEXT,
    first_event=INSTANT,
    last_event=INSTANT,
    events=LONG,
    cancelled_events=LONG,
    max_delay_minutes=INT,
)


@dataclass(frozen=True)
class DisruptionSessions(EventJob):
    """Sessionize timely DELAYED and CANCELLED events per origin, with at most ``gap`` between consecutive events.

    Sessions are never finalized, so an event can merge two of them however far its topic partition lags. Stored
    sessions are split at midnight, so a micro-batch merges only into its own day partitions; `read` recombines them.
    """

    gap: timedelta = timedelta(minutes=30)

    @property
    def _sessions(self) -> VersionedTable:
        return VersionedTable(self.folder, columns(_SESSION_SCHEMA, day=DATE), ("day",))

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        disruptions = events.filter(
            is_within_time_tolerance() & col("status").isin("DELAYED", "CANCELLED")
        ).dropna(subset="origin")
        return progress.for_each_batch(disruptions, self._extend)

    def _extend(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the stored sessions.

        Events in the same tumbling window of length ``gap`` always share a session, so a hub airport's events are
        pre-aggregated before any shuffle.
        """
        single_event_sessions = batch.selectExpr(
            "origin",
            "event_time",
            "event_time",
            "1L",
            "CAST(status = 'CANCELLED' AS LONG)",
            "delay_minutes",
        ).toDF(*_SESSION_SCHEMA.names)
        event_time = col("first_event")
        by_period = single_event_sessions.groupBy(
            "origin",
            utc_date(event_time).alias("day"),
            tumbling_window_index(event_time, self.gap).alias("period"),
        )
        self._sessions.merge(
            _merge_sessions(by_period).drop("period"),
            partial(self._joined, ["origin", "day"]),
            batch_id,
        )

    def _joined(self, keys: Sequence[str], partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_event")
        max_previous_end = F.max("last_event").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_start_flags = partial_sessions.withColumn(
            "opens",
            seconds_between(max_previous_end, col("first_event"))
            > self.gap.total_seconds(),
        )
        with_session_ids = with_start_flags.withColumn(
            "session", count_if("opens").over(window)
        )
        return _merge_sessions(with_session_ids.groupBy(*keys, "session")).drop(
            "session"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._joined(["origin"], self._sessions.read_or_empty(spark))


def _merge_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.sum("cancelled_events").alias("cancelled_events"),
        F.max("max_delay_minutes").alias("max_delay_minutes"),
    )
