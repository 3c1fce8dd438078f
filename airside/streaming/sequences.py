"""Event-time pattern detection over each flight's events, which may arrive out of order.

Keyed streaming state would route all events from a stuck producer through one task, and a stream-stream join would
be quadratic in those events. Instead, these jobs write events to a journal partitioned by event-time period. Each
micro-batch reads the events for its own flights and time range, processes them with operators that split hot keys,
and writes only the matches that changed.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airside.functions.calendar import tumbling_window_index, seconds_between
from airside.operators.events import is_within_time_tolerance
from airside.operators.ordered import position_bucket, with_position, with_previous_row
from airside.operators.skew import broadcast_or_salted_join
from airside.schema import (
    EVENT_FLIGHT_SCHEMA,
    EVENT_FLIGHT_KEY,
    FLAG,
    INSTANT,
    INT,
    LIVE_EVENT_SCHEMA,
    LONG,
    TOPIC_POSITION_COLUMNS,
    TEXT,
    TOPIC_POSITION_SCHEMA,
    columns,
)
from airside.sources.deltas import DeltaTable
from airside.sources.scratch import steps
from airside.sources.tables import Table
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner

_FLIGHT_TIME_KEY = (*EVENT_FLIGHT_KEY, "event_time")
_FLIGHT_SORT_COLUMNS = (*_FLIGHT_TIME_KEY, "broker_time", *TOPIC_POSITION_COLUMNS)
_FORWARDS, _BACKWARDS = 1, -1

# One shard per bit of a long, so a set of shards fits in a single bitmask.
_NUM_SHARDS = 64

# Minimum length of a journal period. A job uses its lookback instead if that is longer.
_MIN_PERIOD = timedelta(hours=6)


def _detect_status_changes(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Flag events whose status differs from that of the flight's previous event, if it is within ``lookback``.

    Events are ordered by ``position``, so even a burst of duplicates of one message is spread across many tasks.
    """
    previous = col("previous")
    within_lookback = (
        seconds_between(previous["event_time"], col("event_time"))
        <= lookback.total_seconds()
    )
    lag_columns = ["status", "event_time", "batch_id"]
    return with_previous_row(
        events, EVENT_FLIGHT_KEY, ["position"], position_bucket(), lag_columns
    ).withColumns(
        {
            "found": coalesce(
                (col("status") != previous["status"]) & within_lookback, lit(False)
            ),
            "evidence_batch": previous["batch_id"],
            "old_status": previous["status"],
            "new_status": col("status"),
            "previous_event_time": previous["event_time"],
        }
    )


def _find_warned_cancellations(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return CANCELLED events whose flight had DELAYED events within ``lookback``, with a summary of those warnings.

    Cancellations with the same flight and timestamp share one summary. They are salted into shards, and the summary
    is replicated only to non-empty shards, which spreads hot keys at no extra cost for a single cancellation.
    """
    is_delayed = col("status") == "DELAYED"
    is_cancelled = col("status") == "CANCELLED"
    salted = events.withColumn(
        "shard", pmod(F.hash(*TOPIC_POSITION_COLUMNS), lit(_NUM_SHARDS))
    )
    timestamp_stats = salted.groupBy(*_FLIGHT_TIME_KEY).agg(
        bit_or(when(is_cancelled, expr("1L << shard"))).alias("shards"),
        count_if(is_delayed).alias("warnings"),
        F.min(when(is_delayed, col("event_time"))).alias("first_warning"),
        F.max(when(is_delayed, col("delay_minutes"))).alias("max_delay_minutes"),
        F.max(when(is_delayed, col("batch_id"))).alias("evidence_batch"),
    )
    used_shards = F.filter(
        sequence(lit(0), lit(_NUM_SHARDS - 1)),
        lambda shard: getbit("shards", shard) == 1,
    )
    summaries = _aggregate_prior_warnings(timestamp_stats, lookback).withColumn(
        "shard", explode(used_shards)
    )
    warned_cancellations = salted.filter(is_cancelled).join(
        summaries, [*_FLIGHT_TIME_KEY, "shard"]
    )
    return warned_cancellations.withColumns(
        {"cancelled_at": col("event_time"), "found": lit(True)}
    )


def _aggregate_prior_warnings(
    timestamp_stats: DataFrame, lookback: timedelta
) -> DataFrame:
    """Aggregate the warnings in the ``lookback`` window ending at each timestamp with non-null ``shards``.

    Timestamps with no warnings in their window are dropped. Time is split into blocks of length ``lookback``, so
    each window is a prefix of its own block plus a suffix of the previous block. Both are running aggregates, one
    forward and one backward, so the work is linear even for a flight with thousands of events of each status.
    """
    block = tumbling_window_index(col("event_time"), lookback)
    offset = pmod(unix_micros("event_time"), lit(lookback // timedelta(microseconds=1)))

    def build_scan_entry(
        block_index: Column, direction: int, is_input: bool, is_output: bool
    ) -> Column:
        scan_key = struct(block_index, lit(direction)).alias("scan")
        sort_key = (offset * direction).alias("step")
        return struct(
            scan_key,
            sort_key,
            lit(is_input).alias("warns"),
            lit(is_output).alias("asks"),
        )

    scan_entries = array(
        build_scan_entry(block, _FORWARDS, is_input=True, is_output=True),
        build_scan_entry(block, _BACKWARDS, is_input=False, is_output=True),
        build_scan_entry(block + 1, _BACKWARDS, is_input=True, is_output=False),
    )
    scan_window = Window.partitionBy(*EVENT_FLIGHT_KEY, "scan").orderBy("step")
    agg_funcs = {
        "warnings": F.sum,
        "first_warning": F.min,
        "max_delay_minutes": F.max,
        "evidence_batch": F.max,
    }
    running_aggs = {
        name: agg(when(col("warns"), col(name))).over(scan_window)
        for name, agg in agg_funcs.items()
    }
    return (
        timestamp_stats.select("*", inline(scan_entries))
        .withColumns(running_aggs)
        .filter(col("asks") & col("shards").isNotNull())
        .groupBy(*_FLIGHT_TIME_KEY, "shards")
        .agg(*[agg(name).alias(name) for name, agg in agg_funcs.items()])
        .filter(col("warnings") > 0)
    )


@dataclass(frozen=True)
class _LookbackJob(EventJob):
    """Base class for jobs that store per-event pattern matches based on the preceding ``lookback`` window."""

    lookback: timedelta

    @property
    @abstractmethod
    def _finding(self) -> StructType:
        """The output schema of a match."""

    @abstractmethod
    def _relevant(self, timely_events: DataFrame) -> DataFrame:
        """Filter to the events that this job processes."""

    def _arrange(self, context_events: DataFrame) -> DataFrame:
        """Prepare the events around each flight's ``first_new`` to ``last_new`` event-time range for `_find`."""
        return context_events

    @abstractmethod
    def _find(self, events: DataFrame) -> DataFrame:
        """Add the match columns, a ``found`` flag, and ``evidence_batch``, the latest batch of the supporting events.

        Events that have never matched may be omitted.
        """

    @property
    def _journal(self) -> Table:
        schema = columns(
            LIVE_EVENT_SCHEMA, broker_time=INSTANT, period=LONG, batch_id=LONG
        )
        return Table(f"{self.folder}/journal", schema, ("period", "batch_id"))

    @property
    def _findings(self) -> DeltaTable:
        """The table of matches. A late event can retract a match, which is stored as a row with ``found`` false."""
        schema = columns(self._finding, found=FLAG, batch_id=LONG)

        def get_latest_versions(versions: DataFrame) -> DataFrame:
            latest_version = max_by(struct(*schema.names), "batch_id").alias("version")
            return (
                versions.groupBy(*TOPIC_POSITION_COLUMNS)
                .agg(latest_version)
                .select("version.*")
            )

        return DeltaTable(
            f"{self.folder}/findings",
            schema,
            TOPIC_POSITION_COLUMNS,
            get_latest_versions,
        )

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        period = tumbling_window_index(
            col("event_time"), max(self.lookback, _MIN_PERIOD)
        )
        relevant_events = self._relevant(events.filter(is_within_time_tolerance()))
        return progress.for_each_batch(
            relevant_events.withColumn("period", period), self._update
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        journal = self._journal
        batch_id_col = lit(batch_id).cast(LONG)
        clustered_batch = journal.clustered(batch.withColumn("batch_id", batch_id_col))
        batch_periods = journal.replace_partitions(
            clustered_batch, periods=collect_set("period")
        )["periods"]
        new_events = journal.read_partitions(
            spark, [(period, batch_id) for period in batch_periods]
        )
        nearby_events = journal.read_partitions(
            spark,
            {(period + offset,) for period in batch_periods for offset in (-1, 0, 1)},
        )

        flight_key = struct(*EVENT_FLIGHT_KEY).alias("flight")
        event_time = col("event_time")
        gap_seconds = greatest(
            seconds_between(event_time, col("first_new")),
            seconds_between(col("last_new"), event_time),
        )
        with steps() as materialize:
            time_ranges = materialize(
                new_events.groupBy(flight_key).agg(
                    F.min(event_time).alias("first_new"),
                    F.max(event_time).alias("last_new"),
                )
            )
            context_events = broadcast_or_salted_join(
                nearby_events.select("*", flight_key),
                time_ranges,
                "flight",
                struct(*TOPIC_POSITION_COLUMNS),
            ).drop("flight")
            events = materialize(
                self._arrange(
                    context_events.filter(gap_seconds <= self.lookback.total_seconds())
                )
            ).rows
            is_new = col("batch_id") == batch_id
            has_new_evidence = col("evidence_batch") == batch_id
            is_changed = when(is_new, col("found")).otherwise(has_new_evidence)
            self._findings.add(
                self._find(events)
                .filter(is_changed)
                .withColumn("batch_id", batch_id_col),
                batch_id,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._findings.read(spark).filter("found").select(*self._finding.names)


@dataclass(frozen=True)
class StatusChanges(_LookbackJob):
    """Emit a row for each flight status change. A flight id is treated as new after a gap longer than ``lookback``."""

    lookback: timedelta = timedelta(hours=6)

    _finding = columns(
        TOPIC_POSITION_SCHEMA,
        EVENT_FLIGHT_SCHEMA,
        event_time=INSTANT,
        old_status=TEXT,
        new_status=TEXT,
        previous_event_time=INSTANT,
    )

    def _relevant(self, timely_events: DataFrame) -> DataFrame:
        return timely_events.dropna(subset=["flight_id", "status"])

    def _arrange(self, context_events: DataFrame) -> DataFrame:
        """Keep the events in the time range of each flight's new events, plus the nearest one on either side."""
        event = struct(*_FLIGHT_SORT_COLUMNS, "status", "batch_id")
        is_before = col("event_time") < col("first_new")
        is_after = col("event_time") > col("last_new")
        nearest = array_compact(
            array(F.max(when(is_before, event)), F.min(when(is_after, event)))
        ).alias("nearest")
        boundary_events = (
            context_events.filter(is_before | is_after)
            .groupBy(*EVENT_FLIGHT_KEY)
            .agg(nearest)
            .select(inline("nearest"))
        )
        in_range_events = context_events.filter(~is_before & ~is_after).select(
            boundary_events.columns
        )
        return with_position(
            boundary_events.union(in_range_events), _FLIGHT_SORT_COLUMNS
        )

    def _find(self, events: DataFrame) -> DataFrame:
        return _detect_status_changes(events, self.lookback)


@dataclass(frozen=True)
class WarnedCancellations(_LookbackJob):
    """Detect cancellations preceded by delay messages, to show how long passengers were kept waiting."""

    lookback: timedelta = timedelta(hours=3)

    _finding = columns(
        TOPIC_POSITION_SCHEMA,
        flight_id=TEXT,
        cancelled_at=INSTANT,
        warnings=LONG,
        first_warning=INSTANT,
        max_delay_minutes=INT,
    )

    def _relevant(self, timely_events: DataFrame) -> DataFrame:
        return timely_events.dropna(subset=EVENT_FLIGHT_KEY).filter(
            col("status").isin("DELAYED", "CANCELLED")
        )

    def _find(self, events: DataFrame) -> DataFrame:
        return _find_warned_cancellations(events, self.lookback)
