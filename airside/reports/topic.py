"""Health reports on status topic records: missing offsets, idle periods, and late or out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    shiftright,
    when,
)

from airside.functions.calendar import tumbling_window_index, seconds_between
from airside.operators.events import TIME_TOLERANCE, is_malformed, parse_events
from airside.operators.ordered import with_preceding_aggregates
from airside.schema import TOPIC_POSITION_COLUMNS
from airside.sources.scratch import materialize

# Each topic partition is processed in buckets of 65,536 offsets.
_OFFSET_BUCKET_BITS = 16


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Count offset gaps, malformed records, and late and out-of-order events per topic partition."""
    offset = col("topic_offset")
    event_time = col("event_time")
    parsed = parse_events(records).withColumn(
        "event_time", when(~is_malformed(), event_time)
    )
    lag = seconds_between(event_time, col("broker_time"))
    parsed = materialize(
        parsed.select(
            *TOPIC_POSITION_COLUMNS,
            "event_time",
            is_malformed().alias("malformed"),
            lag.alias("lag")
        )
    )
    offset_bucket = shiftright(offset, _OFFSET_BUCKET_BITS)
    running_max_cols = {"last_offset": offset, "newest": event_time}
    return (
        with_preceding_aggregates(
            parsed,
            ["topic_partition"],
            ["topic_offset"],
            offset_bucket,
            F.max,
            **running_max_cols
        )
        .groupBy("topic_partition")
        .agg(
            count("*").alias("records"),
            count_if(offset - col("last_offset") > 1).alias("gaps"),
            (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
            count_if("malformed").alias("malformed_records"),
            count_if(col("lag") > TIME_TOLERANCE.total_seconds()).alias("late_events"),
            count_if(event_time < col("newest")).alias("out_of_order_events"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def find_idle_periods(
    records: DataFrame, idle_threshold: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find periods longer than ``idle_threshold`` with no records in a topic partition, such as producer outages.

    A partition that never resumes is idle until the topic's latest record, and its period is flagged ``is_open``.
    No idle period fits inside a tumbling window of length ``idle_threshold``, so only the first and last record of
    each window are needed.
    """
    window_bounds = records.groupBy(
        "topic_partition",
        tumbling_window_index(col("broker_time"), idle_threshold).alias("period"),
    ).agg(
        F.min("broker_time").alias("first_record"),
        F.max("broker_time").alias("silent_from"),
    )
    resumed_at = lead("first_record").over(
        Window.partitionBy("topic_partition").orderBy("first_record")
    )
    return (
        window_bounds.withColumn("resumed", resumed_at)
        .withColumn(
            "silent_until",
            coalesce("resumed", records.agg(F.max("broker_time")).scalar()),
        )
        .withColumn(
            "silent_seconds", seconds_between(col("silent_from"), col("silent_until"))
        )
        .filter(col("silent_seconds") > idle_threshold.total_seconds())
        .withColumn("is_open", isnull("resumed"))
        .drop("first_record", "resumed", "period")
    )
