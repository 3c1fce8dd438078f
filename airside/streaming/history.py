"""Streaming jobs that enrich live events with historical flight data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    floor,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from airside.functions.numbers import or_zero
from airside.models.delay_risk import DelayRiskModel
from airside.operators.skew import broadcast_or_salted_join
from airside.schema import (
    INT,
    LONG,
    NUMBER,
    TOPIC_POSITION_COLUMNS,
    TEXT,
    TOPIC_POSITION_SCHEMA,
    columns,
)
from airside.session import cached
from airside.sources.scratch import steps
from airside.sources.tables import Table
from airside.streaming.job import EventJob
from airside.streaming.progress import StreamRunner

# Columns shared by live events and historical flights, used as join keys and model features.
_AIRLINE_ROUTE_SCHEMA = columns(airline=TEXT, origin=TEXT, destination=TEXT)


def to_airline_route_delays(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return flights with a known arrival delay, with airline and route columns matching the event schema."""
    airline_names = airlines.selectExpr(
        "airline_code AS reporting_airline", "airline_name AS airline"
    )
    known_delays = flights.dropna(subset="arrdelayminutes")
    return known_delays.join(
        airline_names, "reporting_airline", "left"
    ).withColumnRenamed("dest", "destination")


@dataclass(frozen=True)
class HistoryComparison(EventJob):
    """Compare each event with the historical arrival delays for its airline and route. Call `learn` first."""

    @property
    def _history(self) -> Table:
        distribution = ArrayType(columns(minute=LONG, share=NUMBER))
        stats_schema = columns(
            history_flights=LONG, history_avg_delay=NUMBER, distribution=distribution
        )
        return Table(
            f"{self.folder}/history",
            columns(columns(service=_AIRLINE_ROUTE_SCHEMA), stats_schema),
        )

    @property
    def _compared(self) -> Table:
        event_schema = columns(TOPIC_POSITION_SCHEMA, flight_id=TEXT, delay_minutes=INT)
        stats_schema = columns(
            history_flights=LONG, history_avg_delay=NUMBER, history_share_below=NUMBER
        )
        return Table(f"{self.folder}/compared", columns(event_schema, stats_schema))

    def learn(self, flights: DataFrame, airlines: DataFrame) -> None:
        """Write one row per ``service`` (airline and route) with its cumulative delay distribution.

        The distribution holds the ``share`` of flights up to each whole ``minute`` of delay. Whole-minute buckets
        lose no precision, because event delays are integers too.
        """
        service_window = Window.partitionBy("service")
        cumulative_share = F.sum("flights").over(
            service_window.orderBy("minute")
        ) / F.sum("flights").over(service_window)
        self._history.overwrite(
            to_airline_route_delays(flights, airlines)
            .dropna(subset="airline")
            .groupBy(
                struct(*_AIRLINE_ROUTE_SCHEMA.names).alias("service"),
                floor("arrdelayminutes").alias("minute"),
            )
            .agg(count("*").alias("flights"), F.sum("arrdelayminutes").alias("minutes"))
            .withColumn("share", cumulative_share)
            .groupBy("service")
            .agg(
                F.sum("flights").alias("history_flights"),
                (F.sum("minutes") / F.sum("flights")).alias("history_avg_delay"),
                collect_list(struct("minute", "share")).alias("distribution"),
            )
        )

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        lookup_key = struct(
            struct(*_AIRLINE_ROUTE_SCHEMA.names).alias("service"), "delay_minutes"
        ).alias("question")
        return progress.for_each_batch(
            events.select(
                *TOPIC_POSITION_COLUMNS, "flight_id", "delay_minutes", lookup_key
            ),
            self._compare,
        )

    def _compare(self, batch: DataFrame, batch_id: int) -> None:
        """Look up historical statistics once per distinct service and delay, then join them back to the events."""
        shorter_delays = F.filter(
            "distribution", lambda bucket: bucket["minute"] < col("delay_minutes")
        )
        share_below = when(
            col("delay_minutes").isNotNull(),
            or_zero(array_max(shorter_delays["share"])),
        )
        with cached(batch) as events, steps() as materialize:
            lookup_keys = materialize(
                events.select("question").distinct().select("question", "question.*")
            )
            history_stats = broadcast_or_salted_join(
                self._history.read(batch.sparkSession),
                lookup_keys,
                "service",
                "service",
            ).select(
                "question",
                "history_flights",
                "history_avg_delay",
                share_below.alias("history_share_below"),
            )
            enriched = broadcast_or_salted_join(
                events,
                materialize(history_stats),
                "question",
                struct(*TOPIC_POSITION_COLUMNS),
                "left",
            )
            self._compared.append_batch(
                enriched.fillna({"history_flights": 0}), batch_id
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._compared.read_or_empty(spark)


@dataclass(frozen=True)
class DelayScoring(EventJob):
    """Score each event with the delay probability for its airline and route. Call `learn` first."""

    @property
    def _model_path(self) -> str:
        return f"{self.folder}/model"

    @property
    def _scored(self) -> Table:
        return Table(
            f"{self.folder}/scored",
            columns(
                TOPIC_POSITION_SCHEMA,
                _AIRLINE_ROUTE_SCHEMA,
                status=TEXT,
                delay_probability=NUMBER,
            ),
        )

    def learn(self, flights: DataFrame, airlines: DataFrame) -> None:
        """Train the model on historical flights and save it for the streaming query to load."""
        DelayRiskModel.train(
            to_airline_route_delays(flights, airlines),
            _AIRLINE_ROUTE_SCHEMA.names,
            self._model_path,
        )

    def start(self, events: DataFrame, progress: StreamRunner) -> StreamingQuery:
        scored = (
            DelayRiskModel.load(self._model_path)
            .score(events)
            .select(*self._scored.schema.names)
        )
        return progress.append_files(scored, self._scored.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._scored.read_or_empty(spark)
