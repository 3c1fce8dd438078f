"""Test data builders. All airports, airlines, flights and messages here are synthetic."""

import json
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from airside.dataset import SOURCE_SCHEMAS
from airside.streaming.progress import StreamRunner

NOON = datetime(2025, 1, 2, 12)


def minutes_after_noon(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` minutes after `NOON`."""
    return NOON + timedelta(minutes=minutes)


def make_report(number: int | None = 1, **overrides: object) -> dict:
    """Build a minimal valid raw report for a flight number. Optional fields are unset unless overridden."""
    return {
        "source_file": "march.csv",
        "flightdate": "2024-03-04",
        "reporting_airline": "Z1",
        "flight_number_reporting_airline": None if number is None else str(number),
        "origin": "AAA",
        "dest": "BBB",
        "crsdeptime": "0800",
        **overrides,
    }


def make_revision(
    revision_id: int, day: int, number: int = 1, **overrides: object
) -> dict:
    """Build a report revision delivered ``day`` days after `NOON`. See `make_report` for the defaults."""
    return make_report(
        number,
        revision_id=revision_id,
        delivered_at=NOON + timedelta(days=day),
        **overrides,
    )


def make_message(minutes: float = 0, **overrides: object) -> str:
    """Build the JSON payload of a status event with an event time ``minutes`` minutes after `NOON`."""
    flight = {
        "flight_id": "FL1",
        "airline": "Zed Air",
        "origin": "AAA",
        "destination": "BBB",
    }
    state = {
        "status": "ON_TIME",
        "delay_minutes": 0,
        "event_time": minutes_after_noon(minutes).isoformat(),
    }
    return json.dumps(flight | state | overrides)


def make_record(
    offset: int, payload: str | None, received_minutes: float = 0, partition: int = 0
) -> dict:
    """Build a topic record with a broker time ``received_minutes`` minutes after `NOON`."""
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "broker_time": minutes_after_noon(received_minutes),
        "payload": payload,
    }


def make_event(
    offset: int, minutes: float, lag: float = 0, **overrides: object
) -> dict:
    """Build a topic record whose `make_message` payload reached the broker ``lag`` minutes after its event time."""
    return make_record(offset, make_message(minutes, **overrides), minutes + lag)


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named source table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named source table."""
    return spark.createDataFrame(make_arrow_table(table, rows), SOURCE_SCHEMAS[table])


def write_dataset(
    folder: Path, base: Path | None = None, **tables: Iterable[dict]
) -> str:
    """Write every source table as Parquet, appending the given rows to those of the optional ``base`` dataset."""
    for name in SOURCE_SCHEMAS:
        rows = make_arrow_table(name, tables.get(name, ()))
        if base:
            rows = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet", schema=rows.schema), rows]
            )
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


class MicroBatchFeeder:
    """Feeds a streaming job one micro-batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table: str,
        start: Callable[..., StreamingQuery],
    ) -> None:
        self.table, self.start = table, start
        self.landing = folder / "landing"
        self.checkpoint = folder / "checkpoint"
        self.landing.mkdir()
        self.stream = spark.readStream.schema(SOURCE_SCHEMAS[table]).parquet(
            str(self.landing)
        )

    def deliver(self, *rows: dict) -> None:
        """Write the rows to the landing directory as one file and run the job."""
        pq.write_table(
            make_arrow_table(self.table, rows), self.landing / f"{uuid4().hex}.parquet"
        )
        self.restart()

    def restart(self) -> None:
        """Run the job from its checkpoint until all available input is processed."""
        self.start(
            self.stream, progress=StreamRunner(str(self.checkpoint))
        ).awaitTermination()

    def deliver_twice(self, *rows: dict) -> None:
        """Deliver the rows, then replay their batch to simulate a crash just before the checkpoint commit."""
        batch_id = len(list(self.checkpoint.glob("commits/[0-9]*")))
        self.deliver(*rows)
        for log, first_deleted_id in (("commits", batch_id), ("offsets", batch_id + 1)):
            for entry in (self.checkpoint / log).iterdir():
                if int(entry.name.lstrip(".").split(".")[0]) >= first_deleted_id:
                    entry.unlink()
        self.restart()
