"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from airside.session import is_local_mode
from airside.sources import files


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like `create_scratch_folder`, but delete the folder when the context exits."""
    folder = _create_temp_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


class Step:
    """A DataFrame materialized to its own scratch table.

    ``rows`` reads from the table. ``count`` and the aggregates in ``metrics`` are collected during the write.
    """

    def __init__(self, rows: DataFrame, **metrics: Column) -> None:
        spark = rows.sparkSession
        observation = Observation()
        self._folder = _create_temp_folder(spark, "step")
        metric_exprs = [
            metric.alias(name)
            for name, metric in {"rows": count("*"), **metrics}.items()
        ]
        rows.observe(observation, *metric_exprs).write.mode("append").parquet(
            self._folder.path
        )
        self.metrics = observation.get
        self.count = self.metrics["rows"]
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def size_in_bytes(self) -> int:
        """Return the total size of the table's files."""
        return files.size_in_bytes(self.rows.sparkSession, self._folder.path)

    def followed_by(self, rows: DataFrame, **metrics: Column) -> "Step":
        """Materialize the next iteration, which may read from this step, and then delete this step."""
        next_step = Step(rows, **metrics)
        self.discard()
        return next_step

    def discard(self) -> None:
        """Delete the table. DataFrames that depend on it must not be evaluated afterwards."""
        self._folder.remove()


@contextmanager
def steps() -> Iterator[Callable[..., Step]]:
    """Yield a `Step` factory. All steps it creates are deleted when the context exits."""
    with ExitStack() as cleanup:

        def create_step(rows: DataFrame, **metrics: Column) -> Step:
            step = Step(rows, **metrics)
            cleanup.callback(step.discard)
            return step

        yield create_step


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back. The table is deleted on application exit.

    This truncates the lineage and gives the optimizer accurate size statistics: a later join broadcasts the
    result only if it is within ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return Step(rows).rows


def _create_temp_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return files.TemporaryFolder(
        spark, checkpoint_dir or tempfile.gettempdir(), f"airside-{purpose}"
    )
