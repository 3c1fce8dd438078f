"""Parquet tables with full overwrites, dynamic partition overwrites and idempotent batch appends."""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from airside.sources import files

# Values for all partition columns, or for a prefix of them.
Partition = tuple

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet folder with a known schema, optionally partitioned by integer or date columns.

    Writes store only the schema's columns. They return the row count as ``rows``, plus any aggregates passed
    as ``metrics``. These are collected during the write to avoid a second pass.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Raise if the table does not exist."""
        return self.read_folders(spark, [self.path])

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read all rows. The result is empty if the table does not exist, e.g. before the first micro-batch."""
        return self.read_partitions(spark, [()])

    def read_partitions(
        self, spark: SparkSession, partitions: Iterable[Partition]
    ) -> DataFrame:
        """Read the given partitions without opening or listing any other folders."""
        folders = map(self._folder, partitions)
        return self.read_folders(
            spark, [folder for folder in folders if files.exists(spark, folder)]
        )

    def read_folders(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Read the rows in the given table folders."""
        if not folders:
            return create_empty_df(spark, self.schema)
        options = (
            {"basePath": self.path}
            if self.partition_by
            else {"recursiveFileLookup": "true"}
        )
        return (
            spark.read.schema(self.schema)
            .options(**options)
            .parquet(*folders)
            .selectExpr(*self.schema.names)
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition columns for fewer, evenly sized files. Large partitions are split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def overwrite(self, rows: DataFrame, **metrics: Column) -> dict:
        """Overwrite the entire table."""
        return self._write(rows, self.path, "overwrite", False, metrics)

    def replace_partitions(self, rows: DataFrame, **metrics: Column) -> dict:
        """Overwrite the partitions present in ``rows``. They are replaced one at a time after all tasks succeed."""
        return self._write(rows, self.path, "overwrite", True, metrics)

    def append(self, rows: DataFrame) -> dict:
        """Append rows to the table."""
        return self._write(rows, self.path, "append", False, {})

    def append_batch(self, rows: DataFrame, batch_id: int) -> dict:
        """Write a micro-batch to its own folder, so that a replay overwrites the previous attempt."""
        return self._write(
            rows, f"{self.path}/batch_id={batch_id}", "overwrite", False, {}
        )

    def _folder(self, partition: Partition) -> str:
        values = [
            NULL_PARTITION_NAME if value is None else value for value in partition
        ]
        return "/".join(
            [
                self.path,
                *[f"{name}={value}" for name, value in zip(self.partition_by, values)],
            ]
        )

    def _write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        dynamic_overwrite: bool,
        metrics: dict,
    ) -> dict:
        """Write rows and collect metrics in the write stage, where retried tasks are not double-counted."""
        observation = Observation()
        metric_exprs = [
            metric.alias(name)
            for name, metric in {"rows": count("*"), **metrics}.items()
        ]
        writer = (
            rows.observe(observation, *metric_exprs)
            .selectExpr(*self.schema.names)
            .write.mode(mode)
        )
        writer.option(
            "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
        )
        # Reusing an attempt ID would also commit completed task output that a killed job left in the folder.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(*self.partition_by).parquet(path)
        return observation.get
