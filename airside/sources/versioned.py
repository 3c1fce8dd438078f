"""Partitioned Parquet tables with atomic writes."""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, concat_ws, lit
from pyspark.sql.types import StructType

from airside.schema import INT, columns
from airside.session import cached, create_isolated_session
from airside.sources.manifest import Manifest, UncommittedTableError, is_replay
from airside.sources.tables import NULL_PARTITION_NAME, Table


def create_write_session(spark: SparkSession) -> SparkSession:
    """Create a session for data already clustered by partition, using concurrent file writers to avoid a sort."""
    return create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "32"}
    )


@dataclass(frozen=True)
class StagedWrite:
    """A write whose files are staged but not yet committed.

    ``metrics`` holds the write metrics, ``read`` returns the staged rows, and ``commit`` makes them visible to
    readers. Keyword arguments to ``commit`` are saved as the table's `notes` in the same atomic step.
    """

    metrics: dict
    read: Callable[[], DataFrame]
    commit: Callable[..., None]


@dataclass(frozen=True)
class VersionedTable:
    """A table with two folders per partition, such as ``year=2024/month=3/version=0`` and ``version=1``.

    A manifest tracks the active folders. Writes go to the inactive ones and then update the manifest, so a write can
    read from the table itself, a failure leaves the previous version intact, and in-flight reads survive one write.
    Partitions are identified by folder name, such as ``year=2024/month=3``. Files are sorted by ``sort_by``.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Raise `UncommittedTableError` if nothing is committed."""
        return self._read(spark, self._finished(spark)["versions"])

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read all rows. The result is empty if nothing is committed, e.g. before the first micro-batch."""
        return self._read(spark, self._record(spark).get("versions", {}))

    def read_partitions(
        self, spark: SparkSession, partitions: Iterable[str]
    ) -> DataFrame:
        """Read the given partitions without opening or listing any other folders."""
        versions = self._record(spark).get("versions", {})
        return self._read(
            spark,
            {
                partition: versions[partition]
                for partition in partitions
                if partition in versions
            },
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the non-empty partitions. Raise `UncommittedTableError` if nothing is committed."""
        return sorted(self._finished(spark)["versions"])

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        values = {
            name: coalesce(col(name).cast("string"), lit(NULL_PARTITION_NAME))
            for name in self.partition_by
        }
        return concat_ws(
            "/", *[concat(lit(f"{name}="), value) for name, value in values.items()]
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the distinct partitions in ``rows``. Only one name per partition is collected to the driver."""
        return sorted(
            name for (name,) in rows.select(self.partition_name()).distinct().collect()
        )

    def notes(self, spark: SparkSession) -> dict:
        """Return the commit metadata recorded since the table was last overwritten."""
        return {
            name: value
            for name, value in self._record(spark).get("notes", {}).items()
            if value is not None
        }

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition columns for fewer, evenly sized files. Large partitions are split across tasks."""
        return rows.hint("rebalance", *self.partition_by)

    def overwrite(self, rows: DataFrame, **metrics: Column) -> dict:
        """Overwrite the entire table and return the row count as ``rows``, plus any additional ``metrics``."""
        base_record = self._record(rows.sparkSession)
        staged = self.draft(rows, base_record.get("versions", {}), **metrics)
        staged.commit(**dict.fromkeys(base_record.get("notes", {})))
        return staged.metrics

    def replace_partitions(
        self, rows: DataFrame, dropping: Collection[str] = (), **metrics: Column
    ) -> dict:
        """Overwrite the partitions present in ``rows`` and drop those in ``dropping`` that receive no new rows."""
        staged = self.draft(rows, dropping, **metrics)
        staged.commit()
        return staged.metrics

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        cache: bool = True,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes_df``.

        If ``batch_id`` is given, replayed batches are skipped, so ``combine`` can safely sum counts. ``changes_df`` is
        cached because it is read twice. Disable ``cache`` if it derives from cached data, to avoid caching it twice.
        """
        spark = changes_df.sparkSession
        notes = {} if batch_id is None else {"batch_id": batch_id}
        if notes and is_replay(batch_id, self.notes(spark)):
            return
        with cached(changes_df) if cache else nullcontext():
            existing_df = self.read_partitions(
                spark, self.partitions_of(changes_df)
            ).selectExpr(*changes_df.columns)
            self.draft(self.clustered(combine(existing_df.union(changes_df)))).commit(
                **notes
            )

    def catch_up(
        self,
        spark: SparkSession,
        source: "VersionedTable",
        derive: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Recompute partitions that changed in an identically partitioned ``source`` and return the written row count.

        Each write records a change token per partition in ``stamps``, and derived partitions inherit their source's
        token. If a job stops between writing the two tables, the next call detects the mismatch.
        """
        expected = source._finished(spark)["stamps"]
        current = self._record(spark).get("stamps")
        if current == expected:
            return 0
        stale = {
            partition for partition, _ in expected.items() ^ (current or {}).items()
        }
        staged = self.draft(
            derive(source.read_partitions(create_write_session(spark), stale)),
            stale,
            expected,
        )
        staged.commit()
        return staged.metrics["rows"]

    def draft(
        self,
        rows: DataFrame,
        dropping: Collection[str] = (),
        stamps: Mapping[str, str] | None = None,
        **metrics: Column,
    ) -> StagedWrite:
        """Stage a `replace_partitions` write so that callers can validate rows or add metadata before committing."""
        spark = rows.sparkSession
        base_record = self._record(rows.sparkSession)
        next_versions = {
            partition: 1 - version
            for partition, version in base_record.get("versions", {}).items()
        }
        is_v1 = self.partition_name().isin(
            [partition for partition, version in next_versions.items() if version]
        )
        df = rows.withColumn("version", is_v1.cast(INT))
        if self.sort_by:
            df = df.sortWithinPartitions(*self._files.partition_by, *self.sort_by)
        write_metrics = self._files.replace_partitions(
            df, partitions=collect_set(self.partition_name()), **metrics
        )
        new_versions = {
            partition: next_versions.get(partition, 0)
            for partition in write_metrics.pop("partitions")
        }
        new_stamps = {
            partition: stamps[partition] if stamps else uuid4().hex
            for partition in new_versions
        }

        def commit(**notes: object) -> None:
            def prune(field: str) -> dict:
                return {
                    name: value
                    for name, value in base_record.get(field, {}).items()
                    if name not in dropping
                }

            changes = {
                "versions": prune("versions") | new_versions,
                "stamps": prune("stamps") | new_stamps,
            }
            Manifest(self.path).replace(
                spark,
                base_record,
                **changes,
                notes=base_record.get("notes", {}) | notes,
            )

        return StagedWrite(
            write_metrics, lambda: self._read(spark, new_versions), commit
        )

    @property
    def _files(self) -> Table:
        return Table(
            self.path,
            columns(self.schema, version=INT),
            (*self.partition_by, "version"),
        )

    def _record(self, spark: SparkSession) -> dict:
        return Manifest(self.path).read(spark)

    def _finished(self, spark: SparkSession) -> dict:
        if not (record := self._record(spark)):
            raise UncommittedTableError(f"No write to {self.path} has finished")
        return record

    def _read(self, spark: SparkSession, versions: Mapping[str, int]) -> DataFrame:
        folders = [
            f"{self.path}/{partition}/version={version}"
            for partition, version in sorted(versions.items())
        ]
        return self._files.read_folders(spark, folders).drop("version")
