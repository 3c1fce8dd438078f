"""JDBC access to the relational database that serves the dashboards.

Spark commits JDBC writes per task. If an executor is lost just after a commit, the task is retried and
inserts duplicate rows, so neither write strategy here relies on a plain append alone.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airside.session import run_concurrently, is_local_mode

SETTINGS_PREFIX = "spark.airside.jdbc."


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL and Spark JDBC options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_round_trip: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.airside.jdbc.*``, or None if no ``url`` is set."""
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            return None
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database for running jobs in local mode without a server."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Executors cannot reach an in-process database. Set {SETTINGS_PREFIX}url"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:airside_{uuid4().hex};create=true")

    def read(
        self, spark: SparkSession, table: str, conditions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table or parenthesized subquery, with one partition per SQL predicate in ``conditions``, if given."""
        predicates = None if conditions is None else list(conditions) or ["1 = 0"]
        properties = {"fetchsize": str(self.rows_per_round_trip), **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def create(self, template_df: DataFrame, table: str) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist."""
        self.append(template_df.limit(0), table)

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert rows, creating the table if it is missing."""
        write_options = {
            "numPartitions": str(self.max_connections),
            "batchsize": str(self.rows_per_round_trip),
        }
        self.storable(rows).write.jdbc(
            self.url, table, mode="append", properties={**write_options, **self.options}
        )

    def storable(self, rows: DataFrame) -> DataFrame:
        """Replace NUL in string columns with U+FFFD for PostgreSQL, which would otherwise reject the whole batch."""
        if not self.url.startswith("jdbc:postgresql:"):
            return rows
        string_columns = [
            name for name, data_type in rows.dtypes if data_type == "string"
        ]
        return rows.withColumns(
            {name: F.replace(name, lit("\0"), lit("\ufffd")) for name in string_columns}
        )

    def replace(self, rows: DataFrame, table: str) -> int:
        """Atomically replace a table's contents with ``rows`` and return the row count."""
        return self.replace_together({table: rows})[table]

    def replace_together(self, table_dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically replace the contents of one or more tables and return the row count of each.

        Data is loaded concurrently into staging tables, then copied and validated by row count in one transaction.
        Dashboards never see a partial load, and the target tables keep their grants, indexes and views.
        """
        spark = next(iter(table_dfs.values())).sparkSession
        for table, rows in table_dfs.items():
            self.create(rows, table)
        with ExitStack() as cleanup:
            staging = {
                table: cleanup.enter_context(self._staging(rows, table))
                for table, rows in table_dfs.items()
            }

            def load_staging(table: str) -> int:
                self.append(table_dfs[table], staging[table])
                return table_dfs[table].count()

            expected = run_concurrently(
                spark, {table: partial(load_staging, table) for table in table_dfs}
            )
            with self._transaction(spark) as statement:
                for table, rows in table_dfs.items():
                    cols, source = quote_identifiers(rows.columns), staging[table]
                    statement.execute(f"DELETE FROM {table}")
                    inserted = statement.executeUpdate(
                        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {source}"
                    )
                    if inserted != expected[table]:
                        raise RuntimeError(
                            f"{inserted} rows instead of {expected[table]} were staged for {table}"
                        )
        return expected

    def delete_matching(self, keys_df: DataFrame, table: str) -> int:
        """Atomically delete rows that match ``keys_df`` on all of its columns and return the number deleted."""
        with self._staging(keys_df, table) as staging:
            self.append(keys_df, staging)
            join_condition = " AND ".join(
                f'doomed."{name}" = {table}."{name}"' for name in keys_df.columns
            )
            index_name = f"{staging.rpartition('.')[2]}_key"
            with self._transaction(keys_df.sparkSession) as statement:
                statement.execute(
                    f"CREATE INDEX {index_name} ON {staging} ({quote_identifiers(keys_df.columns)})"
                )
                return statement.executeUpdate(
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} doomed WHERE {join_condition})"
                )

    def create_keyed(
        self, template_df: DataFrame, table: str, key_columns: Sequence[str]
    ) -> None:
        """Create a table with the schema of ``template_df`` and a unique index on ``key_columns``, if missing."""
        self.create(template_df, table)
        db_schema, _, name = table.rpartition(".")
        index_name = f"{name}_key"
        with self._transaction(template_df.sparkSession) as statement:
            metadata = statement.getConnection().getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            indexes = metadata.getIndexInfo(
                None,
                normalize_case(db_schema) or None,
                normalize_case(name),
                True,
                True,
            )
            existing_indexes = set()
            while indexes.next():
                existing_indexes.add(indexes.getString("INDEX_NAME"))
            if normalize_case(index_name) not in existing_indexes:
                statement.execute(
                    f"CREATE UNIQUE INDEX {index_name} ON {table} ({quote_identifiers(key_columns)})"
                )

    @contextmanager
    def _staging(self, template_df: DataFrame, table: str) -> Iterator[str]:
        """Create an empty staging table for ``table``, yield its name and drop it on exit."""
        staging = f"{table}_{uuid4().hex[:8]}"
        self.create(template_df, staging)
        try:
            yield staging
        finally:
            with self._transaction(template_df.sparkSession) as statement:
                statement.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def quote_identifiers(names: Iterable[str]) -> str:
    """Return comma-separated column names, double-quoted as in the tables Spark creates."""
    return ", ".join(f'"{name}"' for name in names)


def get_session_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new in-process one."""
    return Database.configured(spark) or Database.in_process(spark)
