"""JDBC access to source tables and the rating history in a relational database.

Executors read and write rows in parallel. The Spark driver only issues the statements that create
tables and merge staged rows, so the JDBC jar must also be on the driver's classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.periods import Period
from lastleg.sources.history import to_storage_types
from lastleg.sources.schemas import (
    DATE,
    EVENT_TIME_COLUMNS,
    RATINGS_SCHEMA,
    REQUIRED_COLUMNS,
    RIDER_DAY_KEY,
    SCHEMAS,
    TEXT,
)
from lastleg.sources.tables import Tables

SETTING_PREFIX = "spark.lastleg.jdbc."
_JDBC_BATCH_SIZE = 10_000
_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """A JDBC client with its URL and credentials. ``connections`` caps read and write parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Build from ``spark.lastleg.jdbc.url`` and, if set, ``.user``, ``.password`` and ``.connections``."""
        url, user, password, connections = (
            spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password", "connections")
        )
        if not url:
            raise ValueError(f"set {SETTING_PREFIX}url to the database's JDBC address")
        return cls(spark, url, user, password, int(connections or cls.connections))

    def tables(self, **names: str) -> Tables:
        """Return the source tables. ``names`` maps logical to physical table names where they differ."""
        return _DatabaseTables(self, names)

    def read(
        self,
        table: str,
        schema: StructType,
        key: str,
        spanning: str = _ALL_ROWS_PREDICATE,
    ) -> DataFrame:
        """Read a table in parallel with the given schema, range-partitioned on ``key``.

        Partition bounds come from the rows matching the SQL predicate ``spanning``. The outer partitions
        are unbounded and the first includes null keys, so every row of the table is read exactly once.
        """
        options = {
            "url": self.url,
            **self._login,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": True,
        }
        bounds_query = f"SELECT MIN({self.quote(key)}) AS low, MAX({self.quote(key)}) AS high FROM {table} WHERE {spanning}"
        lower, upper = (
            self.spark.read.format("jdbc").load(query=bounds_query, **options).first()
        )
        if lower is not None:
            options.update(
                partitionColumn=key,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return self.spark.read.format("jdbc").load(
            dbtable=table, customSchema=schema.toDDL(), **options
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors. Task retries may insert duplicates."""
        options = {
            "url": self.url,
            **self._login,
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
        }
        df.write.format("jdbc").save(mode="append", dbtable=table, **options)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def quote(self, *columns: str) -> str:
        """Return comma-separated column names, quoted with the database's identifier quote character."""
        return ", ".join(
            f"{self._quote_mark}{name}{self._quote_mark}" for name in columns
        )

    @cached_property
    def _quote_mark(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @property
    def _login(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._login)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


class _DatabaseTables(Tables):
    """JDBC source tables. Event IDs increase over time, so partition bounds use only the requested period's IDs."""

    def __init__(
        self, database: Database, names: dict[str, str], period: Period | None = None
    ) -> None:
        def load_table(table: str) -> DataFrame:
            bounds_predicate = (
                _period_predicate(database, table, period)
                if period and table in EVENT_TIME_COLUMNS
                else _ALL_ROWS_PREDICATE
            )
            return database.read(
                names.get(table, table),
                SCHEMAS[table],
                SCHEMAS[table].names[0],
                bounds_predicate,
            )

        super().__init__(database.spark, load_table)
        self._database, self._names = database, names

    def during(self, days: date | Period | None) -> Tables:
        if days is None:
            return self
        return Tables.during(
            _DatabaseTables(self._database, self._names, Period.of(days)), days
        )


def _period_predicate(database: Database, table: str, period: Period) -> str:
    column = database.quote(EVENT_TIME_COLUMNS[table])
    if SCHEMAS[table][EVENT_TIME_COLUMNS[table]].dataType == DATE:
        return f"{column} BETWEEN {{d '{period.first}'}} AND {{d '{period.last}'}}"
    return f"{column} BETWEEN {{ts '{period.first} 00:00:00'}} AND {{ts '{period.last} 23:59:59'}}"


class DatabaseHistory:
    """Rating history in a database table keyed on rider and date. Each upsert is applied in one transaction.

    City names longer than ``city_length`` fail the upsert and are never truncated.
    """

    def __init__(
        self, database: Database, table: str = "rating_history", city_length: int = 4000
    ) -> None:
        self.database = database
        self.table = table
        self.city_length = city_length

    def create(self) -> None:
        """Create the empty table. The database raises an error if it already exists."""
        # Lead the primary key with date so a daily run reads and updates only a narrow index range.
        primary_key = self.database.quote("date", "rider_id")
        self.database.execute(
            f"CREATE TABLE {self.table} ({self._column_definitions()}, PRIMARY KEY ({primary_key}))"
        )

    def drop(self) -> None:
        """Drop the table and its rows."""
        self.database.execute(f"DROP TABLE {self.table}")

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to a period. The filter is pushed down to the database."""
        if period is None:
            return self.database.read(self.table, RATINGS_SCHEMA, key="date").select(
                *RATINGS_SCHEMA.names
            )
        date_filter = f"{self.database.quote('date')} BETWEEN {{d '{period.first}'}} AND {{d '{period.last}'}}"
        df = self.database.read(
            self.table, RATINGS_SCHEMA, key="rider_id", spanning=date_filter
        )
        return df.where(period.holds(F.col("date"))).select(*RATINGS_SCHEMA.names)

    def upsert(self, ratings_df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Upsert rows by rider and date; see ``History.upsert``. The primary key makes ``days`` unnecessary.

        Uses DELETE and INSERT for portability, since native upsert syntax varies by database.
        """
        quote = self.database.quote
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        columns = quote(*RATINGS_SCHEMA.names)
        join_condition = " AND ".join(
            f"s.{quote(name)} = {self.table}.{quote(name)}" for name in RIDER_DAY_KEY
        )
        date_column = quote("date")
        date_filter = f"{date_column} BETWEEN (SELECT MIN({date_column}) FROM {staging_table}) AND (SELECT MAX({date_column}) FROM {staging_table})"
        self.database.execute(
            f"CREATE TABLE {staging_table} ({self._column_definitions()})"
        )
        try:
            self.database.append(to_storage_types(ratings_df), staging_table)
            self.database.execute(
                f"CREATE INDEX key_{uuid4().hex[:12]} ON {staging_table} ({quote(*RIDER_DAY_KEY)})"
            )
            self.database.execute(
                f"DELETE FROM {self.table} WHERE {date_filter} AND EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})",
                f"INSERT INTO {self.table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
            )
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")

    def _column_definitions(self) -> str:
        definitions = []
        for column in RATINGS_SCHEMA:
            sql_type = (
                f"VARCHAR({self.city_length})"
                if column.dataType == TEXT
                else column.dataType.simpleString().upper()
            )
            constraint = " NOT NULL" if column.name in REQUIRED_COLUMNS else ""
            definitions.append(
                f"{self.database.quote(column.name)} {sql_type}{constraint}"
            )
        return ", ".join(definitions)
