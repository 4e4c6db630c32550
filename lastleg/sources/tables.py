"""Storage-independent access to the input tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.times import calendar_day, timestamp_ntz_literal
from lastleg.periods import Period
from lastleg.session import run_concurrently
from lastleg.sources.day_table import read_committed
from lastleg.sources.schemas import (
    EVENT_DAY_COLUMN,
    EVENT_TIME_COLUMNS,
    SCHEMAS,
    check_schema,
)


def event_day(table_name: str) -> Column:
    """Return the calendar date of the table's event-time column."""
    return calendar_day(F.col(EVENT_TIME_COLUMNS[table_name]))


def recorded_since(cutoff: datetime) -> Column:
    """Return whether an event was recorded at or after ``cutoff``. A null ``recorded_at`` counts as earlier."""
    recorded_at = F.col("recorded_at")
    return recorded_at.isNotNull() & (recorded_at >= timestamp_ntz_literal(cutoff))


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or dataset under ``folder``."""
    return f"{folder}/{table_name}.parquet"


class Tables:
    """Exposes the input tables as ``tables.deliveries`` or ``tables["deliveries"]``.

    Each table is loaded lazily and validated against its declared schema, so a job fails fast on a
    schema mismatch and requires only the tables it reads.
    """

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._load = cache(load)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Read tables from ``<folder>/<table>.parquet``. A table with an incomplete load is rejected."""
        return cls(spark, lambda name: read_committed(spark, table_path(folder, name)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Read tables registered in the catalog as ``<database>.<table>``."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        expected_schema = SCHEMAS[name]
        df = self._load(name)
        check_schema(name, df.schema, expected_schema)
        return (
            df
            if df.columns == expected_schema.names
            else df.select(*expected_schema.names)
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table named {name}")
        return self[name]

    def open(self, *names: str) -> None:
        """Load and validate tables concurrently, since each requires a file listing and a small Spark job."""
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._load(name),
        )

    def during(self, days: date | Period | None) -> Tables:
        """Return the tables with events filtered to a date or period. ``None`` applies no filter."""
        if days is None:
            return self
        period = Period.of(days)

        def filter_to_period(name: str, events: DataFrame) -> DataFrame:
            # Filter on the partition column when present to enable partition pruning.
            date_col = (
                F.col(EVENT_DAY_COLUMN)
                if EVENT_DAY_COLUMN in events.columns
                else event_day(name)
            )
            return events.where(period.holds(date_col))

        return self.map_events(filter_to_period)

    def known_before(self, cutoff: datetime) -> Tables:
        """Return the tables with only the events recorded at the source before ``cutoff``."""
        return self.map_events(lambda _, events: events.where(~recorded_since(cutoff)))

    def map_events(self, transform: Callable[[str, DataFrame], DataFrame]) -> Tables:
        """Return a copy with ``transform(name, df)`` applied to each event table."""
        load = self._load
        return Tables(
            self.spark,
            lambda name: (
                transform(name, load(name))
                if name in EVENT_TIME_COLUMNS
                else load(name)
            ),
        )
