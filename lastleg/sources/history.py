"""Storage for the rating history, which has one row per rider and date and provides each run's initial state."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from lastleg.functions.times import day_literal
from lastleg.periods import Period
from lastleg.sizes import broadcast_if_small
from lastleg.sources.day_table import (
    DatePartitionedTable,
    collect_distinct_dates,
    materialize_with_dates,
)
from lastleg.sources.schemas import (
    RATINGS_SCHEMA,
    DOUBLE_COLUMNS,
    REQUIRED_COLUMNS,
    RIDER_DAY_KEY,
)
from lastleg.sources.scratch import create_workspace, temporary_workspace


class DuplicateKeyError(ValueError):
    """Raised when ratings to be stored contain a duplicate (rider_id, date) key."""


class HistoryStore(Protocol):
    """The history interface used by the rating jobs, backed by files or a database table."""

    def read(self, days: Period | None = None) -> DataFrame:
        """Read the stored rows, optionally filtered to a period."""

    def upsert(self, ratings: DataFrame, days: Iterable[date] | None = None) -> None:
        """Upsert ratings by (rider_id, date), leaving all other rows unchanged.

        Keys must be unique in ``ratings``. Pass their possible dates as ``days`` so that they are
        evaluated only once. Nothing is written if any row violates the storage schema.
        """


def check_unique_keys(ratings: DataFrame) -> None:
    """Raise on a duplicate (rider_id, date) key. Job output is always unique, but imported ratings may not be."""
    if (
        duplicate := ratings.groupBy(*RIDER_DAY_KEY)
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise DuplicateKeyError(
            f"rider {duplicate.rider_id} would be stored twice on {duplicate.date}"
        )


def to_storage_types(ratings: DataFrame) -> DataFrame:
    """Select the history columns and cast them to their storage types.

    Validation is lazy: a null required value or numeric overflow raises when the result is evaluated.
    """
    actual_types = {field.name: field.dataType for field in ratings.schema}
    columns = []
    for field in RATINGS_SCHEMA:
        value = (
            F.col(field.name)
            if actual_types[field.name] == field.dataType
            else cast_to_storage_type(field)
        )
        if field.name in REQUIRED_COLUMNS:
            value = F.coalesce(value, F.raise_error(f"a rating lacks its {field.name}"))
        columns.append(value.alias(field.name))
    return ratings.select(*columns)


def cast_to_storage_type(field: StructField) -> Column:
    """Cast the field's column to its storage type, rounding half away from zero."""
    value = F.col(field.name)
    cast_value = (
        F.round(value) if isinstance(field.dataType, IntegralType) else value
    ).try_cast(field.dataType)
    error_message = F.format_string(
        f"{field.name} %s does not fit {field.dataType.simpleString()}", value
    )
    return F.when(
        value.isNotNull(), F.coalesce(cast_value, F.raise_error(error_message))
    )


def from_storage_types(stored_df: DataFrame) -> DataFrame:
    """Cast the stored metric columns to double for computation."""
    return stored_df.withColumns(
        {name: F.col(name).cast("double") for name in DOUBLE_COLUMNS}
    )


class ParquetHistory:
    """A history store backed by date-partitioned Parquet. Upserts rewrite only partitions with changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = DatePartitionedTable(spark, path, RATINGS_SCHEMA)

    def read(self, days: Period | None = None) -> DataFrame:
        """Read the stored rows, optionally filtered to a period."""
        return self.table.read(days)

    def upsert(self, ratings: DataFrame, days: Iterable[date] | None = None) -> None:
        """Upsert ratings by (rider_id, date); see ``HistoryStore.upsert``."""
        incoming_df = to_storage_types(ratings)
        if existing_dates := set(self.table.days()):
            days = collect_distinct_dates(incoming_df) if days is None else list(days)
            incoming_df = _enforce_dates(incoming_df, days)
            existing_dates.intersection_update(days)
        if not existing_dates:
            self.table.rewrite(incoming_df)
            return
        with temporary_workspace(self.table.spark, "upsert") as workspace:
            changed_df, changed_dates = materialize_with_dates(
                _select_changed_rows(incoming_df, self.table.read(existing_dates)),
                workspace,
            )
            if changed_dates:
                changed_keys = broadcast_if_small(changed_df.select(*RIDER_DAY_KEY))
                unchanged_df = self.table.read(changed_dates).join(
                    changed_keys, list(RIDER_DAY_KEY), "left_anti"
                )
                self.table.rewrite(unchanged_df.unionByName(changed_df))


def _enforce_dates(df: DataFrame, allowed_dates: list[date]) -> DataFrame:
    # A row with any other date would overwrite that date's entire partition.
    date_error = F.raise_error("a rating falls outside the dates being stored")
    date_col = F.col("date")
    return df.withColumn(
        "date",
        F.when(date_col.isin(*map(day_literal, allowed_dates)), date_col).otherwise(
            date_error
        ),
    )


def _select_changed_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    # Compare rows as structs so that field equality is null-safe.
    row_struct = F.struct(*RATINGS_SCHEMA.names)
    return incoming_df.join(
        stored_df.select(row_struct.alias("stored")),
        row_struct == F.col("stored"),
        "left_anti",
    )


def create_scratch_history(
    spark: SparkSession, seed_df: DataFrame | None = None
) -> ParquetHistory:
    """Create an isolated, optionally seeded history for a run that must not modify the real one."""
    history = ParquetHistory(spark, create_workspace(spark, "history").path)
    if seed_df is not None:
        history.upsert(seed_df)
    return history
