"""Rating history stored as a managed catalog table for SQL access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.periods import Period
from lastleg.sources.history import check_unique_keys, to_storage_types
from lastleg.sources.schemas import RATINGS_SCHEMA
from lastleg.sources.scratch import create_workspace


class CatalogHistory:
    """A typed, append-only table. Spark enforces no constraints on Parquet, so ``insert`` validates them.

    The table is unpartitioned because partitioning would make ``date`` the last column. Rows are
    clustered and sorted by date instead, so date filters can skip most files.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the empty table. Spark raises ``AnalysisException`` if it exists."""
        self.spark.catalog.createTable(
            self.name, source="parquet", schema=RATINGS_SCHEMA
        )

    def drop(self) -> None:
        """Drop the table and its data."""
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": self.name})

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to a period."""
        df = self.spark.table(self.name)
        return df if period is None else df.where(period.holds(F.col("date")))

    def insert(self, ratings_df: DataFrame) -> None:
        """Append ratings, rejecting the whole batch on a missing required value or a duplicate rider-day key."""
        typed_df = to_storage_types(ratings_df)
        min_date, max_date = typed_df.agg(F.min("date"), F.max("date")).first()
        if min_date is None:
            return
        check_unique_keys(typed_df.unionByName(self.read(Period(min_date, max_date))))
        typed_df.hint("rebalance", "date").sortWithinPartitions(
            "date", "rider_id"
        ).write.insertInto(self.name)


@contextmanager
def trial_catalog_history(spark: SparkSession) -> Iterator[CatalogHistory]:
    """Yield a ``CatalogHistory`` in a temporary database that is dropped on exit. The caller creates the table."""
    database = f"lastleg_trial_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=create_workspace(spark, "database").path,
    )
    try:
        yield CatalogHistory(spark, f"{database}.rating_history")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
