"""Smoke-test the catalog table's lifecycle in a temporary database before production use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.session import create_literal_df
from lastleg.sources.catalog import CatalogHistory, trial_catalog_history
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

_STAGE_REPORT_SCHEMA = (
    "stage_no int, stage string, succeeded boolean, table_exists boolean, "
    "row_count bigint, date_count bigint, column_count int"
)


def history_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog table's state after each stage: create, load, duplicate create, drop and recreate."""
    ratings_df = Tables.from_parquet(spark, data_dir).rating_history
    with trial_catalog_history(spark) as table:
        stages = {
            "create": table.create,
            "load": lambda: table.insert(ratings_df),
            "create_again": table.create,
            "drop": table.drop,
            "recreate": table.create,
        }
        report_rows = [
            (stage_no, stage, _action_succeeds(action), *_get_table_stats(table))
            for stage_no, (stage, action) in enumerate(stages.items(), start=1)
        ]
    return create_literal_df(spark, report_rows, _STAGE_REPORT_SCHEMA)


def create_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temporary catalog table, load the rating history and return the rider count per date."""
    with trial_catalog_history(spark) as table:
        return _create_and_count(
            table, Tables.from_parquet(spark, data_dir).rating_history
        )


def drop_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and drop a temporary catalog table; return its rider count per date and whether it still exists."""
    with trial_catalog_history(spark) as table:
        counts_df = _create_and_count(
            table, Tables.from_parquet(spark, data_dir).rating_history
        )
        table.drop()
        return counts_df.withColumn("table_exists", F.lit(table.exists()))


def _create_and_count(table: CatalogHistory, ratings_df: DataFrame) -> DataFrame:
    table.create()
    table.insert(ratings_df)
    return materialize(table.read().groupBy("date").agg(F.count("*").alias("riders")))


def _action_succeeds(action: Callable[[], None]) -> bool:
    try:
        action()
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        return False
    return True


def _get_table_stats(
    table: CatalogHistory,
) -> tuple[bool, int | None, int | None, int | None]:
    if not table.exists():
        return False, None, None, None
    df = table.read()
    row_count, date_count = df.agg(F.count("*"), F.count_distinct("date")).first()
    return True, row_count, date_count, len(df.columns)
