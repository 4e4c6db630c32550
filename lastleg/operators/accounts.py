"""Reconstruct rider account history from the account change log.

Each change sets both the home cluster and the status as of its ``effective_at``; nulls overwrite earlier values.
Timestamp ties are resolved by the highest ID. Changes with a null rider or timestamp are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.times import calendar_day
from lastleg.sources.schemas import INT, LONG, TIME, build_schema

ACCOUNT_VERSION_SCHEMA = build_schema(
    rider_id=LONG, valid_from=TIME, valid_to=TIME, cluster_id=LONG, status=INT
)


def get_latest_accounts(changes: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest ``account`` state, grouped by rider and any extra keys."""
    latest_account = F.max_by(
        F.struct("cluster_id", "status"), F.struct("effective_at", "id")
    ).alias("account")
    return (
        changes.dropna(subset=["rider_id", "effective_at"])
        .groupBy("rider_id", *extra_keys)
        .agg(latest_account)
    )


def account_versions(changes: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per account version. ``valid_to`` is exclusive, and null for the latest version."""
    rider_window = Window.partitionBy("rider_id").orderBy("effective_at")
    states = get_latest_accounts(changes, "effective_at").withColumn(
        "before", F.lag("account").over(rider_window)
    )
    return states.where(~F.col("account").eqNullSafe(F.col("before"))).select(
        "rider_id",
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(rider_window).alias("valid_to"),
        "account.*",
    )


def with_account_as_of(rider_days: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each rider-day's ``cluster_id`` and ``rider_status`` with their values as of the end of that day.

    Days before the rider's first change keep their existing values. Changes are first deduplicated to one
    per day, so the forward-fill window holds at most two rows per rider and date.
    """
    daily_accounts = get_latest_accounts(
        changes, calendar_day(F.col("effective_at")).alias("date")
    )
    combined = rider_days.unionByName(daily_accounts, allowMissingColumns=True)
    effective_account = F.last("account", ignorenulls=True).over(
        Window.partitionBy("rider_id").orderBy("date")
    )
    filled_days = combined.withColumn("then", effective_account).where(
        F.col("account").isNull()
    )

    def get_as_of_value(column: str, field: str) -> Column:
        return F.when(F.col("then").isNull(), F.col(column)).otherwise(
            F.col("then")[field]
        )

    as_of_columns = {
        "cluster_id": get_as_of_value("cluster_id", "cluster_id"),
        "rider_status": get_as_of_value("rider_status", "status"),
    }
    return filled_days.withColumns(as_of_columns).select(*rider_days.columns)
