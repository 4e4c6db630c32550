"""Steps that read the job inputs and filter them by date, rider, cluster and outlet."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE
from lastleg.functions.eligibility import is_worked_order
from lastleg.operators.dimensions import (
    select_active_riders,
    select_outlets,
    select_riders,
    select_rated_clusters,
    with_profile,
)
from lastleg.operators.orders import deliveries_to_orders, with_outlet
from lastleg.plans.calibration import select_calibration_window
from lastleg.plans.daily import read_prior_state
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY, SOURCE_SCHEMAS
from lastleg.sources.tables import Tables, event_day


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and non-null row counts for every column in the source schemas."""
    tables = Tables.from_parquet(spark, data_dir)

    def profile_table(name: str) -> DataFrame:
        columns = SOURCE_SCHEMAS[name].names
        non_null_counts = F.explode(F.map_from_arrays(F.lit(columns), "filled")).alias(
            "column_name", "filled_rows"
        )
        counts_df = tables[name].agg(
            F.count("*").alias("row_count"),
            F.array(*map(F.count, columns)).alias("filled"),
        )
        return counts_df.select(
            F.lit(name).alias("table_name"), non_null_counts, "row_count"
        )

    return reduce(DataFrame.unionByName, map(profile_table, SOURCE_SCHEMAS))


def scan_prior_state(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the stored ratings dated exactly one day before the business date."""
    return read_prior_state(Tables.from_parquet(spark, data_dir), day)


def filter_business_date(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the orders and attendance records for the business date."""
    return _union_orders_and_attendance(
        Tables.from_parquet(spark, data_dir).during(day)
    )


def filter_trailing_window(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the orders and attendance records in the calibration window."""
    return _union_orders_and_attendance(
        select_calibration_window(Tables.from_parquet(spark, data_dir), day, rules)
    )


def filter_active_riders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active rider accounts, whose orders count toward ratings."""
    return select_active_riders(Tables.from_parquet(spark, data_dir), rules).drop(
        "rider_status"
    )


def filter_order_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders whose status indicates that work was done."""
    orders_df = deliveries_to_orders(Tables.from_parquet(spark, data_dir).deliveries)
    return orders_df.where(is_worked_order(F.col("status"), rules)).select(
        "order_id", *RIDER_DAY_KEY, "status"
    )


def filter_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders in rated clusters."""
    tables = Tables.from_parquet(spark, data_dir)
    orders_df = deliveries_to_orders(tables.deliveries).join(
        select_rated_clusters(tables, rules), "cluster_id"
    )
    return orders_df.select("order_id", "cluster_id", "cluster_name")


def filter_test_outlets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the orders from known, named outlets, excluding test outlets."""
    tables = Tables.from_parquet(spark, data_dir)
    orders_df = with_outlet(
        deliveries_to_orders(tables.deliveries),
        select_outlets(tables, rules).where("is_real_outlet"),
    )
    return orders_df.select("order_id", "seller_id", "outlet_name")


def name_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every outlet with its ecom and real (non-test) flags, derived from keywords in its name."""
    return select_outlets(Tables.from_parquet(spark, data_dir), rules)


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name used in reports for each rider account."""
    tables = Tables.from_parquet(spark, data_dir)
    return with_profile(select_riders(tables), tables).select(
        "rider_id", "profile_id", "rider_name"
    )


def calendar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date that each order is attributed to."""
    return deliveries_to_orders(Tables.from_parquet(spark, data_dir).deliveries).select(
        "order_id", "scheduled_time", "date"
    )


def relative_date(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the order count, run date, prior state date and calibration start date for each order date."""
    orders_df = deliveries_to_orders(
        Tables.from_parquet(spark, data_dir).deliveries
    ).dropna(subset="date")
    return orders_df.groupBy("date").agg(
        F.count("*").alias("orders"),
        F.date_add("date", 1).alias("run_date"),
        F.date_sub("date", 1).alias("state_date"),
        F.date_sub("date", rules.calibration_days - 1).alias("calibration_start"),
    )


def _union_orders_and_attendance(tables: Tables) -> DataFrame:
    orders_df, attendance_df = (
        tables[name].select(
            F.lit(name).alias("table_name"),
            "id",
            "rider_id",
            event_day(name).alias("date"),
        )
        for name in ("deliveries", "attendance")
    )
    return orders_df.unionByName(attendance_df)
