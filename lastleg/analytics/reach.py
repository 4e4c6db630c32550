"""Rolling distinct counts of riders and outlets per cluster, estimated from daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.operators.orders import deliveries_to_orders
from lastleg.sources.files import validate_overwrite_path
from lastleg.sources.scratch import create_workspace
from lastleg.sources.tables import Tables

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {"riders": "rider_id", "sellers": "seller_id"}


def build_daily_cluster_sketches(deliveries: DataFrame) -> DataFrame:
    """Compute the order count and HLL sketches of riders and sellers per cluster and scheduled day."""
    orders = deliveries_to_orders(
        deliveries.dropna(subset=["cluster_id", "scheduled_time"])
    )
    sketches = (
        F.hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    return orders.groupBy("cluster_id", "date").agg(
        F.count("*").alias("orders"), *sketches
    )


def estimate_trailing_reach(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct counts by merging each cluster's sketches over a trailing window of ``days`` calendar days."""
    window = Window.partitionBy("cluster_id").orderBy("day").rangeBetween(1 - days, 0)
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(window)).alias(name)
        for name in _SKETCH_COLUMNS
    )
    order_count = F.sum("orders").over(window).alias("orders")
    return sketches.withColumn("day", F.unix_date("date")).select(
        "cluster_id", "date", order_count, *estimates
    )


def approx_active_riders(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate each cluster's active riders and outlets over the trailing 30 days."""
    sketch_dir = sketch_dir or create_workspace(spark, "sketches").path
    sketches = build_daily_cluster_sketches(
        Tables.from_parquet(spark, data_dir).deliveries
    )
    sketches.write.parquet(validate_overwrite_path(spark, sketch_dir), mode="overwrite")
    return estimate_trailing_reach(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )
