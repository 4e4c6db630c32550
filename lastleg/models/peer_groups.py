"""Group riders who depend on the same outlets, so that ratings are compared among peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.operators.components import find_connected_components
from lastleg.operators.joins import lookup_join
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables


def link_riders_to_sellers(
    deliveries: DataFrame, rules: Rules, min_orders: int, share_denominator: int
) -> DataFrame:
    """Return each rider with a sorted array of their linked ``sellers``.

    A seller is linked if it accounts for at least ``min_orders`` and ``1 / share_denominator`` of the rider's
    orders. At most ``share_denominator`` sellers can reach that share, so only that many top sellers are checked.
    """
    orders = deliveries.where(
        is_non_placeholder_rider(F.col("rider_id"), rules)
        & F.col("seller_id").isNotNull()
    )
    pair_counts = orders.groupBy("rider_id", "seller_id").count()
    rank_window = Window.partitionBy("rider_id").orderBy(F.desc("count"), "seller_id")
    top_sellers = pair_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= share_denominator)
    rider_totals = pair_counts.groupBy("rider_id").agg(F.sum("count").alias("total"))
    is_linked = (F.col("count") >= min_orders) & (
        F.col("count") * share_denominator >= F.col("total")
    )
    sellers = F.sort_array(F.collect_list(F.when(is_linked, F.col("seller_id"))))
    return (
        top_sellers.join(rider_totals, "rider_id")
        .groupBy("rider_id")
        .agg(sellers.alias("sellers"))
    )


def assign_peer_groups(
    deliveries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_orders: int = 5,
    share_denominator: int = 10,
) -> DataFrame:
    """Return each rider's peer group, identified by its minimum rider ID, with its rider and seller counts.

    Connected components run on a seller-only graph, where each rider adds edges from their first seller
    to their other sellers. This avoids generating rider pairs, no matter how many riders share an outlet.
    """
    riders = materialize(
        link_riders_to_sellers(deliveries, rules, min_orders, share_denominator)
    )
    edges = riders.select(
        "rider_id",
        F.get("sellers", 0).alias("first"),
        F.explode_outer("sellers").alias("node"),
    )
    components = find_connected_components(
        edges.select(F.col("first").alias("a"), F.col("node").alias("b"))
    )
    labelled_edges = lookup_join(
        edges, components, "node", "left", spread_by="rider_id"
    )
    labelled_edges = materialize(
        labelled_edges.withColumn("root", F.coalesce("root", "node"))
    )

    is_first_seller = F.col("node").eqNullSafe(F.col("first"))
    groups = (
        labelled_edges.dropna(subset="root")
        .groupBy("root")
        .agg(
            F.min("rider_id").alias("group_id"),
            F.count_if(is_first_seller).alias("group_riders"),
            F.count_distinct("node").alias("group_sellers"),
        )
    )
    return lookup_join(
        labelled_edges.where(is_first_seller),
        groups,
        "root",
        "left",
        spread_by="rider_id",
    ).select(
        "rider_id",
        F.coalesce("group_id", "rider_id").alias("group_id"),
        F.coalesce("group_riders", F.lit(1)).alias("group_riders"),
        F.coalesce("group_sellers", F.lit(0)).alias("group_sellers"),
    )


def rider_peer_groups(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group riders who depend on the same outlets, directly or transitively."""
    return assign_peer_groups(
        Tables.from_parquet(spark, data_dir).during(period).deliveries, rules
    )
