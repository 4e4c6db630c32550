"""Rider, cluster, outlet and ticket category dimensions, each with one row per join key.

Name matching is done here so that it runs once per outlet or cluster rather than once per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.eligibility import (
    is_active_rider,
    is_complaint,
    is_rated_cluster,
    is_real_outlet,
)
from lastleg.functions.numbers import is_true
from lastleg.functions.text import contains_any, full_name
from lastleg.operators.joins import lookup_join
from lastleg.rules import Rules
from lastleg.sizes import broadcast_if_small, broadcast_reference_table
from lastleg.sources.tables import Tables


def select_riders(tables: Tables) -> DataFrame:
    """Return ``rider_id``, ``profile_id``, the home ``cluster_id`` and ``rider_status`` for every rider account."""
    return tables.riders.select(
        F.col("id").alias("rider_id"),
        F.col("rider_id").alias("profile_id"),
        "cluster_id",
        F.col("status").alias("rider_status"),
    )


def select_active_riders(tables: Tables, rules: Rules) -> DataFrame:
    """Return the active riders, whose orders count toward ratings."""
    return select_riders(tables).where(
        is_active_rider(F.col("rider_id"), F.col("rider_status"), rules)
    )


def select_rated_clusters(tables: Tables, rules: Rules) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_name`` for the clusters included in ratings."""
    rated_clusters = tables.clusters.where(
        is_rated_cluster(F.col("id"), F.col("cluster_name"), rules)
    )
    return broadcast_reference_table(
        rated_clusters.withColumnRenamed("id", "cluster_id")
    )


def select_rated_riders(tables: Tables, rules: Rules) -> DataFrame:
    """Return the riders eligible for a rating: active riders with a rated home cluster."""
    return select_active_riders(tables, rules).join(
        select_rated_clusters(tables, rules), "cluster_id"
    )


def with_profile(riders: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add ``rider_name``, ``city``, ``role`` and ``shift_type`` from the rider's profile."""
    profiles = tables.rider_profiles.select(
        F.col("id").alias("profile_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("rider_name"),
        "city",
        "role",
        "shift_type",
    )
    return lookup_join(riders, profiles, "profile_id", how, spread_by="rider_id")


def join_riders(summaries: DataFrame, riders: DataFrame) -> DataFrame:
    """Inner-join riders to data already aggregated to a few rows per rider, such as rider-days."""
    return summaries.join(broadcast_if_small(riders), "rider_id")


def select_outlets(tables: Tables, rules: Rules) -> DataFrame:
    """Return every seller, with flags derived from its outlet name."""
    outlet_name = F.col("outlet_name")
    return tables.sellers.select(
        F.col("id").alias("seller_id"),
        "chain_id",
        outlet_name,
        contains_any(outlet_name, rules.ecom_outlet_words).alias("is_ecom_outlet"),
        is_real_outlet(outlet_name, rules).alias("is_real_outlet"),
    )


def with_sla_limit(outlets: DataFrame, tables: Tables) -> DataFrame:
    """Add ``sla_limit``: the minimum delivery SLA for the outlet's chain, or null if it has none."""
    sla_limits = tables.merchant_sla.groupBy("chain_id").agg(
        F.min("delivered_sla").alias("sla_limit")
    )
    return outlets.join(broadcast_reference_table(sla_limits), "chain_id", "left")


def ticket_categories(tables: Tables, rules: Rules) -> DataFrame:
    """Return ``category_id``, ``category`` and ``counted``, which flags categories that count against a rider."""
    counted = is_true(is_complaint(F.col("category"), rules)).alias("counted")
    return broadcast_reference_table(
        tables.ticket_categories.select(
            F.col("id").alias("category_id"), "category", counted
        )
    )
