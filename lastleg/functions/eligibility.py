"""Eligibility predicates for riders, clusters, outlets, orders and tickets. Null inputs never qualify."""

from __future__ import annotations

from pyspark.sql import Column

from lastleg.functions.text import contains_any
from lastleg.rules import Rules


def is_non_placeholder_rider(rider_id: Column, rules: Rules) -> Column:
    """Check that the rider is not the placeholder account used for unassigned orders."""
    return rider_id != rules.placeholder_rider_id


def is_active_rider(rider_id: Column, status: Column, rules: Rules) -> Column:
    """Check that the rider's account is active and is not the placeholder."""
    return is_non_placeholder_rider(rider_id, rules) & (
        status == rules.active_rider_status
    )


def is_rated_cluster(cluster_id: Column, cluster_name: Column, rules: Rules) -> Column:
    """Check that the cluster (delivery area) is not internal and its name contains no unrated keyword."""
    return ~cluster_id.isin(*rules.internal_cluster_ids) & ~contains_any(
        cluster_name, rules.unrated_cluster_words
    )


def is_real_outlet(outlet_name: Column, rules: Rules) -> Column:
    """Check that the outlet name contains no test keyword."""
    return ~contains_any(outlet_name, rules.test_outlet_words)


def is_worked_order(status: Column, rules: Rules) -> Column:
    """Check whether the order status counts as work done by the rider."""
    return (status < rules.worked_status_below) | status.isin(
        *rules.other_worked_statuses
    )


def is_complaint(category: Column, rules: Rules) -> Column:
    """Check whether the ticket is a complaint, which counts against the rider, rather than a request."""
    return ~contains_any(category, rules.request_category_words)
