"""Column expressions for order classification, workload and on-time credit."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.numbers import to_weight_units, is_true
from lastleg.rules import Rules


class OrderClass(NamedTuple):
    """Non-null order classification flags. An ecom order may also be a grocery or pharmacy order."""

    is_ecom: Column
    is_bb: Column
    is_pharmacy: Column
    is_other: Column


def order_class(
    source: Column, is_ecom_outlet: Column, chain_id: Column, rules: Rules
) -> OrderClass:
    """Classify an order by its channel and its outlet."""
    is_ecom = is_true((source == rules.ecom_source) | is_ecom_outlet)
    is_bb = chain_id.eqNullSafe(rules.bb_chain_id)
    is_pharmacy = chain_id.eqNullSafe(rules.pharmacy_chain_id)
    return OrderClass(is_ecom, is_bb, is_pharmacy, ~(is_ecom | is_bb | is_pharmacy))


def workload_units(order_flags: OrderClass, rules: Rules) -> Column:
    """Return the order's workload in weight units, summed over all the classes it belongs to."""
    weights = (rules.ecom_weight, rules.bb_weight, rules.pharmacy_weight, 1)
    return sum(
        flag.cast("long") * to_weight_units(weight)
        for flag, weight in zip(order_flags, weights, strict=True)
    )


def applied_limit(sla_limit: Column, rules: Rules) -> Column:
    """Return the chain's SLA limit in minutes, falling back to the default."""
    return F.coalesce(sla_limit, F.lit(rules.default_limit_minutes))


def within_limit(minutes: Column, sla_limit: Column, rules: Rules) -> Column:
    """Check whether the order was delivered within its SLA limit. False for undelivered orders."""
    return is_true(minutes <= applied_limit(sla_limit, rules))


def is_sla_order(source: Column, order_flags: OrderClass) -> Column:
    """Check whether an SLA applies to the order. Ecom orders and orders with a null source are exempt."""
    return source.isNotNull() & ~order_flags.is_ecom


def credit_units(
    order_flags: OrderClass, on_time: Column, sla_limit: Column, rules: Rules
) -> Column:
    """Return the order's on-time credit in weight units.

    Ecom orders always earn the ecom weight. Other on-time orders earn a full credit, except that
    grocery orders with a chain-specific SLA limit earn the grocery weight.
    """
    on_time_credit = F.when(
        order_flags.is_bb & sla_limit.isNotNull(), to_weight_units(rules.bb_weight)
    ).otherwise(to_weight_units(1))
    return (
        F.when(order_flags.is_ecom, to_weight_units(rules.ecom_weight))
        .when(on_time, on_time_credit)
        .otherwise(0)
    )
