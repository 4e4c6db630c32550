"""Deterministic ratio and rounding expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.rules import UNITS_PER_WEIGHT, weight_units

# Wide enough to avoid overflow when summing products over any number of rows.
BIG_INTEGER = "decimal(38,0)"


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving other doubles unchanged."""
    return value + 0.0


def round_to_tenth(value: Column) -> Column:
    """Round a double to one decimal place: multiply by 10, round half to even, then divide by 10.

    ``bround`` rounds the decimal representation instead, so it breaks some ties differently.
    """
    return normalize_negative_zero(F.rint(value * 10) / 10)


def scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Compute ``scale * numerator / denominator`` for non-negative integers, with exact half-up rounding.

    Returns null if the denominator is zero.
    """
    dividend = numerator.cast(BIG_INTEGER) * scale
    divisor = denominator.cast(BIG_INTEGER)
    return F.when(
        denominator != 0, F.call_function("div", dividend * 2 + divisor, divisor * 2)
    )


def to_weight_units(weight: float) -> Column:
    """Convert a configured weight to a literal in fixed-point weight units, so that sums are exact."""
    return F.lit(weight_units(weight)).cast("long")


def from_weight_units(units: Column) -> Column:
    """Convert fixed-point weight units to the nearest double."""
    return units / UNITS_PER_WEIGHT
