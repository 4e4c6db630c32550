"""Column expressions for a rider-day's attendance status and working hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastleg.functions.numbers import to_weight_units
from lastleg.functions.text import equals_ignore_case
from lastleg.rules import Rules


def is_present(status: Column, rules: Rules) -> Column:
    """Check whether the rider was marked present."""
    return status == rules.present_status


def is_absent(status: Column, rules: Rules) -> Column:
    """Check whether the rider was absent on a scheduled working day."""
    return status.isin(*rules.absent_statuses)


def is_off(status: Column, rules: Rules) -> Column:
    """Check whether the rider had the day off."""
    return status.isin(*rules.off_statuses)


def status_or_present(status: Column, rules: Rules) -> Column:
    """Default a null attendance status to present."""
    return F.coalesce(status, F.lit(rules.present_status))


def shift_hours(shift_type: Column, rules: Rules) -> Column:
    """Return the nominal length of the rider's shift in hours."""
    shift_cases = (
        F.when(shift_type == shift, hours) for shift, hours in rules.shift_hours
    )
    return F.coalesce(*shift_cases, F.lit(rules.other_shift_hours))


def is_plausible_hours(hours: Column, rules: Rules) -> Column:
    """Check whether the recorded hours are within the valid range for a working day."""
    return hours.between(rules.min_hours, rules.max_hours)


def working_hours(hours: Column, shift_type: Column, rules: Rules) -> Column:
    """Return the recorded hours, falling back to the shift length if out of range. Nulls are preserved."""
    return F.when(
        ~is_plausible_hours(hours, rules), shift_hours(shift_type, rules)
    ).otherwise(hours)


def attended_units(status: Column, role: Column, rules: Rules) -> Column:
    """Return the fraction of a full day worked, in weight units, or 0 unless present in a known role."""
    present = is_present(status, rules)
    role_cases = (
        F.when(present & equals_ignore_case(role, name), to_weight_units(weight))
        for name, weight in rules.role_day_weights
    )
    return F.coalesce(*role_cases, to_weight_units(0))
