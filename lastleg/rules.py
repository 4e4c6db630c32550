"""Immutable configuration of the business rules used to compute ratings."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

# Weights are summed as fixed-point integers (ten-thousandths), so sums are exact regardless of row order.
UNITS_PER_WEIGHT = 10_000


def weight_units(weight: float) -> int:
    """Convert a weight to a fixed-point integer in ten-thousandths."""
    units = Decimal(str(weight)) * UNITS_PER_WEIGHT
    if units != units.to_integral_value():
        raise ValueError(f"a weight may have at most four decimals, not {weight}")
    return int(units)


@dataclass(frozen=True)
class Rules:
    """Codes, keyword lists and coefficients used for rating. Override them with ``dataclasses.replace``.

    Keywords match any substring of a name, while roles must match in full. Both ignore ASCII case.
    """

    # Eligibility filters for riders, clusters and orders.
    active_rider_status: int = 1
    closed_rider_status: int = 0
    placeholder_rider_id: int = 1
    internal_cluster_ids: tuple[int, ...] = (1, 19)
    unrated_cluster_words: tuple[str, ...] = ("test", "hub", "helper", "snapdeal")
    test_outlet_words: tuple[str, ...] = ("test",)
    worked_status_below: int = 6
    other_worked_statuses: tuple[int, ...] = (8,)

    # Order classes (e-commerce, the "bb" grocery chain, the pharmacy chain) and their workload
    # relative to a standard order.
    ecom_source: int = 9
    ecom_outlet_words: tuple[str, ...] = ("reverse",)
    bb_chain_id: int = 85
    pharmacy_chain_id: int = 1205
    ecom_weight: float = 0.5
    bb_weight: float = 0.75
    pharmacy_weight: float = 1.0
    default_limit_minutes: int = 60

    # Attendance codes, the valid range of working hours, and fallback hours per shift type.
    present_status: int = 0
    absent_statuses: tuple[int, ...] = (2, 4)
    off_statuses: tuple[int, ...] = (1, 3, 5)
    min_hours: float = 4.0
    max_hours: float = 13.0
    shift_hours: tuple[tuple[int, int], ...] = ((0, 4), (2, 11))
    other_shift_hours: int = 9
    unknown_city: str = "0"

    # Tickets: request category keywords, the reported penalty, and the count that zeroes a score.
    request_category_words: tuple[str, ...] = ("addition",)
    ticket_penalty: int = -10
    tickets_to_zero: int = 10

    # Points for each component of the daily score.
    productivity_points: float = 20.0
    punctuality_points: float = 50.0
    present_bonus: int = 10
    absent_bonus: int = -35

    # Smoothing parameters and the scores that map to the bounds of the rating scale.
    smoothing_factor: float = 0.3
    warmup_days: int = 3
    zero_rating_score: float = -35.0
    top_rating_score: float = 180.0
    top_rating: float = 5.0

    # Calibration window and the full-time equivalent of each role.
    calibration_days: int = 30
    role_day_weights: tuple[tuple[str, float], ...] = (("FT", 1.0), ("PRT", 0.5))

    def __post_init__(self) -> None:
        role_weights = (weight for _, weight in self.role_day_weights)
        for weight in (
            self.ecom_weight,
            self.bb_weight,
            self.pharmacy_weight,
            *role_weights,
        ):
            weight_units(weight)
        if not 0 < self.smoothing_factor <= 1:
            raise ValueError("smoothing_factor must be above 0 and at most 1")
        if self.top_rating_score <= self.zero_rating_score:
            raise ValueError("top_rating_score must be above zero_rating_score")
        if self.tickets_to_zero < 1 or self.calibration_days < 1:
            raise ValueError("tickets_to_zero and calibration_days must be at least 1")

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object, using defaults for omitted fields."""
        return cls(
            **{
                name: _lists_to_tuples(value)
                for name, value in json.loads(text).items()
            }
        )


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
