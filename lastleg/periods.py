"""Date range utilities. Jobs always take explicit dates and never read the system clock."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from lastleg.functions.times import day_literal

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of(cls, value: date | Period) -> Period:
        """Convert a date to a one-day period, or return an existing period unchanged."""
        return value if isinstance(value, Period) else cls(value, value)

    @classmethod
    def ending(cls, last: date, length: int) -> Period:
        """Return the period of ``length`` days up to and including ``last``."""
        return cls(last - (length - 1) * ONE_DAY, last)

    def with_day_before(self) -> Period:
        """Return this period extended to include the previous day, which provides its initial stored state."""
        return Period(self.first - ONE_DAY, self.last)

    def holds(self, date_col: Column) -> Column:
        """Return a predicate that checks whether a date column falls within the period."""
        return date_col.between(day_literal(self.first), day_literal(self.last))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))


def group_into_periods(dates: Iterable[date], max_length: int) -> list[Period]:
    """Group ``dates`` into the fewest periods of at most ``max_length`` days, in chronological order."""
    if max_length < 1:
        raise ValueError("length must be at least 1")
    periods: list[Period] = []
    for day in sorted(dates):
        if periods and (day - periods[-1].first).days < max_length:
            periods[-1] = Period(periods[-1].first, day)
        else:
            periods.append(Period(day, day))
    return periods


def expand_by_offsets(dates: Iterable[date], *offsets: int) -> set[date]:
    """Return ``dates`` plus the dates at the given day offsets, dropping any outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in dates for offset in (0, *offsets)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
