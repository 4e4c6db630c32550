"""Persistent log of the dates completed by a catch-up run."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import SparkSession

from lastleg.periods import Period
from lastleg.sources.files import Folder

_ENTRY_PATTERN = re.compile(r"\d+_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)")


class ProgressLog:
    """Tracks each completed period with an empty marker file named ``<sequence>_<first>_<last>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)

    def record(self, period: Period) -> None:
        """Record that the period's ratings have been written."""
        self._folder.touch(f"{len(self.entries()):08d}_{period.first}_{period.last}")

    def entries(self) -> list[Period]:
        """Return the completed periods in the order they were recorded."""
        matches = filter(None, map(_ENTRY_PATTERN.fullmatch, self._folder.names()))
        return [Period(*map(date.fromisoformat, match.groups())) for match in matches]

    def remaining(self, period: Period) -> Period | None:
        """Return the rest of the period from its first pending date, or ``None`` if it is complete.

        Reprocessing a date invalidates all later dates, because they depend on its previous state.
        """
        completed_dates: set[date] = set()
        for entry in self.entries():
            completed_dates = {
                day for day in completed_dates if day < entry.first
            }.union(entry)
        first_pending = next(
            (day for day in period if day not in completed_dates), None
        )
        return first_pending and Period(first_pending, period.last)
