"""Column expressions for string matching and name formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's (?i) case-folds ASCII letters only, whereas lower() and upper() also convert Unicode look-alikes.
_CASE_INSENSITIVE_FLAG = "(?i)"


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword, ignoring ASCII case. Returns null for null text."""
    if not keywords:
        return F.when(text.isNotNull(), False)
    return text.rlike(_CASE_INSENSITIVE_FLAG + "|".join(map(re.escape, keywords)))


def equals_ignore_case(text: Column, value: str) -> Column:
    """Check whether the text equals the value, ignoring ASCII case. Returns null for null text."""
    return text.rlike(rf"{_CASE_INSENSITIVE_FLAG}\A{re.escape(value)}\z")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, without trimming. Returns null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
