"""Stateful day-to-day smoothing of rider scores.

Input rows have a ``date``, a ``score``, an ``attendance_status``, a state (``weighted_score`` and
``count``) and ``is_stored``. Stored rows keep their state. Other rows combine their score with the
state from the previous calendar day; if that day is missing, the state resets.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.attendance import status_or_present
from lastleg.functions.numbers import round_to_tenth, zero_if_null
from lastleg.functions.scoring import SmoothingState, next_state, scale_rating
from lastleg.functions.times import day_literal
from lastleg.periods import group_into_periods
from lastleg.rules import Rules
from lastleg.sources.schemas import DOUBLE_COLUMNS, RIDER_DAY_KEY
from lastleg.sources.scratch import materialize

# Maximum number of days per rider collected into one array. Each step of the fold copies that array.
MAX_FOLD_DAYS = 92
_DATED_STATE_TYPE = "struct<date: date, weighted_score: double, count: int>"


def with_initial_state(scores: DataFrame) -> DataFrame:
    """Initialize the state columns of scored days as for a rider with no history."""
    return scores.withColumns(
        {
            "count": F.lit(0),
            "weighted_score": F.col("score"),
            "rating": F.lit(0.0),
            "is_stored": F.lit(False),
        }
    )


def reset_state_for_replay(history: DataFrame, rules: Rules) -> DataFrame:
    """Reset stored rows to the initial state, keeping only the key, score and status and filling nulls with defaults."""
    score = zero_if_null(F.col("score").cast("double")).alias("score")
    status = status_or_present(F.col("attendance_status"), rules).alias(
        "attendance_status"
    )
    return with_initial_state(history.select(*RIDER_DAY_KEY, score, status))


def previous_state() -> SmoothingState:
    """Return the previous day's state columns, as added by ``with_previous_state`` or ``smooth_scores``."""
    return SmoothingState(F.col("previous_weighted_score"), F.col("previous_count"))


def stored_score_expr() -> Column:
    """Return the smoothed score as the next day's run would read it from the history."""
    score = F.col("weighted_score")
    return F.when(F.col("is_stored"), score).otherwise(round_to_tenth(score))


def with_previous_state(rider_days: DataFrame) -> DataFrame:
    """Add the state from the rider's row for the previous day, without recomputing it."""
    rider_window = Window.partitionBy("rider_id").orderBy("date")
    lagged_state = F.lag(F.struct("date", "weighted_score", "count")).over(rider_window)
    return _unpack_previous_state(rider_days.withColumn("earlier", lagged_state))


def advance_state(rider_days: DataFrame, rules: Rules) -> DataFrame:
    """Compute each new row's unrounded state from its previous state. Stored rows are unchanged."""
    state = next_state(
        previous_state(), F.col("score"), F.col("attendance_status"), rules
    )
    is_stored = F.col("is_stored")
    return rider_days.withColumns(
        {
            "weighted_score": F.when(is_stored, F.col("weighted_score")).otherwise(
                state.weighted_score
            ),
            "count": F.when(is_stored, F.col("count")).otherwise(state.days),
        }
    )


def smooth_scores(
    rider_days: DataFrame,
    dates: Iterable[date],
    rules: Rules,
    keys: Sequence[str] = ("rider_id",),
    fold_days: int = MAX_FOLD_DAYS,
) -> DataFrame:
    """Compute each row's previous state and its own unrounded state, matching sequential daily runs.

    Rows must be unique by ``keys`` and date, and ``dates`` must include all their dates.

    Because of daily rounding the recurrence has no closed form, so each rider's days are folded in
    date order inside the JVM. Ranges longer than ``fold_days`` are processed in chunks, each
    starting from the materialized result of the previous chunk.
    """
    chunks = group_into_periods(dates, fold_days)
    if len(chunks) <= 1:
        return _fold_states(rider_days, rules, keys)

    # Partition the materialized input by chunk so that each iteration reads only its own files.
    end_dates = F.array(*(day_literal(chunk.last) for chunk in chunks))
    chunk_index = F.size(F.filter(end_dates, lambda end_date: end_date < F.col("date")))
    partitioned = materialize(
        rider_days.withColumn("stretch", chunk_index), partition_by="stretch"
    )
    carryover = partitioned.drop("stretch").limit(0)
    results = []
    for index, chunk in enumerate(chunks):
        chunk_rows = partitioned.where(F.col("stretch") == index).drop("stretch")
        smoothed = _fold_states(chunk_rows.unionByName(carryover), rules, keys)
        results.append(materialize(smoothed.where(chunk.holds(F.col("date")))))
        stored_state_columns = {
            "weighted_score": stored_score_expr(),
            "is_stored": F.lit(True),
        }
        last_day_rows = results[-1].where(F.col("date") == day_literal(chunk.last))
        carryover = last_day_rows.withColumns(stored_state_columns).select(
            *rider_days.columns
        )
    return reduce(DataFrame.unionByName, results)


def with_rating(rider_days: DataFrame, rules: Rules) -> DataFrame:
    """Add ``rating``, computed from each row's current ``weighted_score``."""
    return rider_days.withColumn("rating", scale_rating(F.col("weighted_score"), rules))


def rounded(df: DataFrame) -> DataFrame:
    """Round any ``DOUBLE_COLUMNS`` present in the DataFrame to one decimal place."""
    return df.withColumns(
        {
            name: round_to_tenth(F.col(name))
            for name in DOUBLE_COLUMNS
            if name in df.columns
        }
    )


def _fold_states(rider_days: DataFrame, rules: Rules, keys: Sequence[str]) -> DataFrame:
    def compute_state(day: Column, previous: Column) -> Column:
        new_state = next_state(
            _to_state(previous), day["score"], day["attendance_status"], rules
        )
        rounded_state = _to_dated_state(
            day,
            SmoothingState(round_to_tenth(new_state.weighted_score), new_state.days),
        )
        return F.when(day["is_stored"], _to_dated_state(day, _to_state(day))).otherwise(
            rounded_state
        )

    def append_state(states: Column, day: Column) -> Column:
        # Bind the previous state to a lambda variable so it is evaluated once rather than at every use.
        previous = F.array(_if_previous_day(F.element_at(states, -1), day["date"]))
        return F.concat(
            states, F.transform(previous, lambda state: compute_state(day, state))
        )

    row_struct = F.struct(
        "date", *(name for name in rider_days.columns if name not in (*keys, "date"))
    )
    series = rider_days.groupBy(*keys).agg(
        F.sort_array(F.collect_list(row_struct)).alias("day")
    )
    # The accumulator starts with a null state, so zipping pairs each day with the preceding state.
    states = F.aggregate(
        "day", F.array(F.lit(None).cast(_DATED_STATE_TYPE)), append_state
    )
    exploded = series.select(
        *keys, F.inline(F.arrays_zip("day", states)).alias("day", "earlier")
    )
    flattened = exploded.where(F.col("day").isNotNull()).select(
        *keys, "day.*", "earlier"
    )
    return advance_state(_unpack_previous_state(flattened), rules)


def _to_dated_state(day: Column, state: SmoothingState) -> Column:
    return F.struct(
        day["date"].alias("date"),
        state.weighted_score.alias("weighted_score"),
        state.days.alias("count"),
    )


def _to_state(row: Column) -> SmoothingState:
    return SmoothingState(row["weighted_score"], row["count"])


def _if_previous_day(lagged_state: Column, row_date: Column) -> Column:
    return F.when(F.datediff(row_date, lagged_state["date"]) == 1, lagged_state)


def _unpack_previous_state(rider_days: DataFrame) -> DataFrame:
    state = _to_state(_if_previous_day(F.col("earlier"), F.col("date")))
    columns = {
        "previous_weighted_score": state.weighted_score,
        "previous_count": state.days,
    }
    return rider_days.withColumns(columns).drop("earlier")
