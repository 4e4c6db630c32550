"""Restate the rating history for late-arriving orders, tickets and attendance corrections.

Only riders with late rows are recomputed, each from their earliest affected date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.defaults import BUSINESS_DATE, REPORTING_PERIOD, RUN_TIME
from lastleg.operators.activity import summarise_days
from lastleg.operators.dimensions import join_riders
from lastleg.operators.ratings import rate_period
from lastleg.operators.scores import score_summary
from lastleg.periods import ONE_DAY, Period
from lastleg.plans.backfill import run_backfill
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sizes import fits_broadcast
from lastleg.sources.history import (
    HistoryStore,
    to_storage_types,
    create_scratch_history,
)
from lastleg.sources.schemas import EVENT_TIME_COLUMNS, RIDER_DAY_KEY
from lastleg.sources.scratch import materialize, materialized
from lastleg.sources.tables import Tables, event_day, recorded_since

_COMPARED_COLUMNS = ("score", "count", "weighted_score", "rating")


@dataclass(frozen=True)
class Restatement:
    """The riders to restate, each with their earliest ``changed_on`` date, and the period to recompute."""

    riders: DataFrame
    period: Period

    @classmethod
    def starting(
        cls, earliest_change: date, riders_df: DataFrame, rated_period: Period
    ) -> Restatement:
        """Build a restatement for changes on or after ``earliest_change`` to a history covering ``rated_period``."""
        return cls(
            riders_df,
            Period(
                max(earliest_change - ONE_DAY, rated_period.first), rated_period.last
            ),
        )

    def ratings(
        self, summary_df: DataFrame, tables: Tables, history: HistoryStore, rules: Rules
    ) -> DataFrame:
        """Recompute ratings from complete rider-day summaries covering at least these riders and dates.

        An attendance record that fills a gap also affects the previous day's rating, so scoring starts
        one day before the change, using the state stored two days before the change.
        """
        scores_df = score_summary(self._from_change(summary_df, 1), tables, rules)
        stored_df = self._from_change(history.read(self.period.with_day_before()), 2)
        return to_storage_types(rate_period(scores_df, stored_df, self.period, rules))

    def _from_change(self, rider_days_df: DataFrame, lookback_days: int) -> DataFrame:
        is_in_range = F.col("date") >= F.date_sub("changed_on", lookback_days)
        return (
            join_riders(rider_days_df, self.riders)
            .where(is_in_range)
            .drop("changed_on")
        )


def get_earliest_changes(changed_days_df: DataFrame) -> DataFrame:
    """Return the earliest changed date for each rider."""
    return (
        changed_days_df.dropna(subset="rider_id")
        .groupBy("rider_id")
        .agg(F.min("date").alias("changed_on"))
    )


def select_late_days(tables: Tables, since: datetime) -> DataFrame:
    """Return the rider ID and event date of every event recorded at or after ``since``."""
    late_dfs = (
        tables[name]
        .where(recorded_since(since))
        .select("rider_id", event_day(name).alias("date"))
        for name in EVENT_TIME_COLUMNS
    )
    return reduce(DataFrame.unionByName, late_dfs)


def find_changed_ratings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of ``new_df`` that are missing from ``old_df`` or differ in score, state or rating."""

    def pack_compared_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*RIDER_DAY_KEY, F.struct(*_COMPARED_COLUMNS).alias(alias))

    joined_df = pack_compared_columns(new_df, "new").join(
        pack_compared_columns(old_df, "old"), list(RIDER_DAY_KEY), "left"
    )
    return joined_df.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *RIDER_DAY_KEY,
        F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _COMPARED_COLUMNS
            for side in ("old", "new")
        ),
    )


def run_replay(
    tables: Tables,
    history: HistoryStore,
    rated_period: Period,
    since: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Restate the history for events recorded at or after ``since`` and return the changed ratings.

    ``rated_period`` must extend to the history's last date, because a change propagates to all later dates.
    """
    tables = tables.during(rated_period)
    with materialized(
        get_earliest_changes(select_late_days(tables, since))
    ) as riders_df:
        (earliest_change,) = riders_df.agg(F.min("changed_on")).first()
        if earliest_change is None:
            empty_df = history.read(Period.of(rated_period.last)).limit(0)
            return find_changed_ratings(empty_df, empty_df)
        restatement = Restatement.starting(earliest_change, riders_df, rated_period)
        if fits_broadcast(riders_df):
            # A rider list too large to broadcast is joined after aggregation instead, to avoid shuffling the events.
            tables = tables.map_events(
                lambda _, events_df: events_df.join(
                    F.broadcast(riders_df), "rider_id", "left_semi"
                )
            )
        summary_df = summarise_days(tables.during(restatement.period), rules)
        affected_period = restatement.period.with_day_before()
        with materialized(
            restatement.ratings(summary_df, tables, history, rules)
        ) as ratings_df:
            changes_df = materialize(
                find_changed_ratings(history.read(affected_period), ratings_df)
            )
            history.upsert(ratings_df, affected_period)
    return changes_df


def late_data_replay(
    spark: SparkSession,
    data_dir: str,
    period: Period = Period(REPORTING_PERIOD.first, BUSINESS_DATE),
    since: datetime = RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill a scratch history as of ``since``, replay the late-arriving events and return the changed ratings."""
    tables = Tables.from_parquet(spark, data_dir)
    history = create_scratch_history(spark)
    run_backfill(tables.known_before(since), history, period, rules)
    return run_replay(tables, history, period, since, rules)
