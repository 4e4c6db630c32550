"""Ratings updated incrementally from streams of raw events or precomputed daily scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.operators.activity import FULL_SUMMARY_SCHEMA, summarise, summarise_days
from lastleg.operators.smoothing import (
    reset_state_for_replay,
    rounded,
    smooth_scores,
    with_rating,
)
from lastleg.periods import ONE_DAY, Period
from lastleg.plans.late_data import Restatement, get_earliest_changes
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.day_table import DatePartitionedTable, materialize_with_dates
from lastleg.sources.history import HistoryStore, ParquetHistory
from lastleg.sources.schemas import DATE, DOUBLE, INT, LONG, build_schema
from lastleg.sources.scratch import materialized, temporary_workspace
from lastleg.sources.tables import Tables
from lastleg.streaming.job import StreamJob

RIDER_STATE_SCHEMA = build_schema(
    rider_id=LONG,
    date=DATE,
    weighted_score=DOUBLE,
    count=INT,
    rating=DOUBLE,
    days_seen=INT,
    resets=INT,
)


class RatingHistoryStream(StreamJob):
    """Runs the full rating pipeline on streams. After each batch, the history matches a backfill of the period.

    Each batch is merged into the stored rider-day summaries, and its riders are then restated from
    their earliest changed date. Events from earlier batches are never reread.
    """

    streamed = ("deliveries", "attendance", "tickets")

    def __init__(
        self,
        tables: Tables,
        folder: str,
        period: Period,
        rules: Rules = DEFAULT_RULES,
        history: HistoryStore | None = None,
    ) -> None:
        super().__init__(tables, folder, rules)
        self.period = period
        self.rider_days = self.day_table("rider_days", FULL_SUMMARY_SCHEMA)
        self.history = history or ParquetHistory(tables.spark, f"{folder}/history")

    def update(self, batch: Tables, batch_id: int) -> None:
        with temporary_workspace(self.tables.spark, "batch") as workspace:
            batch_summaries, batch_dates = materialize_with_dates(
                summarise_days(batch.during(self.period), self.rules), workspace
            )
            if not batch_dates:
                return
            self.rider_days.rewrite(
                summarise(self.rider_days.read(batch_dates), batch_summaries),
                f"batch{batch_id}",
            )
            # The period may extend far into the future, but ratings only change up to one day after the last event.
            rating_period = Period(
                self.period.first,
                min(self.period.last, self.rider_days.days()[-1] + ONE_DAY),
            )
            # Restatement is idempotent, so it also runs for replayed batches.
            restatement = Restatement.starting(
                batch_dates[0], get_earliest_changes(batch_summaries), rating_period
            )
            ratings = restatement.ratings(
                self.rider_days.read(restatement.period),
                batch,
                self.history,
                self.rules,
            )
            self.history.upsert(ratings, restatement.period.with_day_before())

    def result(self) -> DataFrame:
        return self.history.read()

    def _handle(self, events: DataFrame, batch_id: int) -> None:
        # Filters are not pushed down to a batch's sources, so every scan also reads all deliveries. Materialize
        # the much smaller attendance and ticket data together in one pass to avoid repeated scans.
        source = F.col("source_table")
        with materialized(events.where(source != "deliveries")) as non_delivery_events:
            events_by_table = {
                name: (events if name == "deliveries" else non_delivery_events).where(
                    source == name
                )
                for name in self.streamed
            }
            self.update(self.tables.replace(**events_by_table), batch_id)


class RatingStateStream(StreamJob):
    """Maintains each rider's current smoothed score and rating from daily scores that arrive in date order.

    Rows may be unordered within a batch. Dates on or before the rider's state date are skipped as already applied.
    """

    streamed = ("rating_history",)

    @property
    def states(self) -> DatePartitionedTable:
        """One state row per rider, partitioned by latest date so that inactive riders are not rewritten."""
        return self.day_table("states", RIDER_STATE_SCHEMA)

    def update(self, batch: Tables, batch_id: int) -> None:
        change_id = f"batch{batch_id}"
        if self.states.has_applied(change_id):
            return
        stored_df = self.states.read().withColumn("is_stored", F.lit(True))
        combined_df = reset_state_for_replay(
            batch.rating_history, self.rules
        ).unionByName(stored_df, allowMissingColumns=True)
        with temporary_workspace(self.tables.spark, "batch") as workspace:
            affected_df, affected_dates = materialize_with_dates(
                _with_running_totals(_select_riders_with_new_days(combined_df)),
                workspace,
            )
            updated_df = rounded(
                with_rating(
                    smooth_scores(affected_df, affected_dates, self.rules).where(
                        "is_latest"
                    ),
                    self.rules,
                )
            )
            unchanged_df = self.states.read(affected_dates).join(
                affected_df, "rider_id", "left_anti"
            )
            self.states.rewrite(
                unchanged_df.unionByName(updated_df.select(*RIDER_STATE_SCHEMA.names)),
                change_id,
                clear=affected_dates,
            )

    def result(self) -> DataFrame:
        return self.states.read()


def _select_riders_with_new_days(df: DataFrame) -> DataFrame:
    """Return deduplicated rows newer than each rider's stored state, if any, plus those riders' state rows."""
    date_window = Window.partitionBy("rider_id").orderBy(
        "date", F.desc("is_stored"), "score", "attendance_status"
    )
    rider_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_date = F.max(F.when(F.col("is_stored"), F.col("date"))).over(rider_window)
    follows_state = (F.col("date") >= state_date) & (
        F.max("date").over(rider_window) > state_date
    )
    is_duplicate = F.col("date").eqNullSafe(F.lag("date").over(date_window))
    return (
        df.withColumn("needed", (state_date.isNull() | follows_state) & ~is_duplicate)
        .where("needed")
        .drop("needed")
    )


def _with_running_totals(df: DataFrame) -> DataFrame:
    """Compute running totals of ``days_seen`` and ``resets`` per rider, and flag each rider's latest row."""
    date_window = Window.partitionBy("rider_id").orderBy("date")
    gap_flag = (F.datediff("date", F.lag("date").over(date_window)) > 1).cast("int")
    return df.withColumn(
        "resets", F.coalesce("resets", gap_flag, F.lit(0))
    ).withColumns(
        {
            "days_seen": F.sum(F.coalesce("days_seen", F.lit(1)))
            .over(date_window)
            .cast("int"),
            "resets": F.sum("resets").over(date_window).cast("int"),
            "is_latest": F.lead("date").over(date_window).isNull(),
        }
    )
