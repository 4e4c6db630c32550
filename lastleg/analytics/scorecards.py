"""Summaries and breakdowns of daily scores for riders and their managers.

Every transformation in this module takes the output of ``lastleg.operators.scores.score_days``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.functions.attendance import is_absent, is_off, is_present
from lastleg.functions.numbers import is_true, normalize_negative_zero, zero_if_null
from lastleg.functions.scoring import ticket_penalty_factor
from lastleg.functions.times import week_start
from lastleg.operators.dimensions import ticket_categories
from lastleg.operators.scores import daily_points_expr, score_days
from lastleg.periods import Period
from lastleg.plans.metrics import rider_day_scores
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables, event_day

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def roll_up_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up scores at four levels: (city, cluster, week), (city, cluster), city and grand total.

    Rows are pre-aggregated per rider and week, so the rollup expands only about a seventh as many rows.
    """
    rollup_cols = ("city", "cluster_id", "week_start")
    sum_cols = (
        "n_order_count",
        "tickets_count",
        "total_hours",
        "delivery_sla",
        "score",
    )
    rider_weeks = (
        scores.withColumn("week_start", week_start(F.col("date")))
        .groupBy(*rollup_cols, "rider_id")
        .agg(
            F.count("*").alias("rider_days"),
            F.count_if(is_present(F.col("attendance_status"), rules)).alias(
                "present_days"
            ),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    totals = rider_weeks.rollup(*rollup_cols).agg(
        F.count_distinct("rider_id").alias("riders"),
        *(
            F.sum(name).alias(name)
            for name in ("rider_days", "present_days", "n_order_count", "tickets_count")
        ),
        F.try_divide(F.sum("n_order_count"), F.sum("total_hours")).alias(
            "order_per_hour"
        ),
        F.try_divide(F.sum("delivery_sla"), F.sum("n_order_count")).alias(
            "on_time_share"
        ),
        F.try_divide(F.sum("score"), F.sum("rider_days")).alias("mean_score"),
        F.get(
            F.lit(["week", "cluster", "city", "total"]), F.bit_count(F.grouping_id())
        ).alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def city_cluster_rollup(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report performance by city, cluster and week, with subtotals and a grand total."""
    return roll_up_scores(rider_day_scores(spark, data_dir, period, rules), rules)


def pivot_weekly_scores(scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot scores to one row per rider and week, with a score column for each day of the week.

    ``pattern`` has one character per day: "P" (present), "A" (absent), "O" (off), "?" (other status)
    or "-" (no attendance record).
    """
    status = F.col("attendance_status")
    # Aggregate character codes, because a string aggregation buffer would force a sort-based aggregation.
    status_code = (
        F.when(is_present(status, rules), ord("P"))
        .when(is_absent(status, rules), ord("A"))
        .when(is_off(status, rules), ord("O"))
        .otherwise(ord("?"))
    )
    day_filters = {
        name: F.weekday("date") == index for index, name in enumerate(WEEKDAYS)
    }
    status_chars = (
        F.coalesce(F.char(F.max(F.when(is_day, status_code))), F.lit("-"))
        for is_day in day_filters.values()
    )
    return scores.groupBy(
        "rider_id", week_start(F.col("date")).alias("week_start")
    ).agg(
        F.concat(*status_chars).alias("pattern"),
        *(
            F.max(F.when(is_day, F.col("score"))).alias(f"score_{name}")
            for name, is_day in day_filters.items()
        ),
        F.sum("n_order_count").alias("n_order_count"),
        F.sum("tickets_count").alias("tickets_count"),
        F.try_divide(F.sum("delivery_sla"), F.sum("n_order_count")).alias(
            "on_time_share"
        ),
    )


def rider_weekly_scorecard(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report each rider's weekly attendance pattern, daily scores and weekly totals."""
    return pivot_weekly_scores(rider_day_scores(spark, data_dir, period, rules), rules)


def compute_rolling_totals(
    scores: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute trailing totals for each rider-day over each window size, given in calendar days."""
    measures = []
    for size in window_sizes:
        window = Window.partitionBy("rider_id").orderBy("day").rangeBetween(1 - size, 0)
        volume = F.sum("n_order_count").over(window)
        measures += [
            F.count("*").over(window).cast("int").alias(f"days_{size}"),
            volume.alias(f"volume_{size}"),
            F.sum("tickets_count").over(window).alias(f"tickets_{size}"),
            F.try_divide(F.sum("delivery_sla").over(window), volume).alias(
                f"on_time_share_{size}"
            ),
        ]
    return scores.withColumn("day", F.unix_date("date")).select(
        *RIDER_DAY_KEY, *measures
    )


def rider_trailing_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report trailing 7-day and 30-day volume, on-time share and tickets for each rider-day."""
    return compute_rolling_totals(rider_day_scores(spark, data_dir, rules=rules))


def decompose_score_changes(
    scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decompose each day-over-day score change into four additive effects.

    The productivity, punctuality and attendance effects are weighted by the previous day's ticket
    penalty factor. The ticket effect is weighted by the current day's points.
    """
    input_cols = (
        "score",
        "order_per_hour",
        "percent_delivery_sla",
        "attendance_bonus",
        "tickets_count",
    )
    prev_row = F.lag(F.struct("date", *input_cols)).over(
        Window.partitionBy("rider_id").orderBy("date")
    )
    deltas = {name: F.col(name) - F.col("before")[name] for name in input_cols}
    prev_penalty_factor = ticket_penalty_factor(F.col("before.tickets_count"), rules)
    effects = {
        "score_change": deltas["score"],
        "productivity_effect": rules.productivity_points
        * prev_penalty_factor
        * deltas["order_per_hour"],
        "punctuality_effect": rules.punctuality_points
        * prev_penalty_factor
        * deltas["percent_delivery_sla"],
        "attendance_effect": prev_penalty_factor * deltas["attendance_bonus"],
        "ticket_effect": daily_points_expr(rules)
        * deltas["tickets_count"]
        / -rules.tickets_to_zero,
    }
    consecutive_days = scores.withColumn("before", prev_row).where(
        F.datediff("date", "before.date") == 1
    )
    return consecutive_days.select(
        *RIDER_DAY_KEY,
        *(
            normalize_negative_zero(effect).alias(name)
            for name, effect in effects.items()
        ),
    )


def score_change_attribution(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each day-over-day score change to productivity, punctuality, attendance and tickets."""
    return decompose_score_changes(
        rider_day_scores(spark, data_dir, rules=rules), rules
    )


def compute_ticket_penalties_by_category(
    scores: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute total tickets, tickets matched to a scored day and points lost per ticket category."""
    ticket_counts = tables.tickets.groupBy(
        "rider_id", event_day("tickets").alias("date"), "category_id"
    ).count()
    cost_per_ticket = (daily_points_expr(rules) / rules.tickets_to_zero).alias("cost")
    is_matched = F.col("cost").isNotNull()
    totals = (
        ticket_counts.join(
            scores.select(*RIDER_DAY_KEY, cost_per_ticket), list(RIDER_DAY_KEY), "left"
        )
        .groupBy("category_id")
        .agg(
            F.sum("count").alias("tickets"),
            F.sum(F.when(is_matched, F.col("count")).otherwise(0)).alias(
                "matched_tickets"
            ),
            F.count_distinct(F.when(is_matched, F.col("rider_id"))).alias("riders"),
            F.sum(F.col("count") * F.col("cost")).alias("cost"),
        )
    )
    return totals.join(ticket_categories(tables, rules), "category_id", "left").select(
        "category_id",
        "category",
        is_true(F.col("counted")).alias("counted"),
        "tickets",
        "matched_tickets",
        "riders",
        normalize_negative_zero(
            zero_if_null(F.when(F.col("counted"), F.col("cost")))
        ).alias("points_lost"),
    )


def ticket_category_impact(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report the score points lost to each ticket category and whether the category counts toward scores."""
    tables = Tables.from_parquet(spark, data_dir).during(period)
    return compute_ticket_penalties_by_category(
        score_days(tables, rules), tables, rules
    )
