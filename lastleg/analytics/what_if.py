"""What-if analysis of alternative score coefficients, SLA limits and order weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.defaults import REPORTING_PERIOD
from lastleg.operators.calibration import (
    label_cohort_days,
    aggregate_cohorts,
    with_grocery_weight,
)
from lastleg.operators.histograms import with_running_count
from lastleg.operators.joins import lookup_join
from lastleg.operators.orders import select_timed_orders
from lastleg.operators.ratings import get_latest_rows, compute_final_ratings
from lastleg.operators.scores import score_days, daily_score_expr
from lastleg.operators.smoothing import with_initial_state, smooth_scores
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.history import cast_to_storage_type
from lastleg.sources.schemas import RATINGS_SCHEMA, RIDER_DAY_KEY
from lastleg.sources.scratch import materialize
from lastleg.sources.tables import Tables

BASELINE_SCENARIO = "current"
# Scenario name -> (productivity points, punctuality points), overriding the current rules.
SCENARIOS = {"volume": (30.0, 40.0), "punctual": (10.0, 60.0)}
CANDIDATE_LIMITS = (30, 45, 60, 75, 90, 120)


def rank_under_scenarios(
    tables: Tables,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    scenarios: Mapping[str, tuple[float, float]] = SCENARIOS,
) -> DataFrame:
    """Compute each rider's final backfill rating and fleet rank under each scenario.

    The sources are read and shuffled once for all scenarios. Equal scores share a rank.
    """
    scenario_rules = {BASELINE_SCENARIO: rules} | {
        name: replace(
            rules, productivity_points=productivity, punctuality_points=punctuality
        )
        for name, (productivity, punctuality) in scenarios.items()
    }
    scenario = F.col("scenario")
    score = F.coalesce(
        *(
            F.when(scenario == name, daily_score_expr(variant))
            for name, variant in scenario_rules.items()
        )
    )
    scored_df = score_days(tables.during(period), rules).repartition("rider_id")
    days_df = scored_df.withColumn("scenario", F.explode(F.lit(list(scenario_rules))))
    days_df = with_initial_state(
        days_df.select(
            scenario, *RIDER_DAY_KEY, "attendance_status", score.alias("score")
        )
    )
    latest_df = get_latest_rows(
        smooth_scores(days_df, period, rules, ("rider_id", "scenario")), "scenario"
    )
    rated_df = compute_final_ratings(latest_df, F.col("date") < period.last, rules)
    storage_cols = (
        cast_to_storage_type(RATINGS_SCHEMA[name]).alias(name)
        for name in ("weighted_score", "rating")
    )
    ratings_df = materialize(rated_df.select(scenario, *RIDER_DAY_KEY, *storage_cols))

    join_keys = ["scenario", "weighted_score"]
    histogram_df = with_running_count(
        ratings_df.groupBy(*join_keys).count(), ["scenario"], "weighted_score"
    )
    ranks_df = histogram_df.select(
        *join_keys, (F.col("peers") - F.col("at_or_below") + 1).alias("fleet_rank")
    )
    baseline_rank = F.max(
        F.when(scenario == BASELINE_SCENARIO, F.col("fleet_rank"))
    ).over(Window.partitionBy("rider_id"))
    ranked_df = lookup_join(ratings_df, ranks_df, join_keys, spread_by="rider_id")
    return ranked_df.select(
        *ratings_df.columns,
        "fleet_rank",
        (baseline_rank - F.col("fleet_rank")).alias("rank_gain"),
    )


def score_rule_what_if(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each rider's final rating and rank under alternative score coefficients."""
    return rank_under_scenarios(Tables.from_parquet(spark, data_dir), period, rules)


def evaluate_sla_limits(
    timed_orders_df: DataFrame,
    limits: Sequence[int] = CANDIDATE_LIMITS,
    target_percent: int = 90,
) -> DataFrame:
    """Count on-time orders per chain and candidate SLA limit, and recommend the lowest limit that meets the target."""
    candidate_structs = (
        F.struct(
            F.lit(limit).alias("candidate_limit"),
            F.count_if(F.col("minutes") <= limit).alias("within_limit"),
        )
        for limit in limits
    )
    chains_df = (
        timed_orders_df.dropna(subset="chain_id")
        .groupBy("chain_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("on_time").alias("on_time_now"),
            F.array(*candidate_structs).alias("candidates"),
        )
    )
    on_time_count = F.col("within_limit")
    order_count = F.col("orders")
    limit = F.col("candidate_limit")
    recommended_limit = F.min(
        F.when(on_time_count * 100 >= order_count * target_percent, limit)
    ).over(Window.partitionBy("chain_id"))
    return chains_df.select("*", F.inline("candidates")).select(
        "chain_id",
        limit,
        order_count,
        on_time_count,
        (on_time_count / order_count).alias("share"),
        (on_time_count - F.col("on_time_now")).alias("gained"),
        limit.eqNullSafe(recommended_limit).alias("recommended"),
    )


def sla_limit_what_if(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each chain's on-time share per candidate SLA limit, flagging the lowest limit that reaches 90%."""
    return evaluate_sla_limits(
        select_timed_orders(Tables.from_parquet(spark, data_dir).during(period), rules)
    )


def compute_rolling_calibration(
    cohort_days_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Calibrate the grocery weight over a trailing window for each date in the input.

    Rider-days are pre-aggregated by date, then each daily total is exploded into the windows that contain it.
    """
    daily_df = aggregate_cohorts(cohort_days_df, "date")
    sum_exprs = (F.sum(name).alias(name) for name in daily_df.columns if name != "date")
    rolling_df = (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(rules.calibration_days - 1)))
        )
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(F.min("age").alias("newest"), *sum_exprs)
        .where("newest = 0")
    )
    return with_grocery_weight(rolling_df).select(
        "date", "bb_days", "hl_days", "bb_eff", "hl_eff", "bb_weight"
    )


def rolling_bb_weight(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the calibrated grocery weight per date, to detect drift from the configured weight."""
    return compute_rolling_calibration(
        label_cohort_days(Tables.from_parquet(spark, data_dir), rules), rules
    )
