"""Estimate rider and seller effects on delivery time.

Ridge regression models delivery minutes as the global mean plus a rider effect plus a seller effect.
With one set of effects fixed, the other has a closed-form solution, so each iteration solves for the
rider effects and then steps the seller effects toward their optimum. Both stay distributed in Spark.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.eligibility import is_non_placeholder_rider
from lastleg.operators.joins import repeated_lookups
from lastleg.operators.orders import deliveries_to_orders
from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.sources.scratch import materialize, temporary_workspace
from lastleg.sources.tables import Tables

MAX_DELIVERY_MINUTES = 240
# The heavy-ball updates are equivalent to successive over-relaxation with this factor, which converges below 2.
_RELAXATION = 1.35
_STEP = _RELAXATION**2
_MOMENTUM = (_RELAXATION - 1) ** 2
_MAX_ITERATIONS = 500


def fit_delay_effects(
    deliveries: DataFrame,
    rules: Rules = DEFAULT_RULES,
    reg_param: float = 20.0,
    tolerance: float = 0.05,
) -> DataFrame:
    """Fit each rider's and seller's effect in minutes. A positive effect means slower deliveries.

    The fit converges once every effect is within ``tolerance`` minutes of its optimum given the others.
    """
    totals = (
        deliveries_to_orders(deliveries.dropna(subset="seller_id"))
        .where(
            is_non_placeholder_rider(F.col("rider_id"), rules)
            & F.col("minutes").between(0, MAX_DELIVERY_MINUTES)
        )
        .groupBy("rider_id", "seller_id")
        .agg(F.count("*").alias("orders"), F.sum("minutes").alias("minutes"))
    )
    with temporary_workspace(
        deliveries.sparkSession, "effects"
    ) as workspace, ExitStack() as caches:
        pairs = materialize(totals, workspace)
        lookup_by_key = {
            key: caches.enter_context(repeated_lookups(pairs, key, spread_by=other_key))
            for key, other_key in (("rider_id", "seller_id"), ("seller_id", "rider_id"))
        }
        global_mean = pairs.agg(F.sum("minutes") / F.sum("orders")).first()[0] or 0.0

        def estimate_effect(other_effect: Column | float) -> Column:
            residual_sum = F.sum(
                F.col("minutes") - F.col("orders") * (global_mean + other_effect)
            )
            return (residual_sum / (F.sum("orders") + reg_param)).alias("effect")

        def solve_effects(
            key: str, other_key: str, other_effects: DataFrame
        ) -> DataFrame:
            joined = lookup_by_key[other_key](other_effects.select(other_key, "effect"))
            return joined.groupBy(key).agg(
                F.sum("orders").alias("orders"), estimate_effect(F.col("effect"))
            )

        # Sellers explain the most variance, so fitting them first with zero rider effects saves iterations.
        initial_effects = pairs.groupBy("seller_id").agg(estimate_effect(0.0))
        sellers = materialize(
            initial_effects.withColumn("tried", F.col("effect")), workspace
        )
        for _ in range(_MAX_ITERATIONS):
            riders = materialize(
                solve_effects("rider_id", "seller_id", sellers), workspace
            )
            sellers = materialize(
                _update_seller_effects(
                    sellers, solve_effects("seller_id", "rider_id", riders)
                ),
                workspace,
            )
            if sellers.where(F.abs("gap") > tolerance).isEmpty():
                fitted = _format_effects(riders, "rider", "effect", global_mean).union(
                    _format_effects(sellers, "seller", "tried", global_mean)
                )
                return materialize(fitted)
    raise RuntimeError(
        f"the delay effects did not converge in {_MAX_ITERATIONS} passes"
    )


def _update_seller_effects(sellers: DataFrame, optimal_effects: DataFrame) -> DataFrame:
    """Return the updated ``effect``, its previous value (``tried``) and that value's ``gap`` to the optimum."""
    # Force a sort-merge join; otherwise Spark would broadcast all sellers through the driver on every iteration.
    current = sellers.select("seller_id", "effect", "tried").hint("merge")
    joined = current.join(
        optimal_effects.withColumnRenamed("effect", "best"), "seller_id"
    )
    effect = F.col("effect")
    gap = F.col("best") - effect
    next_effect = effect + _STEP * gap + _MOMENTUM * (effect - F.col("tried"))
    return joined.select(
        "seller_id",
        "orders",
        next_effect.alias("effect"),
        effect.alias("tried"),
        gap.alias("gap"),
    )


def _format_effects(
    effects: DataFrame, kind: str, effect_col: str, global_mean: float
) -> DataFrame:
    return effects.select(
        F.lit(kind).alias("kind"),
        F.col(f"{kind}_id").alias("entity_id"),
        "orders",
        F.lit(global_mean).alias("mean_minutes"),
        F.col(effect_col).alias("effect"),
    )


def rider_seller_delay_effects(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate rider and outlet effects on delivery time, so that outlet delays are not attributed to riders."""
    return fit_delay_effects(
        Tables.from_parquet(spark, data_dir).during(period).deliveries, rules
    )
