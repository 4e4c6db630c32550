"""Reports on rider ratings over time, based on the rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastleg.operators.histograms import with_running_count
from lastleg.operators.joins import lookup_join
from lastleg.operators.orders import deliveries_to_orders
from lastleg.operators.ratings import get_latest_non_null_values
from lastleg.sources.schemas import RIDER_DAY_KEY
from lastleg.sources.tables import Tables

TOP_BAND, NO_BAND = 4, -1


def latest_rating_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every history column for each rider."""
    return get_latest_non_null_values(
        Tables.from_parquet(spark, data_dir).rating_history
    )


def rank_cluster_riders(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top and bottom ``top_n`` riders per cluster and date, breaking ties by lowest rider id."""
    group_cols = ["cluster_id", "date"]
    scored = history.dropna(subset="weighted_score")
    exploded = scored.withColumn("side", F.explode(F.lit(["top", "bottom"])))
    score = F.col("weighted_score")
    sort_key = F.when(F.col("side") == "top", -score).otherwise(score)
    rank = F.row_number().over(
        Window.partitionBy(*group_cols, "side").orderBy(sort_key, "rider_id")
    )
    # Spark also applies the rank limit before the shuffle, so even a very large cluster shuffles few rows.
    ranked = exploded.withColumn("place", rank).where(F.col("place") <= top_n)
    rider_counts = scored.groupBy(*group_cols).agg(F.count("*").alias("riders"))
    return ranked.join(rider_counts, group_cols).select(
        *group_cols, "side", "place", "rider_id", score, "rating", "riders"
    )


def cluster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three and bottom three riders per cluster and day, for rewards and coaching."""
    return rank_cluster_riders(Tables.from_parquet(spark, data_dir).rating_history)


def count_band_transitions(history: DataFrame, days: int = 7) -> DataFrame:
    """Count transitions per city from each whole-star rating band to the band exactly ``days`` later.

    ``to_band`` is -1 if no rating is stored for the later date. Rows whose later date falls after the
    end of the history are excluded.
    """
    lookahead_window = (
        Window.partitionBy("rider_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(days, days)
    )
    cutoff_date = history.agg(F.date_sub(F.max("date"), days)).scalar()
    transitions = (
        history.dropna(subset="rating")
        .withColumn("from_band", rating_band(F.col("rating")))
        .withColumn(
            "to_band",
            F.coalesce(F.max("from_band").over(lookahead_window), F.lit(NO_BAND)),
        )
        .where(F.col("date") <= cutoff_date)
        .groupBy("city", "from_band", "to_band")
        .agg(F.count("*").alias("rider_days"))
    )
    from_band_total = F.sum("rider_days").over(Window.partitionBy("city", "from_band"))
    return transitions.withColumn("share", F.col("rider_days") / from_band_total)


def rating_band(rating: Column) -> Column:
    """Bucket a non-null rating into a whole-star band from 0 to 4."""
    return F.least(F.greatest(F.floor(rating), F.lit(0)), F.lit(TOP_BAND)).cast("int")


def rating_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week transitions between rating bands per city."""
    return count_band_transitions(Tables.from_parquet(spark, data_dir).rating_history)


def build_cluster_scd2(history: DataFrame) -> DataFrame:
    """Collapse each rider's consecutive rows in a cluster into SCD Type 2 records; ``valid_to`` is exclusive."""
    rider_window = Window.partitionBy("rider_id").orderBy("date")
    assignments = (
        history.withColumn(
            "has_moved",
            ~F.col("cluster_id").eqNullSafe(F.lag("cluster_id").over(rider_window)),
        )
        .withColumn("spell_no", F.count_if("has_moved").over(rider_window).cast("int"))
        .groupBy("rider_id", "spell_no", "cluster_id")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            F.count("*").cast("int").alias("stored_days"),
        )
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy("rider_id").orderBy("spell_no"))
        .alias("valid_to")
    )
    return assignments.select(
        "rider_id",
        "spell_no",
        "cluster_id",
        "valid_from",
        valid_to,
        "last_seen",
        "stored_days",
    )


def rider_cluster_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's home cluster history with validity ranges, which the rider table does not keep."""
    return build_cluster_scd2(Tables.from_parquet(spark, data_dir).rating_history)


def with_prior_rating(rider_days: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``rating_date`` and ``rating`` from the rider's latest rating before each date, with no lookback limit."""
    ratings = history.dropna(subset="rating").select(
        *RIDER_DAY_KEY, F.struct("date", "rating").alias("known")
    )
    lookback_window = (
        Window.partitionBy("rider_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        rider_days.unionByName(ratings, allowMissingColumns=True)
        .withColumn("held", F.last("known", ignorenulls=True).over(lookback_window))
        .where(F.col("known").isNull())
        .select(
            *rider_days.columns, F.col("held.date").alias("rating_date"), "held.rating"
        )
    )


def join_prior_rating_to_orders(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to its rider's latest rating from before the order date.

    The as-of join runs on distinct rider-days, so it sees at most one row per rider and calendar day
    regardless of order volume. The result is then equi-joined back to the orders.
    """
    orders = deliveries_to_orders(deliveries).select("order_id", *RIDER_DAY_KEY)
    prior_ratings = with_prior_rating(
        orders.select(*RIDER_DAY_KEY).dropna().distinct(), history
    )
    age_days = F.datediff("date", "rating_date").alias("age_days")
    joined = lookup_join(
        orders, prior_ratings, RIDER_DAY_KEY, "left", spread_by="order_id"
    )
    return joined.select("order_id", *RIDER_DAY_KEY, "rating_date", "rating", age_days)


def rating_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order with its rider's point-in-time rating, to study whether ratings predict service quality."""
    tables = Tables.from_parquet(spark, data_dir)
    return join_prior_rating_to_orders(tables.deliveries, tables.rating_history)


def compute_city_percentile_ranks(history: DataFrame) -> DataFrame:
    """Compute each row's mid-rank percentile (0 to 1) among all stored smoothed scores for its city.

    Stored scores have low cardinality, so exact counts are cheaper than a quantile sketch.
    """
    key_cols = ["city", "weighted_score"]
    counts = with_running_count(
        history.dropna(subset=key_cols).groupBy(*key_cols).count(),
        ["city"],
        "weighted_score",
    )
    percentile = (F.col("at_or_below") - F.col("count") / 2) / F.col("peers")
    ranks = counts.select(*key_cols, percentile.alias("percentile"))
    joined = lookup_join(
        history, ranks, key_cols, "left", spread_by=F.struct(*RIDER_DAY_KEY)
    )
    return joined.select(*RIDER_DAY_KEY, *key_cols, "percentile")


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentile rank of each stored rider-day's smoothed score within its city."""
    return compute_city_percentile_ranks(
        Tables.from_parquet(spark, data_dir).rating_history
    )
