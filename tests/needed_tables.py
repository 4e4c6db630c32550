"""Input tables each query is allowed to read, so callers never have to supply unused tables."""

from __future__ import annotations

from pathlib import Path

from lastleg.sources.schemas import SCHEMAS, SOURCE_SCHEMAS

_ORDER_TABLES = ("deliveries", "riders", "sellers", "clusters")
_ORDER_SLA_TABLES = (*_ORDER_TABLES, "merchant_sla")
_ATTENDANCE_TABLES = ("attendance", "riders", "rider_profiles")
_QUERIES_BY_TABLES = {
    (
        "attendance",
    ): "absence_streaks predict_absence predict_rider_churn rider_retention_cohorts",
    (
        "deliveries",
    ): """approx_active_riders forecast_cluster_orders resubmitted_orders rider_peer_groups
        rider_seller_delay_effects""",
    ("deliveries", "sellers"): "approx_delivery_quantiles",
    ("deliveries", "attendance"): "rider_busy_time",
    ("deliveries", "rating_history"): "rating_at_order_time",
    (
        "rating_history",
    ): """approx_score_percentiles cluster_leaderboard history_resmooth history_table_lifecycle
        latest_rating_per_rider rating_band_transitions rating_state_resets rider_cluster_spells score_outliers
        smoothing_factor_sweep""",
    ("rating_history", "attendance", "riders", "clusters"): "history_reconciliation",
    ("rating_uploads", "rating_history"): "history_space rating_history_upsert",
    _ATTENDANCE_TABLES: "hours_fallback_audit",
    (
        *_ATTENDANCE_TABLES,
        "clusters",
        "tickets",
        "ticket_categories",
    ): "attendance_metrics",
    (
        *_ATTENDANCE_TABLES,
        "deliveries",
        "sellers",
    ): """bb_weight_interval calibrate_bb_weight calibration_cohort_days
        rolling_bb_weight""",
    (
        *_ATTENDANCE_TABLES,
        "deliveries",
        "tickets",
        "rider_changes",
        "rating_history",
    ): "rider_erasure",
    _ORDER_TABLES: "cross_cluster_flows order_exclusion_funnel rider_segments",
    (*_ORDER_TABLES, "attendance", "rider_profiles"): "learn_order_weights",
    _ORDER_SLA_TABLES: """chain_sla_compliance eligible_orders order_credits predict_late_delivery sla_limit_what_if
        worst_sellers""",
    (*_ORDER_SLA_TABLES, "rider_profiles"): "order_metrics",
    (*_ORDER_SLA_TABLES, "attendance"): "unrated_work",
    (
        *SOURCE_SCHEMAS,
    ): """city_cluster_rollup input_validation late_data_replay rating_backfill rider_day_scores
        rider_trailing_metrics rider_weekly_scorecard score_change_attribution score_rule_what_if source_snapshot
        ticket_category_impact""",
    (
        *SOURCE_SCHEMAS,
        "rating_history",
    ): "calibrated_daily_rating daily_rating rating_catch_up rating_report",
    (*SOURCE_SCHEMAS, "rider_changes"): "backfill_with_past_clusters",
}
REQUIRED_TABLES = {
    query: tables
    for tables, queries in _QUERIES_BY_TABLES.items()
    for query in queries.split()
}


def link_required_tables(query: str, source_dir: str, target_dir: Path) -> str:
    """Symlink only the query's required tables from ``source_dir`` into ``target_dir``."""
    for table in REQUIRED_TABLES.get(query, SCHEMAS):
        (target_dir / f"{table}.parquet").symlink_to(f"{source_dir}/{table}.parquet")
    return str(target_dir)
