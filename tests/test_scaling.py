"""Test scalability: join skew handling, partition and column pruning, and query plan bottlenecks."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from lastleg import Tables
from lastleg.operators import joins
from lastleg.operators.joins import (
    is_skewed_key,
    lookup_join,
    salt_buckets_per_key,
    repeated_lookups,
    salted_join,
)
from lastleg.plans.daily import preview_day
from lastleg.plans.snapshot import take_snapshot
from lastleg.queries import discover_named_queries
from lastleg.sizes import broadcast_reference_table, fits_broadcast
from lastleg.sources.ordered import with_position
from lastleg.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.fleet import BUSINESS_DATE, at, make_random_fleet

QUERIES = discover_named_queries()
NON_SCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
    "InPandas",
)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 6 > 1 THEN id % 997 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(1000).selectExpr("id DIV 2 * 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how, spread_by="id"),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_matches_plain_join(spark, skewed, no_broadcast):
    right_df = spark.range(50).selectExpr("CAST(id % 10 AS INT) AS key", "id AS value")
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], spread_by="id"),
        skewed.join(right_df, "key"),
    )


def test_lookup_join_balances_skewed_key_across_partitions(
    spark, skewed, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup_join(
        skewed,
        spark.range(1000).selectExpr("id AS key", "1 AS found"),
        "key",
        "left",
        spread_by="id",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.25 * min(
        partition_sizes
    )
    assert is_skewed_key(skewed, ["id"]) is None


@pytest.mark.parametrize("rows_per_key", [50, 3000])
def test_uniform_keys_are_not_skewed_at_high_partition_count(
    spark, configure, rows_per_key
):
    configure("spark.sql.shuffle.partitions", 20_000)
    assert (
        is_skewed_key(
            spark.range(10_000 * rows_per_key).selectExpr("id % 10000 AS key"), ["key"]
        )
        is None
    )


def test_salt_bucket_count_scales_with_key_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 10 = 0 THEN 0 WHEN id % 80 = 1 THEN 1 ELSE id END AS key"
    )
    bucket_counts_df = (
        spark.range(3)
        .withColumnRenamed("id", "key")
        .select("key", salt_buckets_per_key(df, ["key"]))
    )
    assert dict(bucket_counts_df.collect()) == {0: 256, 1: 32, 2: 1}


def test_skew_probe_runs_once_per_dataframe_and_join_key(
    spark, skewed, no_broadcast, monkeypatch
):
    probed_keys = []
    monkeypatch.setattr(
        joins, "_probe", lambda df, keys, partitions: probed_keys.append(keys) or {}
    )
    for _ in range(3):
        lookup_join(
            skewed,
            spark.range(10).withColumnRenamed("id", "key"),
            "key",
            spread_by="id",
        )
    assert probed_keys == [["key"]]


def test_repeated_lookups_shuffle_only_lookup_table(
    spark, skewed, no_broadcast, capsys
):
    lookup_df = spark.range(1000).selectExpr("id DIV 1 AS key", "-id AS value")
    with repeated_lookups(skewed, "key", spread_by="id") as join:
        assert_same_rows(join(lookup_df), skewed.join(lookup_df, "key"))
        assert get_query_plan(join(lookup_df), capsys).count("ENSURE_REQUIREMENTS") == 1


def test_large_table_gets_no_broadcast_hint(spark):
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    assert not fits_broadcast(large_df)
    assert broadcast_reference_table(large_df) is large_df


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed tables: a third of the orders are duplicates of one order, and a third share one rider-day."""
    fleet, rng = make_random_fleet(spark), Random(0)
    for _ in range(2400):
        fleet.order(4)
        fleet.order(
            5,
            at("00:00") + timedelta(seconds=rng.randrange(2400) / 4),
            rng.randrange(1, 6) / 240,
        )
    return fleet.write(tmp_path_factory.mktemp("hot"))


@pytest.mark.parametrize(
    "name",
    [
        "resubmitted_orders",
        "rider_busy_time",
        "rating_at_order_time",
        "input_validation",
        "worst_sellers",
    ],
)
def test_query_matches_sql_on_skewed_data(
    spark, hot_dir, no_broadcast, configure, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(
        QUERIES[name](spark, hot_dir), run_sql(load_sql_definition(name), hot_dir)
    )


def test_positions_are_contiguous_across_files(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxRecordsPerFile", 400)
    numbered_df = with_position(spark.range(10_000), [F.desc("id")])
    assert numbered_df.where("position = 10000 - id").count() == 10_000


@pytest.mark.parametrize(
    "name",
    [
        "rider_day_scores",
        "history_resmooth",
        "chain_sla_compliance",
        "score_outliers",
        "rider_busy_time",
    ],
)
def test_plans_avoid_non_scalable_operators(spark, hot_dir, no_broadcast, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, hot_dir), capsys)
    assert [
        operator for operator in NON_SCALABLE_PLAN_PATTERNS if operator in plan
    ] == []


@pytest.mark.parametrize("name", ["cluster_leaderboard", "worst_sellers"])
def test_top_n_limit_is_applied_before_shuffle(spark, hot_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, hot_dir), capsys)
    assert any(
        "row_number()" in line and line.endswith("Partial")
        for line in plan.splitlines()
    )


def test_daily_job_prunes_partitions_and_columns(spark, messy, tmp_path, capsys):
    take_snapshot(messy.tables, str(tmp_path))
    tables = Tables.from_parquet(spark, str(tmp_path)).replace(
        rating_history=messy.tables.rating_history
    )
    plan_lines = get_query_plan(preview_day(tables, BUSINESS_DATE), capsys).splitlines()
    assert (
        sum(
            line.startswith("PartitionFilters") and str(BUSINESS_DATE) in line
            for line in plan_lines
        )
        == 3
    )
    read_schemas = " ".join(
        line for line in plan_lines if line.startswith("ReadSchema")
    )
    assert [
        column
        for column in ("remarks", "recorded_at", "first_name")
        if column in read_schemas
    ] == []
