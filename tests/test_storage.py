"""Tests for the Parquet, catalog and database rating history stores, and for source snapshots."""

from contextlib import suppress
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lastleg import DEFAULT_RULES, Period, Tables
from lastleg.operators.scores import score_days
from lastleg.plans.daily import run_daily
from lastleg.plans.snapshot import (
    audit_snapshot,
    reload_day,
    sync_snapshot,
    take_snapshot,
)
from lastleg.plans.validation import ValidationError, run_validation
from lastleg.session import create_literal_df
from lastleg.sources.catalog import trial_catalog_history
from lastleg.sources.database import Database, DatabaseHistory
from lastleg.sources.day_table import DatePartitionedTable, IncompleteCommitError
from lastleg.sources.files import Folder
from lastleg.sources.history import (
    ParquetHistory,
    DuplicateKeyError,
    from_storage_types,
    to_storage_types,
    create_scratch_history,
)
from lastleg.sources.schemas import (
    DATE,
    INT,
    RATINGS_SCHEMA,
    SOURCE_SCHEMAS,
    build_schema,
)
from lastleg.sources.scratch import materialized, get_checkpoint_dir
from tests.comparison import assert_same_rows
from tests.counters import counted_rows
from tests.faults import Stop, stop_after, stop_in, unreadable
from tests.fleet import BUSINESS_DATE, Fleet, at, day, collect_sorted_rows

COUNTS_SCHEMA = build_schema(date=DATE, n=INT)


def ratings(spark, *rows):
    """Build a rating history DataFrame from (rider ID, day offset, score) tuples."""
    fleet = Fleet(spark)
    for rider_id, offset, score in rows:
        fleet.stored(rider_id, day(offset), score=score)
    return fleet.tables.rating_history


@pytest.fixture
def database(spark):
    """Create an in-memory database using Spark's bundled Derby, with dummy credentials."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark,
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        "tester",
        "not-a-secret",
        connections=3,
    )


@pytest.fixture(params=["parquet", "database"])
def history(request, spark):
    if request.param == "parquet":
        return create_scratch_history(spark)
    db_history = DatabaseHistory(request.getfixturevalue("database"))
    db_history.create()
    return db_history


def test_upsert_replaces_matching_rows_inserts_new_rows_and_preserves_others(
    spark, history
):
    assert history.read().isEmpty()
    history.upsert(
        ratings(spark, (2, -2, 10), (2, -1, 20), (3, -1, 30), (-(2**62), -1, 1))
    )
    for _ in range(2):
        history.upsert(ratings(spark, (3, -1, None), (2**62, 0, 40)))
    assert_same_rows(
        history.read(),
        ratings(
            spark,
            (2, -2, 10),
            (2, -1, 20),
            (3, -1, None),
            (-(2**62), -1, 1),
            (2**62, 0, 40),
        ),
    )
    assert collect_sorted_rows(history.read(Period.of(BUSINESS_DATE)), "rider_id") == [
        (2**62,)
    ]


def test_upsert_with_invalid_row_writes_nothing(spark, history):
    history.upsert(ratings(spark, (2, 0, 10)))
    null_city_df = ratings(spark, (2, 0, 20), (3, 0, 30)).withColumn(
        "city", F.when(F.col("rider_id") == 2, "VELM")
    )
    with pytest.raises(Exception, match="lacks its city"):
        history.upsert(null_city_df)
    assert_same_rows(history.read(), ratings(spark, (2, 0, 10)))


def test_upsert_does_not_rewrite_other_date_partitions(spark):
    history = create_scratch_history(spark, ratings(spark, (2, -1, 10), (2, 0, 20)))
    files_before = history.read(Period.of(day(-1))).inputFiles()
    history.upsert(ratings(spark, (3, 0, 30)))
    with pytest.raises(Exception, match="outside the dates"):
        history.upsert(ratings(spark, (3, -1, 30)), [BUSINESS_DATE])
    assert history.read(Period.of(day(-1))).inputFiles() == files_before


def test_upsert_rewrites_only_changed_partitions(spark):
    history = create_scratch_history(
        spark, ratings(spark, (2, -1, None), (2, 0, 20), (3, 0, 30))
    )
    files_before = set(history.read().inputFiles())
    history.upsert(ratings(spark, (2, -1, None), (2, 0, 20)))
    assert set(history.read().inputFiles()) == files_before
    history.upsert(ratings(spark, (2, -1, None), (2, 0, 21)))
    assert [
        f"date={BUSINESS_DATE}" in uri
        for uri in set(history.read().inputFiles()) - files_before
    ] == [True]
    assert collect_sorted_rows(history.read(), "score") == [(21,), (30,), (None,)]


def test_report_read_raises_on_incomplete_commit_without_modifying_files(
    spark, tmp_path
):
    history = ParquetHistory(spark, str(tmp_path / "rating_history.parquet"))
    history.upsert(ratings(spark, (2, -1, 10), (2, 0, 20)))
    updates_df = ratings(spark, (2, -1, 11), (2, 0, 21), (2, 1, 31))
    with stop_after(DatePartitionedTable, "swap_in"), pytest.raises(Stop):
        history.upsert(updates_df)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(IncompleteCommitError, match="unfinished"):
        Tables.from_parquet(spark, str(tmp_path)).open("rating_history")
    assert set(tmp_path.rglob("*")) == files_before
    history.upsert(updates_df)
    assert_same_rows(
        Tables.from_parquet(spark, str(tmp_path)).rating_history, updates_df
    )


def test_history_read_rejects_unpartitioned_data(spark, fleet, tmp_path):
    with pytest.raises(ValueError, match="not partitioned"):
        ParquetHistory(spark, f"{fleet.write(tmp_path)}/rating_history.parquet").read(
            Period.of(BUSINESS_DATE)
        )


def test_to_storage_types_rounds_half_away_from_zero(spark):
    half_values = {"total_hours": F.lit(8.5), "n_order_count": F.lit(-2.5)}
    stored_df = to_storage_types(
        from_storage_types(ratings(spark, (2, 0, 999.9))).withColumns(half_values)
    )
    assert collect_sorted_rows(
        stored_df, "total_hours", "n_order_count", "score", "rating"
    ) == [(9, -3, 999.9, None)]


@pytest.mark.parametrize("stop", [stop_in, stop_after])
@pytest.mark.parametrize("step", [(DatePartitionedTable, "swap_in"), (Folder, "move")])
def test_merge_applies_exactly_once_after_failure_at_any_step(
    spark, tmp_path, stop, step
):
    def increment_count(change_id):
        increment_df = create_literal_df(spark, [(BUSINESS_DATE, 1)], COUNTS_SCHEMA)
        total = F.sum("n").cast("int").alias("n")
        table.merge(
            increment_df,
            lambda stored_df, new_df: stored_df.union(new_df)
            .groupBy("date")
            .agg(total),
            change_id,
        )

    table = DatePartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    increment_count("first")
    with stop(*step), suppress(Stop):
        increment_count("second")
    increment_count("second")
    increment_count("first")
    assert collect_sorted_rows(table.read()) == [(BUSINESS_DATE, 2)]
    increment_count("third")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)), "date", "n")
        == [(BUSINESS_DATE, 3)]
    )


def test_rewrite_can_clear_a_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.rewrite(
        create_literal_df(spark, [(day(0), 1), (day(1), 2), (day(2), 3)], COUNTS_SCHEMA)
    )
    table.rewrite(
        create_literal_df(spark, [(day(1), 9)], COUNTS_SCHEMA), clear=[day(0), day(1)]
    )
    assert collect_sorted_rows(table.read()) == [(day(1), 9), (day(2), 3)]


def test_database_upsert_deduplicates_rows_staged_by_task_retry(
    spark, database, monkeypatch
):
    history = DatabaseHistory(database)
    original_append = Database.append
    history.create()
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, df, table: original_append(self, df.union(df), table),
    )
    history.upsert(ratings(spark, (2, 0, 10)))
    assert_same_rows(history.read(), ratings(spark, (2, 0, 10)))


def test_failed_database_upsert_rolls_back(spark, database):
    history = DatabaseHistory(database)
    history.create()
    history.upsert(ratings(spark, (2, 0, 10)))
    with pytest.raises(Exception, match="duplicate key"):
        history.upsert(ratings(spark, (2, 0, 20), (2, 0, 30)))
    assert_same_rows(history.read(), ratings(spark, (2, 0, 10)))
    assert "not-a-secret" not in repr(database)


def test_daily_job_on_database_matches_parquet_result(spark, messy, database, tmp_path):
    tables = messy.tables
    db_history = DatabaseHistory(database)
    parquet_history = create_scratch_history(spark, tables.rating_history)
    db_history.create()
    db_history.upsert(tables.rating_history)
    database.append(tables.deliveries, "order_book")
    db_tables = tables.replace(
        deliveries=database.tables(deliveries="order_book").deliveries
    )
    assert_same_rows(db_tables.deliveries, tables.deliveries)
    run_daily(db_tables, db_history, BUSINESS_DATE, str(tmp_path))
    run_daily(tables, parquet_history, BUSINESS_DATE, str(tmp_path))
    assert_same_rows(db_history.read(), parquet_history.read())


def test_single_day_jdbc_read_is_partitioned_evenly_across_connections(fleet, database):
    for i in range(300):
        fleet.order(start=at("12:00", i // 30 - 9))
        fleet.mark(on=day(i // 30 - 9))
    for name in ("deliveries", "attendance"):
        database.append(fleet.tables[name], name)
        partition_counts_df = (
            database.tables()
            .during(BUSINESS_DATE)[name]
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            collect_sorted_rows(partition_counts_df, "count")
            == [(pytest.approx(10, abs=1),)] * 3
        )


def test_catalog_table_enforces_schema_and_unique_keys(spark):
    with trial_catalog_history(spark) as table:
        table.create()
        table.insert(ratings(spark, (2, 0, 10)))
        with pytest.raises(AnalysisException):
            table.create()
        for duplicate_key_df in (
            ratings(spark, (2, 0, 20), (3, 0, 20)),
            ratings(spark, (4, 1, 20), (4, 1, 30)),
        ):
            with pytest.raises(DuplicateKeyError):
                table.insert(duplicate_key_df)
        with pytest.raises(Exception, match="lacks its cluster_id"):
            table.insert(
                ratings(spark, (5, 0, 20)).withColumn(
                    "cluster_id", F.lit(None).cast("long")
                )
            )
        assert table.read().schema == RATINGS_SCHEMA
        catalog_tables = Tables.from_catalog(spark, table.name.partition(".")[0])
        assert_same_rows(catalog_tables.rating_history, ratings(spark, (2, 0, 10)))
        files = [Path(uri.removeprefix("file:")) for uri in table.read().inputFiles()]
        assert all(map(Path.exists, files))
        table.drop()
        assert not table.exists() and not any(map(Path.exists, files))


def test_snapshot_supports_scoring_and_single_day_reload(spark, fleet, tmp_path):
    for offset in (-1, 0):
        fleet.order(2, at("23:59:59.999999", offset))
        fleet.mark(2, day(offset))
    fleet.order(scheduled_time=None)
    snapshot_dir = str(tmp_path)
    take_snapshot(fleet.tables, snapshot_dir)
    take_snapshot(fleet.tables, snapshot_dir)

    fleet.order(2, at("00:00"))
    fleet.rows["rider_profiles"][0]["city"] = "MOVED"
    fleet.rows["attendance"].pop()
    expected = fleet.tables
    fleet.order(2, at("12:00", -1))
    reload_day(fleet.tables, snapshot_dir, BUSINESS_DATE)

    snapshot = Tables.from_parquet(spark, snapshot_dir)
    assert_same_rows(snapshot.deliveries, expected.deliveries)
    assert_same_rows(
        score_days(snapshot, DEFAULT_RULES), score_days(expected, DEFAULT_RULES)
    )
    audit_df = audit_snapshot(spark, snapshot_dir).where(
        F.col("table_name").isin("deliveries", "attendance", "tickets")
    )
    assert collect_sorted_rows(audit_df) == [
        ("attendance", day(-1), 1, 1),
        ("deliveries", day(-1), 1, 1),
        ("deliveries", BUSINESS_DATE, 2, 2),
        ("deliveries", None, 1, 2),
    ]


def test_incremental_sync_keeps_snapshot_consistent_with_source(spark, fleet, tmp_path):
    def sync(until):
        sync_snapshot(fleet.tables, str(tmp_path), until)

    def list_unaffected_partition_files():
        return set(tmp_path.glob(f"deliveries.parquet/event_day={day(-2)}/*"))

    fleet.order(2, at("12:00", -2), recorded_at=at("13:00", -2))
    fleet.mark(2, day(-9), recorded_at=at("20:00", -9))
    ticket = fleet.ticket(2, at("12:00", -9), recorded_at=at("02:30"))
    sync(at("03:00"))
    files_before = list_unaffected_partition_files()

    fleet.rider(50)
    fleet.mark(50, recorded_at=at("03:00"))
    fleet.order(
        50,
        seller_id=fleet.add("sellers", outlet_name="Newcomer")["id"],
        recorded_at=at("13:00"),
    )
    fleet.order(2, at("12:00", -9), recorded_at=at("14:00"))
    fleet.order(scheduled_time=None)
    fleet.add("tickets", **ticket)
    source = fleet.tables
    fleet.order(recorded_at=at("03:00", 1))
    with stop_in(Folder, "touch"), pytest.raises(Stop):
        sync(at("03:00", 1))
    sync(at("03:00", 1))

    snapshot = Tables.from_parquet(spark, str(tmp_path))
    for name in SOURCE_SCHEMAS:
        assert_same_rows(snapshot[name], source[name])
    assert collect_sorted_rows(
        score_days(snapshot, DEFAULT_RULES), "rider_id", "n_order_count"
    ) == [(2, 1), (50, 1)]
    assert files_before and list_unaffected_partition_files() == files_before


def test_sync_does_not_read_unaffected_partitions(spark, fleet, tmp_path):
    for offset in range(-6, -1):
        fleet.order(2, at("12:00", offset), recorded_at=at("13:00", offset))
        fleet.ticket(2, at("12:00", offset), recorded_at=None)
    fleet.order(scheduled_time=None, recorded_at=at("02:30"))
    sync_snapshot(fleet.tables, str(tmp_path), at("03:00"))

    fleet.order(3, at("18:00", -6), recorded_at=at("14:00"))
    fleet.ticket(2, at("12:00", -6), recorded_at=None)
    unaffected_files = [
        file
        for offset in range(-5, -1)
        for file in tmp_path.glob(f"*/event_day={day(offset)}/*.parquet")
    ]
    assert len(unaffected_files) == 8
    with unreadable(unaffected_files):
        sync_snapshot(fleet.tables, str(tmp_path), at("03:00", 1))
    with unreadable(tmp_path.glob("*/event_day=*/*.parquet")):
        sync_snapshot(fleet.tables, str(tmp_path), at("03:00", 2))
    for name in ("deliveries", "tickets"):
        assert_same_rows(
            Tables.from_parquet(spark, str(tmp_path))[name], fleet.tables[name]
        )


def test_sync_rereads_and_shuffles_new_events_only_once(spark, fleet, tmp_path):
    fleet.order(start=at("01:00"), recorded_at=at("02:30"))
    orders = [fleet.order(recorded_at=at("13:00")) for _ in range(100_000)]
    source = Tables.from_parquet(spark, fleet.write(tmp_path / "source"))
    snapshot_dir = str(tmp_path / "snapshot")
    sync_snapshot(source, snapshot_dir, at("03:00"))
    with counted_rows(spark) as row_counts:
        sync_snapshot(source, snapshot_dir, at("03:00", 1))
    assert len(orders) < row_counts["read"] < 2.5 * len(orders) and row_counts[
        "shuffled"
    ] < 1.5 * len(orders)
    assert (
        Tables.from_parquet(spark, snapshot_dir).deliveries.count() == len(orders) + 1
    )


def test_repeated_syncs_preserve_duplicates_and_null_or_sentinel_timestamps(
    spark, fleet, tmp_path
):
    def add_tickets(*recorded_times):
        for raised_at in (None, datetime.min, datetime.max, at("01:00")):
            for recorded_at in recorded_times * 2:
                fleet.ticket(None, raised_at, recorded_at=recorded_at)

    def sync_and_verify(until):
        sync_snapshot(fleet.tables, str(tmp_path), until)
        assert_same_rows(
            Tables.from_parquet(spark, str(tmp_path)).tickets, fleet.tables.tickets
        )

    add_tickets(None, at("02:30"))
    sync_and_verify(at("03:00"))
    add_tickets(at("02:30"), at("03:00"))
    sync_and_verify(None)
    add_tickets(None, at("03:00"))
    sync_and_verify(at("03:00", 1))
    sync_and_verify(at("03:00", 1))


def test_validation_quarantines_row_once_per_failed_check(spark, fleet, tmp_path):
    fleet.order()
    invalid_order_id = fleet.order(99, minutes=-1, seller_id=None)["id"]
    assert (
        run_validation(fleet.tables, str(tmp_path), strict=True)
        .where("NOT passed")
        .count()
        == 3
    )
    fleet.mark()
    duplicate_id = fleet.mark()["id"]
    with pytest.raises(ValidationError, match="attendance"):
        run_validation(fleet.tables, str(tmp_path), strict=True)

    def read_quarantined_rows(table):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{table}_offending.parquet"),
            "id",
            "check_name",
        )

    failed_checks = ("negative_duration", "null_seller_id", "unknown_rider_id")
    assert read_quarantined_rows("deliveries") == [
        (invalid_order_id, check) for check in failed_checks
    ]
    assert read_quarantined_rows("attendance") == [(duplicate_id, "repeated_key")]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark.range(1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
