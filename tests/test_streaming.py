"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and failures."""

import os
from datetime import datetime
from functools import partial
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lastleg import Tables
from lastleg.defaults import REPORTING_PERIOD
from lastleg.sources.history import ParquetHistory, create_scratch_history
from lastleg.sql_definitions import load_sql_definition
from lastleg.streaming import ticket_match
from lastleg.streaming.accounts import RiderDimensionStream
from lastleg.streaming.lateness import ClusterLatenessStream
from lastleg.streaming.metrics import AttendanceMetricsStream, OrderMetricsStream
from lastleg.streaming.ratings import RatingHistoryStream, RatingStateStream
from lastleg.streaming.sessions import RiderSessionsStream
from lastleg.streaming.ticket_match import TicketOrderMatchStream
from lastleg.streaming.uploads import UploadStream
from tests.comparison import assert_same_rows, run_sql
from tests.counters import counted_rows
from tests.faults import stop_after, unreadable
from tests.fleet import (
    AWAY,
    HOME,
    to_arrow_table,
    at,
    day,
    collect_sorted_rows,
    make_upload_line,
)

JOBS = {
    "order_metrics": OrderMetricsStream,
    "attendance_metrics": AttendanceMetricsStream,
    "rating_backfill": partial(RatingHistoryStream, period=REPORTING_PERIOD),
    "current_rider_states": RatingStateStream,
    "cluster_lateness_windows": ClusterLatenessStream,
    "account_versions": RiderDimensionStream,
    "rider_sessions": RiderSessionsStream,
    "ticket_order_pairs": TicketOrderMatchStream,
}


def ingest_and_run(job, landing, **rows_by_table):
    """Write each table's rows to the landing directory and run the job until all available input is processed."""
    for table in (*job.streamed, *rows_by_table):
        (landing / table).mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            to_arrow_table(table, rows), landing / table / f"{uuid4().hex}.parquet"
        )
    job.watch(str(landing)).awaitTermination()


@pytest.mark.parametrize("definition", JOBS)
def test_stream_matches_batch_result_with_out_of_order_events_and_replay(
    spark, messy, tmp_path, configure, definition
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    tables_dir = messy.write(tmp_path / "tables")
    landing = tmp_path / "landing"

    def create_job():
        return JOBS[definition](
            Tables.from_parquet(spark, tables_dir), str(tmp_path / "job")
        )

    job = create_job()
    rows_by_table = {
        table: Random(0).sample(messy.rows[table], len(messy.rows[table]))
        for table in job.streamed
    }
    if "rating_history" in rows_by_table:
        rows_by_table["rating_history"].sort(key=lambda row: row["date"])

    ingest_and_run(
        job,
        landing,
        **{
            table: events[len(events) // 2 :: -1]
            for table, events in rows_by_table.items()
        },
    )
    with stop_after(type(job), "update"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        ingest_and_run(
            job,
            landing,
            **{
                table: events[len(events) // 2 + 1 :]
                for table, events in rows_by_table.items()
            },
        )
    ingest_and_run(create_job(), landing)
    assert_same_rows(
        create_job().result(), run_sql(load_sql_definition(definition), tables_dir)
    )


@pytest.mark.parametrize("definition", JOBS)
def test_empty_batch_produces_empty_result(fleet, tmp_path, definition):
    job = JOBS[definition](fleet.tables, str(tmp_path / "job"))
    ingest_and_run(job, tmp_path / "landing", **dict.fromkeys(job.streamed, ()))
    assert job.result().isEmpty()


def test_ingests_file_with_old_modification_time(fleet, tmp_path):
    job = AttendanceMetricsStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    ingest_and_run(job, landing, attendance=[fleet.mark(2)])
    old_file = landing / "attendance" / "old.parquet"
    pq.write_table(to_arrow_table("attendance", [fleet.mark(3)]), old_file)
    os.utime(old_file, (10**9, 10**9))
    ingest_and_run(job, landing)
    assert collect_sorted_rows(job.result(), "rider_id") == [(2,), (3,)]


def test_late_row_does_not_rewrite_history_when_ratings_are_unchanged(fleet, tmp_path):
    job = JOBS["rating_backfill"](fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    ingest_and_run(
        job, landing, attendance=[fleet.mark(2, day(offset)) for offset in range(3)]
    )
    files_before = set(job.result().inputFiles())
    ingest_and_run(job, landing, attendance=[fleet.mark(2, day(0))])
    assert len(files_before) == 3 and set(job.result().inputFiles()) == files_before


def test_attendance_and_tickets_share_one_scan_of_batch_with_nulls_and_duplicates(
    spark, fleet, tmp_path
):
    job = JOBS["rating_backfill"](fleet.tables, str(tmp_path / "job"))
    orders = [
        fleet.order(None),
        *(fleet.order(rider_id) for rider_id in range(2, 10) for _ in range(100)),
    ]
    attendance = [*[fleet.mark(2)] * 2, fleet.mark(None), fleet.mark(3, None)]
    tickets = [
        *[fleet.ticket(2)] * 2,
        fleet.ticket(None),
        fleet.ticket(2, None),
        fleet.ticket(2, category=None),
    ]
    with counted_rows(spark) as row_counts:
        ingest_and_run(
            job,
            tmp_path / "landing",
            deliveries=orders,
            attendance=attendance,
            tickets=tickets,
        )
    assert collect_sorted_rows(
        job.result(), "rider_id", "other_orders", "tickets_count"
    ) == [(2, 100, 2)]
    assert row_counts["read"] < 2.5 * len(orders)


def test_late_order_merges_sessions_across_midnight(fleet, tmp_path):
    job = RiderSessionsStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    long_session_times = [
        at(f"{hour:02}:00", offset) for offset in (1, 2, 3) for hour in range(1, 24, 2)
    ]
    ingest_and_run(
        job,
        landing,
        deliveries=[
            fleet.order(2, start)
            for start in (at("18:59:59.999999"), at("21:00"), *long_session_times)
        ],
    )
    assert job.result().count() == 3
    ingest_and_run(job, landing, deliveries=[fleet.order(2, at("23:00"), minutes=None)])
    assert collect_sorted_rows(job.result()) == [
        (2, at("18:59:59.999999"), at("18:59:59.999999"), 1, 1),
        (2, at("21:00"), at("23:00", 3), 38, 37),
    ]


@pytest.mark.parametrize("make_job", [RiderSessionsStream, TicketOrderMatchStream])
def test_stream_handles_sentinel_timestamps(fleet, tmp_path, make_job):
    job = make_job(fleet.tables, str(tmp_path / "job"))
    sentinel_times = (datetime.min, datetime.max)
    orders = [fleet.order(start=time, minutes=0) for time in sentinel_times]
    ingest_and_run(
        job,
        tmp_path / "landing",
        deliveries=orders,
        tickets=[fleet.ticket(raised=time) for time in sentinel_times],
    )
    assert job.result().count() == 2


def test_backdated_changes_split_scd2_versions_and_corrections_merge_them(
    fleet, tmp_path
):
    job = RiderDimensionStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    opened_at = at("09:00", -200)
    moved_at = at("09:00", -100)
    returned_at = at("09:00")
    first_batch = [
        fleet.change(2, opened_at),
        fleet.change(2, returned_at),
        fleet.change(3, returned_at, None, None),
    ]
    ingest_and_run(job, landing, rider_changes=first_batch)
    merged_versions = [
        (2, opened_at, None, HOME, 1),
        (3, returned_at, None, None, None),
    ]
    assert collect_sorted_rows(job.result()) == merged_versions
    ingest_and_run(job, landing, rider_changes=[fleet.change(2, moved_at, AWAY)])
    split_versions = [
        (2, opened_at, moved_at, HOME, 1),
        (2, moved_at, returned_at, AWAY, 1),
        (2, returned_at, None, HOME, 1),
    ]
    assert collect_sorted_rows(job.result()) == [*split_versions, merged_versions[1]]
    ingest_and_run(job, landing, rider_changes=[fleet.change(2, moved_at, HOME)])
    assert collect_sorted_rows(job.result()) == merged_versions


def test_single_rider_batch_reads_only_affected_bucket(fleet, tmp_path):
    job_dir = tmp_path / "job"
    landing = tmp_path / "landing"
    rider_ids = range(2, 40)
    opened_at = at("09:00", -200)
    moved_at = at("09:00")
    job = RiderDimensionStream(fleet.tables, str(job_dir), buckets=6)
    ingest_and_run(
        job,
        landing,
        rider_changes=[fleet.change(rider_id, opened_at) for rider_id in rider_ids],
    )
    files = job_dir.glob("*/bucket=*/**/*.parquet")
    other_bucket_files = [
        file for file in files if 2 not in pq.read_table(file)["rider_id"].to_pylist()
    ]
    assert len(other_bucket_files) == 2 * 5

    restarted_job = RiderDimensionStream(fleet.tables, str(job_dir), buckets=50)
    with unreadable(other_bucket_files):
        ingest_and_run(
            restarted_job,
            landing,
            rider_changes=[
                fleet.change(2, moved_at, AWAY),
                fleet.change(None, moved_at),
            ],
        )
    unchanged_versions = [
        (rider_id, opened_at, None, HOME, 1) for rider_id in rider_ids[1:]
    ]
    assert collect_sorted_rows(restarted_job.result()) == [
        (2, opened_at, moved_at, HOME, 1),
        (2, moved_at, None, AWAY, 1),
        *unchanged_versions,
    ]

    version_files = set(job_dir.glob("versions/**/*.parquet"))
    ingest_and_run(restarted_job, landing, rider_changes=[fleet.change(3, moved_at)])
    assert set(job_dir.glob("versions/**/*.parquet")) == version_files


def test_incremental_join_computes_only_new_pairs(fleet, tmp_path, monkeypatch):
    job = TicketOrderMatchStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    first_batch = {
        "deliveries": [fleet.order() for _ in range(5)],
        "tickets": [fleet.ticket(raised=at("13:00"))] * 4,
    }
    ingest_and_run(job, landing, **first_batch)
    join_results = []
    original_match = ticket_match.match_tickets
    monkeypatch.setattr(
        ticket_match,
        "match_tickets",
        lambda *args: join_results.append(original_match(*args)) or join_results[-1],
    )
    ingest_and_run(
        job,
        landing,
        deliveries=[fleet.order()],
        tickets=[fleet.ticket(raised=at("13:30"))],
    )
    assert [pairs_df.count() for pairs_df in join_results] == [
        6,
        4,
    ] and job.result().count() == 30


def test_orders_without_candidate_tickets_are_stored_but_not_joined(
    spark, fleet, tmp_path, no_broadcast
):
    job = TicketOrderMatchStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    ingest_and_run(job, landing, tickets=[fleet.ticket(raised=at("13:00"))])
    orders = [fleet.order(), *(fleet.order(start=at("12:00", 5)) for _ in range(1000))]
    with counted_rows(spark) as row_counts:
        ingest_and_run(job, landing, deliveries=orders)
    assert row_counts["read"] < 3.5 * len(orders) and job.result().count() == 1


def test_late_orders_match_tickets_across_midnight_with_nulls_and_duplicates(
    fleet, tmp_path
):
    job = TicketOrderMatchStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    ticket = fleet.ticket(raised=at("00:30", 1))
    order = fleet.order(start=at("23:00"))
    ingest_and_run(
        job,
        landing,
        tickets=[
            ticket,
            ticket,
            fleet.ticket(raised=None),
            fleet.ticket(None, at("00:30", 1)),
        ],
    )
    ingest_and_run(
        job,
        landing,
        deliveries=[fleet.order(minutes=None), fleet.order(None, at("23:00"))],
    )
    assert job.result().isEmpty()
    ingest_and_run(job, landing, deliveries=[order, order])
    assert (
        collect_sorted_rows(job.result(), "rider_id", "order_id")
        == [(2, order["id"])] * 4
    )


def test_duplicate_score_is_applied_only_once(fleet, tmp_path):
    job = RatingStateStream(fleet.tables, str(tmp_path / "job"))
    landing = tmp_path / "landing"
    scores = [
        fleet.stored(2, day(offset), score=score)
        for offset, score in enumerate([100, 60, 80])
    ]
    inactive_rider_score = fleet.stored(3, day(1), score=40)
    ingest_and_run(job, landing, rating_history=[*scores[:2], inactive_rider_score])
    ingest_and_run(
        job, landing, rating_history=[*scores, scores[2], inactive_rider_score]
    )
    assert collect_sorted_rows(job.result()) == [
        (2, day(2), 70, 2, 2.4, 3, 0),
        (3, day(1), 40, 0, 1.7, 1, 0),
    ]


def test_late_or_duplicate_upload_does_not_overwrite_newer_upload(
    spark, fleet, tmp_path
):
    fleet.stored(9, day(0), score=9)
    history = create_scratch_history(spark, fleet.tables.rating_history)
    landing = tmp_path / "landing"
    job = UploadStream(spark, history, str(tmp_path / "job"))
    landing.mkdir()

    def ingest_upload(filename, *lines):
        (landing / filename).write_text("\n".join(["header", *lines]))
        job.watch(str(landing)).awaitTermination()

    # "oops" is a deliberately malformed line.
    late_lines = (
        make_upload_line(score="1"),
        make_upload_line(rider_id="3", score="1"),
        "oops",
    )
    with stop_after(ParquetHistory, "upsert"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        ingest_upload("ratings-10.csv", make_upload_line(score="10"))
    ingest_upload("ratings-9.csv", *late_lines)
    ingest_upload("resent-9.csv", *late_lines)
    assert collect_sorted_rows(history.read(), "rider_id", "score") == [
        (2, 10),
        (3, 1),
        (9, 9),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(job.quarantine), "file_id", "line_no", "line"
    ) == [(9, 4, "oops")]


def test_deduplicates_uploads_within_a_batch(spark, tmp_path):
    history = create_scratch_history(spark)
    landing = tmp_path / "landing"
    for sender in ("north", "south"):
        (landing / sender).mkdir(parents=True)
        # "oops" is a deliberately malformed line.
        (landing / sender / "ratings-1.csv").write_text(
            f"header\n{make_upload_line(score='1')}\noops\n"
        )
    job = UploadStream(spark, history, str(tmp_path / "job"))
    job.watch(str(landing)).awaitTermination()
    assert collect_sorted_rows(history.read(), "rider_id", "score") == [(2, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(job.quarantine), "file_id", "line_no", "line"
    ) == [(1, 3, "oops")]


def test_late_upload_does_not_overwrite_newer_uploads_sharing_a_file_id(
    spark, tmp_path
):
    history = create_scratch_history(spark)
    landing = tmp_path / "landing"
    landing.mkdir()
    for filename, score, rider_ids in [
        ("north-5.csv", "5", "2"),
        ("south-5.csv", "5", "3"),
        ("old-4.csv", "4", "234"),
    ]:
        lines = [
            make_upload_line(rider_id=rider_id, score=score) for rider_id in rider_ids
        ]
        (landing / filename).write_text("\n".join(["header", *lines]))
        UploadStream(spark, history, str(tmp_path / "job")).watch(
            str(landing)
        ).awaitTermination()
    assert collect_sorted_rows(history.read(), "rider_id", "score") == [
        (2, 5),
        (3, 5),
        (4, 4),
    ]
