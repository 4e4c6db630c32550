"""Tests for rider data erasure and storage audits of superseded rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lastleg import Tables
from lastleg.cli import main
from lastleg.plans.erasure import select_closed_riders, run_erasure
from lastleg.plans.space import audit_space, history_space
from lastleg.sources.day_table import DatePartitionedTable, IncompleteCommitError
from lastleg.sources.files import Folder
from lastleg.sources.history import ParquetHistory
from tests.faults import Stop, stop_after, stop_in
from tests.fleet import BUSINESS_DATE, at, day, collect_sorted_rows, make_upload_line


def test_erasure_removes_closed_riders_from_all_output_files(spark, fleet, tmp_path):
    # Riders 20 and 21 have closed their accounts. Rider 21 shares a profile with rider 2.
    fleet.rider(1, status=0)
    fleet.rider(20, status=0)
    fleet.add("riders", id=21, rider_id=102, status=0)
    for rider_id in (1, 2, 20, 21, 99):
        fleet.order(rider_id)
        fleet.mark(rider_id, None)
        fleet.add("tickets", **fleet.ticket(rider_id))
        fleet.change(rider_id, at("09:00"))
        fleet.stored(rider_id, score=1)
    fleet.ticket(None)
    source_dir = fleet.write(tmp_path / "old")
    target_dir = str(tmp_path / "new")

    def move_riders_table_only(move, folder, name, new_name):
        if new_name == "riders.parquet":
            move(folder, name, new_name)

    with stop_in(Folder, "move", move_riders_table_only), pytest.raises(Stop):
        run_erasure(spark, source_dir, select_closed_riders(fleet.tables), target_dir)
    main(["erase", "--source", source_dir, "--output", target_dir])

    output_tables = Tables.from_parquet(spark, target_dir)
    output_files = set(Path(target_dir).rglob("part-*.parquet"))
    assert collect_sorted_rows(output_tables.deliveries, "rider_id") == [
        (1,),
        (2,),
        (99,),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(output_tables.tickets, "rider_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (99,),
        (99,),
        (None,),
    ]
    assert collect_sorted_rows(output_tables.rider_profiles, "id") == [
        (profile_id,) for profile_id in range(101, 110)
    ]
    assert collect_sorted_rows(output_tables.riders, "id") == [
        (rider_id,) for rider_id in range(1, 10)
    ]
    assert collect_sorted_rows(output_tables.sellers) == collect_sorted_rows(
        fleet.tables.sellers
    )
    assert collect_sorted_rows(
        ParquetHistory(spark, f"{target_dir}/rating_history.parquet").read(), "rider_id"
    ) == [(1,), (2,), (99,)]
    assert not any(
        {20, 21} & set(pq.ParquetFile(file).read().to_pydict().get("rider_id", ()))
        for file in output_files
    )
    assert Tables.from_parquet(spark, source_dir).tickets.count() == 11

    run_erasure(spark, source_dir, select_closed_riders(fleet.tables), target_dir)
    assert set(Path(target_dir).rglob("part-*.parquet")) == output_files
    for existing_dir in (target_dir, source_dir):
        with pytest.raises(FileExistsError):
            run_erasure(
                spark,
                source_dir,
                select_closed_riders(fleet.tables).limit(1),
                existing_dir,
            )


def test_upsert_leaves_superseded_rows_only_for_changed_partitions(
    spark, fleet, tmp_path
):
    for rider_id, rating_date in [(2, day(-1)), (2, BUSINESS_DATE), (3, BUSINESS_DATE)]:
        fleet.stored(rider_id, rating_date)
    for line_no, line in enumerate(["header", make_upload_line(rider_id="4")], start=1):
        fleet.add("rating_uploads", file_id=1, line_no=line_no, line=line)
    assert collect_sorted_rows(history_space(spark, fleet.write(tmp_path))) == [
        (day(-1), 1, 0),
        (BUSINESS_DATE, 3, 2),
    ]


def test_incomplete_commit_files_are_not_reported_as_reclaimable(
    spark, fleet, tmp_path, capsys
):
    history = ParquetHistory(spark, str(tmp_path))
    rows = [fleet.stored(2, day(offset)) for offset in (-1, 0)]
    history.upsert(fleet.tables.rating_history)
    for row in rows:
        row["count"] = 1
    with stop_after(DatePartitionedTable, "swap_in"), pytest.raises(Stop):
        history.upsert(fleet.tables.rating_history)
    assert history.table.spent_folders() == []
    with pytest.raises(IncompleteCommitError):
        audit_space(history.table)

    history.table.recover()
    assert collect_sorted_rows(audit_space(history.table)) == [
        (day(-1), 1, 1),
        (BUSINESS_DATE, 1, 1),
    ]
    main(["space", "--history", str(tmp_path)])
    assert capsys.readouterr().out.split()[-2:] == [
        *map(str, sorted(tmp_path.glob("_[rs]*/*")))
    ]
