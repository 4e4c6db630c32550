"""End-to-end CLI tests, from history import through export."""

import pytest

from lastleg.cli import main
from lastleg.sources.catalog import trial_catalog_history
from lastleg.sources.csv_files import read_csv
from lastleg.sources.history import DuplicateKeyError
from tests.fleet import (
    BUSINESS_DATE,
    GROCER,
    day,
    collect_sorted_rows,
    make_upload_line,
)


def run(command, **options):
    main(
        [
            command,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def test_history_lifecycle_from_import_to_export(spark, fleet, tmp_path):
    fleet.stored(2, weighted_score=100, count=3)
    fleet.mark(2, BUSINESS_DATE, hours=4)
    fleet.order(2, seller_id=GROCER)
    fleet.mark(2, day(1), status=1)
    source_dir = fleet.write(tmp_path / "tables")
    rules_path = tmp_path / "rules.json"
    history_path = tmp_path / "live" / "rating_history.parquet"
    rules_path.write_text('{"bb_weight": 2}')
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "ratings-1.csv").write_text(
        f"header\n{make_upload_line(rider_id='3', weighted_score='5')}\n"
    )

    run("import-history", source=source_dir, history=history_path)
    run(
        "daily",
        source=source_dir,
        history=history_path,
        output=tmp_path / "daily",
        date=BUSINESS_DATE,
        rules=rules_path,
    )
    run(
        "catch-up",
        source=source_dir,
        history=history_path,
        state=tmp_path / "progress",
        first=day(1),
        last=day(1),
    )
    run(
        "upload",
        landing=landing_dir,
        history=history_path,
        quarantine=tmp_path / "quarantine",
    )
    run("export", history=history_path, output=tmp_path / "export")
    exported_df = read_csv(spark, str(tmp_path / "export"))
    assert collect_sorted_rows(
        exported_df, "rider_id", "date", "weighted_score", "count"
    ) == [(2, day(1), 91, 4), (3, BUSINESS_DATE, 5, None)]

    run(
        "query",
        name="rider_cluster_spells",
        source=history_path.parent,
        output=tmp_path / "spells",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "spells")), "rider_id", "stored_days"
    ) == [(2, 3), (3, 1)]
    with trial_catalog_history(spark) as table:
        run("create-table", table=f"catalog:{table.name}")
        run(
            "publish",
            history=history_path,
            table=f"catalog:{table.name}",
            first=BUSINESS_DATE,
            last=BUSINESS_DATE,
        )
        assert collect_sorted_rows(table.read(), "rider_id", "date") == [
            (2, BUSINESS_DATE),
            (3, BUSINESS_DATE),
        ]
        run("drop-table", table=f"catalog:{table.name}")
        assert not table.exists()


def test_import_history_rejects_duplicate_keys(fleet, tmp_path):
    fleet.stored()
    fleet.stored()
    with pytest.raises(DuplicateKeyError):
        run(
            "import-history",
            source=fleet.write(tmp_path / "tables"),
            history=tmp_path / "history",
        )


def test_named_query_accepts_date_range(spark, fleet, tmp_path):
    for offset in range(3):
        fleet.mark(2, day(offset))
    source_dir = fleet.write(tmp_path / "tables")
    output_dir = tmp_path / "result"
    run(
        "query",
        name="attendance_metrics",
        source=source_dir,
        first=day(1),
        last=day(2),
        output=output_dir,
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir)), "date") == [
        (day(1),),
        (day(2),),
    ]


def test_query_rejects_unsupported_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="takes no day"):
        run("query", name="cluster_leaderboard", source=tmp_path, date=BUSINESS_DATE)
