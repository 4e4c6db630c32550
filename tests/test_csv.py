"""Tests for CSV export round trips and rejection of malformed upload lines.

The malformed lines in this file are synthetic test data.
"""

import csv
from datetime import date

import pytest

from lastleg.plans.export import export_latest_ratings
from lastleg.session import create_literal_df
from lastleg.sources.history import create_scratch_history
from lastleg.sources.schemas import RATINGS_SCHEMA, SCHEMAS
from lastleg.sql_definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.fleet import day


def make_uploads_df(spark, *files):
    """Build a DataFrame of numbered lines from (file_id, data lines) pairs, prepending a header to each file."""
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["rating_uploads"])


def test_export_overwrites_previous_export_and_round_trips(fleet, tmp_path):
    fleet.stored(999, day(-9))
    export_latest_ratings(fleet.tables.rating_history, str(tmp_path))
    fleet.rows["rating_history"].clear()
    cities = [
        " A ",
        "A,B",
        'O"RV',
        '"',
        '""',
        "ZÏRN",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        'a\\"b',
    ]
    cities += ["", " ", "null", "#1", "\t"]
    for rider_id, city in enumerate(cities):
        fleet.stored(rider_id, city=city, score=-0.05)
    assert_same_rows(
        export_latest_ratings(fleet.tables.rating_history, str(tmp_path)),
        fleet.tables.rating_history,
    )

    parsed_cities = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == RATINGS_SCHEMA.names
        parsed_cities += [row[2] for row in rows]
    assert sorted(parsed_cities) == sorted(cities)


def test_export_contains_latest_row_per_rider(messy, tmp_path):
    expected = run_sql(
        load_sql_definition("newest_stored_ratings"), messy.write(tmp_path / "tables")
    )
    assert_same_rows(
        export_latest_ratings(messy.tables.rating_history, str(tmp_path / "export")),
        expected,
    )


def test_export_does_not_overwrite_unrelated_files(fleet, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_latest_ratings(fleet.tables.rating_history, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_does_not_overwrite_history_table(spark, fleet):
    fleet.stored()
    history = create_scratch_history(spark, fleet.tables.rating_history)
    with pytest.raises(FileExistsError):
        export_latest_ratings(fleet.tables.rating_history, history.path)
