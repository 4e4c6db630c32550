"""Test each named query against its reference SQL definition."""

import pytest

from lastleg.queries import discover_named_queries
from lastleg.sql_definitions import definition_files, load_sql_definition
from tests.comparison import assert_same_rows, run_sql
from tests.fleet import make_random_fleet
from tests.needed_tables import REQUIRED_TABLES, link_required_tables

QUERIES = {
    name: query
    for name, query in discover_named_queries().items()
    if name in definition_files()
}
CORE_QUERIES = (
    "daily_rating",
    "rating_backfill",
    "order_metrics",
    "calibrate_bb_weight",
    "load_csv",
)


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    fleet = make_random_fleet(spark)
    # Synthetic upload lines: a header, two rows with the same key, a new key and two malformed rows.
    line_suffix = ",0,8.5,1.005,2,0,0,0,2,1.0,0.5,,70,3,61.8,2.3"
    line_prefixes = ("2,2,A,2024-01-29", '2,3,"B,""",2024-01-29', "77,2,C,2024-02-20")
    for line_no, line in enumerate(
        ["header", *(prefix + line_suffix for prefix in line_prefixes), None, "2,2"],
        start=1,
    ):
        fleet.add("rating_uploads", file_id=1, line_no=line_no, line=line)
    return fleet.write(tmp_path_factory.mktemp("messy"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_messy_data_with_only_required_tables(
    spark, messy_dir, tmp_path, name
):
    expected = run_sql(load_sql_definition(name), messy_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES[name](spark, link_required_tables(name, messy_dir, tmp_path)), expected
    )


@pytest.mark.parametrize("name", sorted(REQUIRED_TABLES.keys() - QUERIES.keys()))
def test_query_without_sql_definition_runs_with_only_required_tables(
    spark, messy_dir, tmp_path, name
):
    discover_named_queries()[name](
        spark, link_required_tables(name, messy_dir, tmp_path)
    ).collect()


@pytest.mark.parametrize("name", CORE_QUERIES)
def test_query_matches_sql_on_sample_data_without_broadcast(
    spark, data_root, no_broadcast, name
):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(load_sql_definition(name), data_dir)
    )
