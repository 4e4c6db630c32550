from datetime import date, datetime, timedelta
from random import Random

from lastleg.llm.url_lists import (
    classify_captures,
    filter_permitted_captures,
    build_validity_intervals,
)
from lastleg.session import create_literal_df
from tests.llm.samples import with_clashing_columns

# All URLs in this file are synthetic test data.
LIST_ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_on date"
)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def make_midnight_timestamp(day_of_month):
    return datetime(2024, 1, day_of_month)


def tables(spark, captures, entries):
    capture_rows = [
        (capture_id, *capture) for capture_id, capture in enumerate(captures)
    ]
    captures_df = create_literal_df(
        spark, capture_rows, "id bigint, url string, fetched_at timestamp_ntz"
    )
    entries_df = create_literal_df(spark, entries, LIST_ENTRIES_SCHEMA)
    return (
        with_clashing_columns(df, "host", "day", "rule", "verdict")
        for df in (captures_df, entries_df)
    )


def collect_verdicts(spark, captures, entries):
    return [
        row.verdict
        for row in classify_captures(*tables(spark, captures, entries))
        .orderBy("id")
        .collect()
    ]


def test_builds_validity_intervals_from_list_entries(spark):
    changes = [
        ("remove", 1),
        ("block", 2),
        ("block", 3),
        ("remove", 5),
        ("allow", 7),
        ("remove", 7),
        ("block", 9),
    ]
    entries = [
        ("spam", "A.example", action, day(day_of_month))
        for action, day_of_month in changes * 2
    ]
    entries += [
        ("spam", "a.example", "typo", day(4)),
        ("spam", "a.example", None, day(4)),
    ]
    entries += [("spam", None, "block", day(1)), ("spam", "b.example", "block", None)]
    intervals_df = build_validity_intervals(
        create_literal_df(spark, entries, LIST_ENTRIES_SCHEMA)
    ).orderBy("valid_from")
    assert intervals_df.select(
        "host", "action", "valid_from", "valid_to"
    ).collect() == [
        ("a.example", "block", day(2), day(5)),
        ("a.example", "allow", day(7), day(9)),
        ("a.example", "block", day(9), None),
    ]


def test_handles_interval_boundaries_obfuscated_urls_and_invalid_rows(spark):
    entries = [
        ("spam", "a.example", "block", day(2)),
        ("spam", "a.example", "remove", day(5)),
        ("spam", "https://a.example/docs/", "allow", day(1)),
        (None, "b.example/x y", "block", day(1)),
    ]
    cases = [
        (
            "http://a.example",
            make_midnight_timestamp(2) - timedelta(microseconds=1),
            "unlisted",
        ),
        ("http://a.example", make_midnight_timestamp(2), "block"),
        ("http://a.example", make_midnight_timestamp(2), "block"),
        ("http://a.example", make_midnight_timestamp(5), "unlisted"),
        ("http://a.example", None, "unlisted"),
        (
            " HTTPS://good.example@WWW.A.Example.:8080?to=/docs",
            make_midnight_timestamp(3),
            "block",
        ),
        ("http://nota.example/a.example", make_midnight_timestamp(3), "unlisted"),
        ("a.example//docs/./page#top", make_midnight_timestamp(3), "allow"),
        ("a.example/docs/../other", make_midnight_timestamp(3), "block"),
        ("a.example/docs2/%zz", make_midnight_timestamp(3), "block"),
        ("http://b.example/x%20y" + "/deep" * 50_000, None, "block"),
        ("http://[::1]:80/", make_midnight_timestamp(3), "unlisted"),
        *(
            (url, make_midnight_timestamp(3), "invalid")
            for url in (None, "", "not a url", "http:///path", "a." * 5000)
        ),
    ]
    captures = [case[:2] for case in cases]
    assert collect_verdicts(spark, captures, entries) == [case[2] for case in cases]
    captures_df, entries_df = tables(spark, captures, entries)
    permitted_df = filter_permitted_captures(captures_df, entries_df)
    assert permitted_df.columns == captures_df.columns and sorted(
        row.id for row in permitted_df.collect()
    ) == [0, 3, 4, 6, 7, 11]


def test_verdicts_match_reference_implementation(spark, no_broadcast):
    rng = Random(7)
    action_precedence = ["remove", "allow", "block"]

    def generate_url_parts():
        return ["example", *rng.choices("ab", k=rng.randint(1, 3))], rng.choices(
            "xy", k=rng.randint(0, 3)
        )

    def format_url(labels, segments):
        return "/".join([".".join(labels[::-1]), *segments])

    changes = [
        (
            rng.choice("pq"),
            generate_url_parts(),
            rng.choice(action_precedence),
            rng.randint(1, 28),
        )
        for _ in range(120)
    ]
    visits = [(generate_url_parts(), rng.randint(1, 28)) for _ in range(300)]

    def compute_expected_verdict(url_parts, fetch_day):
        latest_actions = {}
        for list_name, (labels, segments), action, effective_day in sorted(
            changes, key=lambda row: (row[3], action_precedence.index(row[2]))
        ):
            if effective_day <= fetch_day and (
                url_parts[0][: len(labels)],
                url_parts[1][: len(segments)],
            ) == (labels, segments):
                latest_actions[len(labels), len(segments), list_name] = action
        active_rules = [
            (*key[:2], action)
            for key, action in latest_actions.items()
            if action != "remove"
        ]
        return max(active_rules)[2] if active_rules else "unlisted"

    captures = [
        (format_url(*url_parts), make_midnight_timestamp(fetch_day))
        for url_parts, fetch_day in visits
    ]
    entries = [
        (list_name, format_url(*pattern_parts), action, day(effective_day))
        for list_name, pattern_parts, action, effective_day in changes
    ]
    assert collect_verdicts(spark, captures, entries) == [
        compute_expected_verdict(*visit) for visit in visits
    ]


def test_empty_tables(spark):
    assert collect_verdicts(
        spark, [("a.example/x", make_midnight_timestamp(1))], []
    ) == ["unlisted"]
    assert collect_verdicts(spark, [], [("spam", "a.example", "block", day(1))]) == []
