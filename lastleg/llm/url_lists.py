"""Classify web captures using the blocklists and allowlists in effect at fetch time.

Dated list entries are converted to validity intervals, and an as-of join selects those that contain a capture's
fetch time. Only built-in Spark functions are used. A pattern is a host, which also matches its subdomains, with an
optional path prefix: ``example.com`` or ``example.com/forum``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.corpus import let, staging
from lastleg.operators.joins import lookup_join
from lastleg.sources.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
UNLISTED, INVALID = "unlisted", "invalid"
_ADDRESS_COLUMNS = ["host", "path"]
_LOOKUP_KEYS = [*_ADDRESS_COLUMNS, "day"]


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if the URL has no valid host."""
    authority = F.regexp_extract(_strip_scheme(url), r"^[^/?#]*", 0)
    host = F.regexp_replace(
        F.lower(F.substring_index(authority, "@", -1)), r"\.?(:\d*)?$", ""
    )
    return F.regexp_substr(host, F.lit(r"^([\p{L}\p{N}._-]{1,253}|\[[0-9a-f:.]+\])$"))


def extract_path(url: Column) -> Column:
    """Return the percent-decoded path segments, with empty and dot segments resolved. Case is preserved."""
    path = F.regexp_extract(_strip_scheme(url), r"^[^/?#]*([^?#]*)", 1)
    decoded = let(
        path,
        lambda raw: F.coalesce(
            F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw
        ),
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    return let(
        F.array_remove(F.array_remove(F.split(decoded, "/"), ""), "."),
        resolve_dot_segments,
    )


def _strip_scheme(url: Column) -> Column:
    normalized = F.replace(F.btrim(url, F.lit(" \t\r\n")), F.lit("\\"), F.lit("/"))
    return F.regexp_replace(normalized, r"^([A-Za-z][A-Za-z0-9+.-]*:)?//", "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries (``list_name``, ``pattern``, ``action``, ``effective_on``) to validity intervals.

    Each interval has ``list_name``, ``host``, ``path``, ``action``, ``valid_from`` and ``valid_to``, which is
    exclusive and null for open intervals. An entry is valid until the next entry for the same list and pattern.
    For entries on the same date, precedence is ``block``, then ``allow``, then ``remove``. Entries without a date,
    a valid host or one of these actions are ignored. A null list name is treated as its own list.
    """
    actions = F.lit([REMOVE, ALLOW, BLOCK])
    parsed_entries = entries.select(
        "list_name",
        extract_host(F.col("pattern")).alias("host"),
        F.array_join(extract_path(F.col("pattern")), "/").alias("path"),
        F.col("effective_on").cast("date").alias("valid_from"),
        F.array_position(actions, F.col("action")).cast("int").alias("rank"),
    )
    # Deduplicate to one entry per day, which bounds the size of each pattern's window partition.
    daily_entries = parsed_entries.groupBy(
        "list_name", *_ADDRESS_COLUMNS, "valid_from"
    ).agg(F.max("rank").alias("rank"))
    history_window = Window.partitionBy(*_ADDRESS_COLUMNS, "list_name").orderBy(
        "valid_from"
    )
    return (
        daily_entries.where("rank > 0 AND host IS NOT NULL AND valid_from IS NOT NULL")
        .withColumn("before", F.lag("rank", default=0).over(history_window))
        .where("rank <> before")
        .withColumns(
            {
                "action": F.element_at(actions, F.col("rank")),
                "valid_to": F.lead("valid_from").over(history_window),
            }
        )
        .where(F.col("action") != REMOVE)
        .select("list_name", *_ADDRESS_COLUMNS, "action", "valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the matching validity interval, ``rule``, to each capture (``url``, ``fetched_at``).

    The verdict is ``block``, ``allow``, ``unlisted`` if no entry matches, or ``invalid`` if there is no valid host.
    Precedence is the most specific host, then the longest path, then ``block`` over ``allow``, then the first list
    by name. Captures with a null fetch time are matched against open intervals. Rows are not deduplicated, and
    existing ``verdict`` or ``rule`` columns are overwritten.
    """
    row = (
        F.col("row")
        .withField("verdict", F.col("verdict"))
        .withField("rule", F.col("rule"))
    )
    return _join_verdicts(captures, entries).select(row.alias("row")).select("row.*")


def filter_permitted_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were allowed or unlisted at fetch time, with their columns unchanged."""
    return (
        _join_verdicts(captures, entries)
        .where(F.col("verdict").isin(ALLOW, UNLISTED))
        .select("row.*")
    )


def _join_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match rules once per distinct (host, path, day) key, then join the results back to the captures."""
    with staging(captures.sparkSession, "url-lists") as stage:
        intervals = (
            build_validity_intervals(entries)
            .groupBy(_ADDRESS_COLUMNS)
            .agg(F.collect_list(_rule_struct()).alias("spells"))
        )
        rule_histories = stage(intervals)
        max_path_depth = (
            rule_histories.agg(F.max(F.size(F.split("path", "/")))).first()[0] or 0
        )
        keyed_captures = captures.select(
            F.struct("*").alias("row"),
            extract_host(F.col("url")).alias("host"),
            F.array_join(
                F.slice(extract_path(F.col("url")), 1, max_path_depth), "/"
            ).alias("path"),
            F.coalesce(F.col("fetched_at").cast("date"), F.lit(date.max)).alias("day"),
        )
        matched_rules = materialize(
            _match_rules_as_of(
                stage(keyed_captures.select(_LOOKUP_KEYS).distinct()).dropna(),
                rule_histories,
            )
        )

    joined = lookup_join(
        keyed_captures,
        matched_rules,
        _LOOKUP_KEYS,
        "left",
        spread_by=F.struct("row.url", "row.fetched_at"),
    )
    verdict = F.when(F.col("host").isNull(), INVALID).otherwise(
        F.coalesce("rule.action", F.lit(UNLISTED))
    )
    return joined.withColumn("verdict", verdict)


def _rule_struct() -> Column:
    pattern = F.concat_ws("/", "host", F.nullif(F.col("path"), F.lit(""))).alias(
        "pattern"
    )
    return F.struct("list_name", pattern, "action", "valid_from", "valid_to")


def _match_rules_as_of(lookup_keys: DataFrame, rule_histories: DataFrame) -> DataFrame:
    """As-of join each key's host suffixes and path prefixes to the rules, keeping the highest-precedence active rule."""
    lookup_key = F.col("asked")
    n_segments = F.size(F.array_remove(F.split(lookup_key["path"], "/"), ""))
    candidate_patterns = (
        lookup_keys.select(F.struct(*_LOOKUP_KEYS).alias("asked"))
        .withColumn(
            "labels",
            F.explode(F.sequence(F.lit(1), F.size(F.split(lookup_key["host"], r"\.")))),
        )
        .withColumn("segments", F.explode(F.sequence(F.lit(0), n_segments)))
        .withColumn("host", F.expr("substring_index(asked.host, '.', -labels)"))
        .withColumn("path", F.expr("substring_index(asked.path, '/', segments)"))
    )

    def is_active(interval: Column) -> Column:
        return (interval["valid_from"] <= lookup_key["day"]) & F.coalesce(
            lookup_key["day"] < interval["valid_to"], F.lit(True)
        )

    matched = lookup_join(
        candidate_patterns, rule_histories, _ADDRESS_COLUMNS, spread_by="asked"
    )
    active_rules = matched.select(
        "asked.*",
        "labels",
        "segments",
        F.explode(F.filter("spells", is_active)).alias("rule"),
    )
    precedence = F.struct(
        -F.col("labels"), -F.col("segments"), F.col("rule.action") != BLOCK, "rule"
    )
    return active_rules.groupBy(_LOOKUP_KEYS).agg(
        F.min(precedence)["rule"].alias("rule")
    )
