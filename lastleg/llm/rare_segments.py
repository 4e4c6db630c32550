"""Candidate generation for line matching: index long lines by their rarest segments and find the probing lines.

If a line allows ``k`` edits, all but ``k`` of its segments appear among the windows of any longer matching line
(see ``paragraph_keys``). It is therefore enough to index any ``k + c`` segments and require ``c`` hits:

1. Windows are prefiltered against the segment keys to reduce shuffle volume, then counted by key.
2. A line is pruned if more than ``k`` of its segments are not probed by any other line. For the remaining lines,
   only the rarest segments are indexed, so a common header or footer does not generate candidates.
3. A line with too few rare segments is re-split into a larger number of narrower segments.
4. Lines that share a key are grouped under one of them, the key's pivot. Near duplicates share almost all their
   keys but only a few pivots, so their text is later shuffled a few times rather than once per key.

None of these steps introduces false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import Stage, staging
from lastleg.llm.key_filter import FILTER_KEYS, KeyFilter
from lastleg.llm.paragraph_keys import SegmentIndex, segment_count
from lastleg.llm.segment_join import PLACE, LineMatching
from lastleg.operators.joins import lookup_join
from lastleg.session import configured
from lastleg.sources.scratch import release_broadcasts

# Each pass covers a length range whose segments fit in one filter. At this limit, each filter takes more keys instead.
_MAX_PASSES = 64
_REQUIRED_HITS = 2
# A segment probed by at least _COMMON lines is common. Segments narrower than _NARROWEST almost always are.
_COMMON, _NARROWEST = 64, 5
# Parquet would attempt dictionary encoding for these hashes in every file, only to fall back to plain encoding.
_NO_DICTIONARY_ENCODING_OPTIONS = {"parquet.enable.dictionary#key": "false"}
# Spark probes a small first-level aggregation map for every row. Hash keys fill it immediately and then only miss.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def find_candidate_lines(
    lines: DataFrame, matching: LineMatching, stage: Stage
) -> DataFrame | None:
    """Return the location and ``length`` of each line with a candidate match, or ``None`` if no line is long enough.

    ``indexed`` lists the pivots of the line's indexed segments, rarest first. ``needs`` is the number of those a
    matching line must hit, and ``probed`` lists the pivots of the indexed segments that this line hits.
    """
    pending_lines = lines.where(F.col("length") >= matching.paragraph_chars).withColumn(
        "to_index", F.lit(True)
    )
    width, candidate_dfs = matching.segment_chars, []
    while passes := _plan_passes(pending_lines, matching, width):
        with staging(lines.sparkSession, "segments") as stage_segments, configured(
            lines.sparkSession, _HIGH_CARDINALITY_AGG_CONF
        ):
            windows = {
                index: _probe(index, filter_size, pending_lines, stage_segments)
                for index, filter_size in passes
            }
            with staging(lines.sparkSession, "crowds") as stage_counts:
                pass_counts = (
                    _count_segment_frequencies(index, hits, pending_lines, stage_counts)
                    for index, hits in windows.items()
                )
                segments, key_stats = (
                    reduce(DataFrame.union, dfs)
                    for dfs in zip(*pass_counts, strict=True)
                )
                rarest_segments = stage_segments(
                    _select_rarest_segments(segments, key_stats, matching, width)
                )
            candidate_dfs.append(
                stage(
                    _build_candidate_rows(
                        rarest_segments,
                        reduce(DataFrame.union, windows.values()),
                        stage_segments,
                    )
                )
            )
            if rarest_segments.where("cut_again").isEmpty():
                break
        resplit_lines = (
            candidate_dfs[-1]
            .where("cut_again")
            .groupBy(PLACE)
            .agg(F.max(F.col("needs").isNotNull()).alias("to_index"))
        )
        pending_lines, width = (
            stage(join_line_text(resplit_lines, pending_lines.drop("to_index"), stage)),
            width // 2,
        )
    if not candidate_dfs:
        return None
    by_line = (
        reduce(DataFrame.union, candidate_dfs)
        .where("NOT cut_again")
        .groupBy(*PLACE, "length")
    )
    pivot_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("indexed", "probed")
    )
    return stage(by_line.agg(*pivot_aggs, F.max("needs").alias("needs")))


def join_line_text(df: DataFrame, lines: DataFrame, stage: Stage) -> DataFrame:
    """Join ``df`` to ``lines`` by location, prefiltering so that few unmatched lines are shuffled."""
    key = F.xxhash64(*PLACE).alias("key")
    key_filter = KeyFilter.of(df.select(key), df.count(), stage)
    return (
        key_filter.thin(lines.select("*", key))
        .drop("key")
        .join(df.drop("length").hint("shuffle_hash"), PLACE)
    )


def _plan_passes(
    lines: DataFrame, matching: LineMatching, width: int
) -> list[tuple[SegmentIndex, int]]:
    """Split line lengths into ranges, returning a segment index and a filter size (in segments) for each.

    All ranges use the same filter size so that their filters are built and probed by the same compiled code.
    """
    n_segments = F.sum(segment_count(F.col("length"), width))
    counts_by_length = sorted(
        lines.where("to_index").groupBy("length").agg(n_segments).collect()
    )
    segments_per_pass = max(
        sum(count for _, count in counts_by_length) / _MAX_PASSES, FILTER_KEYS
    )
    ranges: list[list[int]] = []
    for length, count in counts_by_length:
        if not ranges or ranges[-1][2] >= segments_per_pass:
            ranges.append([length, length, 0])
        ranges[-1][1:] = length, ranges[-1][2] + count
    filter_size = max((count for _, _, count in ranges), default=0)
    return [
        (SegmentIndex(matching, width, min_length, max_length), filter_size)
        for min_length, max_length, _ in ranges
    ]


def _probe(
    index: SegmentIndex, filter_size: int, lines: DataFrame, stage: Stage
) -> DataFrame:
    """Return each line's distinct windows that may match a segment. A line's own segments must occur at least twice."""
    with staging(lines.sparkSession, "filter") as stage_filter:
        segment_filter = KeyFilter.of(
            index.segments(lines).groupBy("key").count(),
            filter_size,
            stage_filter,
            F.col("count") > 1,
        )
        release_broadcasts(lines.sparkSession)
        lane = F.col("lane")
        hits = segment_filter.thin(
            index.windows(lines), repeated=lane == F.col("own_lane")
        ).where(lane <= F.col("last_lane"))
        return stage(
            hits.select(*PLACE, "length", "key").distinct(),
            options=_NO_DICTIONARY_ENCODING_OPTIONS,
        )


def _count_segment_frequencies(
    index: SegmentIndex, windows: DataFrame, lines: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that may match a window, and each key's probing line count (``crowd``) and ``pivot``."""
    by_key = windows.groupBy("key").agg(
        F.count("*").alias("crowd"), F.min(F.xxhash64(*PLACE)).alias("pivot")
    )
    key_stats = stage(by_key, options=_NO_DICTIONARY_ENCODING_OPTIONS)
    # Round up to a power of two so that this filter also has the same size in most ranges.
    probed_segments = KeyFilter.of(
        key_stats, 1 << key_stats.count().bit_length(), stage
    ).thin(index.segments(lines))
    release_broadcasts(lines.sparkSession)
    return (
        stage(
            probed_segments.groupBy(probed_segments.columns).agg(
                F.count("*").alias("times")
            ),
            options=_NO_DICTIONARY_ENCODING_OPTIONS,
        ),
        key_stats,
    )


def _select_rarest_segments(
    segments: DataFrame, key_stats: DataFrame, matching: LineMatching, width: int
) -> DataFrame:
    """Return each matchable line's ``rarest`` keys, required hit count (``needs``) and re-split flag (``cut_again``)."""
    is_probed_by_others = (F.col("crowd") > 1) | (F.col("pivot") != F.xxhash64(*PLACE))
    probed_segments = lookup_join(
        segments, key_stats.hint("shuffle_hash"), "key", spread_by=F.struct(*PLACE)
    ).where(is_probed_by_others)
    by_line = probed_segments.groupBy(*PLACE, "length").agg(
        F.collect_list(F.struct("crowd", "key", "pivot")).alias("keys"),
        F.sum("times").alias("n_sought"),
        F.sum(F.when(F.col("crowd") >= _COMMON, F.col("times")).otherwise(0)).alias(
            "n_common"
        ),
    )
    n_segments = segment_count(F.col("length"), width)
    max_edits = matching.edits(F.col("length"))
    # Each segment that no other line probes consumes one edit from the budget.
    remaining_edits = max_edits - (n_segments - F.col("n_sought"))
    n_rare = n_segments - F.col("n_common")
    # Require only one hit if a second would mean indexing a common segment.
    required_hits = F.when(
        (F.size("keys") >= remaining_edits + _REQUIRED_HITS)
        & (n_rare != max_edits + 1),
        _REQUIRED_HITS,
    ).otherwise(1)
    should_resplit = (
        F.lit(width // 2 >= _NARROWEST)
        & (n_rare <= max_edits)
        & (2 * n_rare > max_edits)
    )
    return by_line.where(remaining_edits >= 0).select(
        *PLACE,
        "length",
        F.slice(
            F.sort_array("keys"), 1, (remaining_edits + required_hits).cast("int")
        ).alias("rarest"),
        required_hits.alias("needs"),
        should_resplit.alias("cut_again"),
    )


def _build_candidate_rows(
    rarest_segments: DataFrame, windows: DataFrame, stage: Stage
) -> DataFrame:
    """Return one row per indexed line, plus one per probing line and ``cut_again`` value among the lines it hits."""
    line_cols = [*PLACE, "length"]
    by_key = rarest_segments.select("cut_again", F.inline("rarest")).groupBy(
        "key", "pivot"
    )
    indexed_keys = stage(
        by_key.agg(
            F.min("cut_again").alias("all_again"), F.max("cut_again").alias("any_again")
        )
    )
    hits = lookup_join(
        windows, indexed_keys.hint("shuffle_hash"), "key", spread_by=F.struct(*PLACE)
    )
    pivot_hits = hits.groupBy(*line_cols, "pivot").agg(
        F.array(F.min("all_again"), F.max("any_again")).alias("kinds")
    )
    flagged_hits = pivot_hits.withColumn(
        "cut_again", F.explode(F.array_distinct("kinds"))
    )
    probe_rows = flagged_hits.groupBy(*line_cols, "cut_again").agg(
        F.collect_list("pivot").alias("probed")
    )
    index_rows = rarest_segments.select(
        *line_cols, "cut_again", F.col("rarest.pivot").alias("indexed"), "needs"
    )
    return index_rows.unionByName(probe_rows, allowMissingColumns=True)
