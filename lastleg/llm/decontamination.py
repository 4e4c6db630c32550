"""Detect and remove benchmark contamination in a corpus using built-in Spark functions.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window probes it during the
scan, and hash matches are verified by comparing the actual words, so finding hits never shuffles document text.
If the benchmark is too large to broadcast, a size-bounded filter of its hashes is broadcast instead, and the few
windows that pass it are verified with a join. The number of scans is therefore independent of the benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import (
    Stage,
    join_annotations,
    ascii_lower,
    concat_excluding_positions,
    deduplicate_by_doc_id,
    staging,
    select_texts,
    exclude_documents,
)
from lastleg.llm.key_filter import KeyFilter
from lastleg.operators.joins import lookup_join
from lastleg.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20
# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``hit_words`` (0-based positions) and matching ``items``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the entire
    item if it is shorter. A word is a hit if it falls inside any occurrence of a window. Item IDs are returned as
    sorted strings; an item with a null ID still produces hits but is not listed. Null texts have no words. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``. Texts are never truncated, and other
    columns are ignored. An empty corpus produces no rows, and an empty benchmark produces no hits.

    If the windows exceed ``broadcast_bytes``, a prefilter of at most 32 MB is broadcast instead, with the same result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    corpus = select_texts(deduplicate_by_doc_id(docs)).select(
        "doc_id", _words(F.col("text")).alias("words")
    )
    with staging(docs.sparkSession, "benchmark") as stage:
        windows = stage(_build_benchmark_windows(benchmark, window_words))
        widths, estimated_bytes = windows.agg(
            F.collect_set(F.size("window")), F.sum(_estimate_row_bytes())
        ).first()
        if (estimated_bytes or 0) <= broadcast_bytes:
            hits = _find_hits(corpus, windows, sorted(widths) or [window_words])
        else:
            hits = _find_hits_with_prefilter(corpus, windows, sorted(widths), stage)
        return materialize(_aggregate_hits_by_document(hits))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove either contaminated documents or only their contaminated spans, preserving all columns.

    Each word is removed along with its trailing separators. Documents without hits are left unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be documents or spans")
    docs = deduplicate_by_doc_id(docs)
    contaminated = find_contamination(docs, benchmark, window_words).where(
        F.size("hit_words") > 0
    )
    if remove == "documents":
        return exclude_documents(docs, contaminated)

    text = F.col("row.text")
    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    remaining_text = concat_excluding_positions(tokens, F.col("hit_words"), "")
    cleaned_text = F.when(F.col("hit_words").isNull(), text).otherwise(
        F.concat(leading_separators, remaining_text)
    )
    annotated = join_annotations(
        docs.select("doc_id", F.struct("*").alias("row")),
        materialize(contaminated),
        "left",
    )
    return annotated.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``hash`` and the ``items`` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(F.col("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    ).alias("window")
    item_windows = items.where(F.size("words") > 0).select("item_id", window)
    return (
        item_windows.groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _estimate_row_bytes() -> Column:
    """Return an upper bound on the in-memory size of one row of the window table."""
    strings = F.concat("window", "items")
    return 96 + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))


def _explode_probe_windows(corpus: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per window ``start`` and ``width``. Short documents still get a row per width."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - F.col("width"), F.lit(0))
    )
    return corpus.withColumn("width", F.explode(F.lit(widths))).withColumn(
        "start", F.explode(starts)
    )


def _probe_hash(widths: list[int]) -> Column:
    """Hash a window's words as separate arguments, which gives the same hash as their array without building it."""
    words = F.col("words")
    start = F.col("start")
    width = F.col("width")
    hashes = (
        F.when(
            width == size, F.xxhash64(*(F.get(words, start + i) for i in range(size)))
        )
        for size in widths
    )
    return F.coalesce(*hashes)


def _window_span() -> Column:
    return F.struct("start", (F.col("start") + F.col("width") - 1).alias("end"))


def _find_hits(corpus: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per verified hit, plus each document's first window so that every document is reported."""
    words = F.col("words")
    start = F.col("start")
    width = F.col("width")
    # Wrapping the comparison in a conditional keeps it out of the join key, so it only runs on hash matches.
    words_match = F.when(
        F.size("window") == width, F.slice(words, start + 1, width) == F.col("window")
    )
    is_hit = (_probe_hash(widths) == F.col("hash")) & words_match
    joined = _explode_probe_windows(corpus, widths).join(
        F.broadcast(windows), is_hit, "left"
    )
    reported = joined.where(F.col("hash").isNotNull() | (start == 0))
    span = F.when(F.col("hash").isNotNull(), _window_span())
    return reported.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        span.alias("span"),
        "items",
    )


def _find_hits_with_prefilter(
    corpus: DataFrame, windows: DataFrame, widths: list[int], stage: Stage
) -> DataFrame:
    """Return one row per verified hit, plus one per document. Frequent windows are spread over tasks to avoid skew."""
    keyed_windows = windows.withColumnRenamed("hash", "key")
    key_filter = KeyFilter.of(keyed_windows, keyed_windows.count(), stage)
    n_words = F.size("words").cast("long").alias("n_words")
    probe_words = F.slice("words", F.col("start") + 1, F.col("width")).alias("quoted")
    probes = _explode_probe_windows(corpus, widths).withColumn(
        "key", _probe_hash(widths)
    )
    candidates = key_filter.thin(probes).select(
        "doc_id", n_words, _window_span().alias("span"), "key", probe_words
    )
    joined = lookup_join(
        stage(candidates),
        keyed_windows.hint("shuffle_hash"),
        "key",
        spread_by=F.struct("doc_id", "span"),
    )
    hits = joined.where(F.col("quoted") == F.col("window")).select(
        "doc_id", "n_words", "span", "items"
    )
    # A document shorter than the window produces a truncated probe, which is only a valid hit at that shorter width.
    in_bounds_hits = hits.where(F.col("span.end") < F.col("n_words"))
    return in_bounds_hits.unionByName(
        corpus.select("doc_id", n_words), allowMissingColumns=True
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    def merge_distinct(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    hit_positions = F.transform(
        F.collect_list("span"), lambda span: F.sequence(span["start"], span["end"])
    )
    items = F.collect_set("items")
    return hits.groupBy("doc_id", "n_words").agg(
        merge_distinct(hit_positions).alias("hit_words"),
        merge_distinct(items).alias("items"),
    )
