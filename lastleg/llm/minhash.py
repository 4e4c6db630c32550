"""Near-duplicate removal with single-hash MinHash: bottom-k sketches find candidates, exact similarity verifies them.

1. Sketch every document. Documents with identical shingle sets are collapsed to one representative.
2. Use an inverted index of the sketch values to group potentially overlapping sets into candidate blocks
   (``sketch_index``).
3. Split each block into tiles of bounded size. Within a tile, find overlaps with the inverted index, filter them with
   the union sketch and verify them on the full sets (``bottom_k``). Each task returns a spanning forest rather than
   all matching pairs.
4. Compare different tiles of a block only where that could still merge two groups. By this point a large cluster of
   near-duplicates is already a single group and needs no further comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.batches import lengths_to_offsets
from lastleg.llm.bottom_k import SketchConfig, link_sets
from lastleg.llm.census import map_with_hash_frequencies
from lastleg.llm.corpus import (
    Stage,
    join_annotations,
    deduplicate_by_doc_id,
    staging,
    select_texts,
    exclude_documents,
)
from lastleg.llm.key_filter import KeyFilter
from lastleg.llm.shingles import build_shingle_sets, shingles_of_shard
from lastleg.llm.sketch_index import build_candidate_blocks, sketches
from lastleg.operators.components import find_connected_components
from lastleg.operators.joins import lookup_join
from lastleg.sources.scratch import materialize

TEXTS_PER_TILE = 512
# A text takes one extra tile slot per this many bytes, which also bounds the size of a tile in bytes.
_BYTES_PER_SLOT = 8192
_SHINGLE_COUNTS_SCHEMA = "doc_id bigint, shared bigint, private bigint"


def minhash_groups(
    docs: DataFrame,
    sketching: SketchConfig = SketchConfig(),
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the document's connected component. Texts are split on ASCII whitespace,
    with A-Z lowercased, and are never truncated. A text with fewer than ``shingle_words`` words forms one shingle; a
    null or blank text has no shingles and matches nothing. Every match is verified on the full sets of 64-bit shingle
    hashes, and the similarity threshold is inclusive.

    ``texts_per_tile`` controls task size and does not affect the result. Rows with a null ID are dropped, rows are
    deduplicated by ID, and other columns are ignored. Empty input produces empty output.
    """
    texts = select_texts(deduplicate_by_doc_id(docs.select("doc_id", "text")))
    with staging(docs.sparkSession, "minhash") as stage:
        with staging(docs.sparkSession, "sketches") as stage_sketches:
            sketch_df = stage_sketches(sketches(texts, sketching))
            exact_groups = stage(_group_identical_sets(sketch_df))
            distinct_sketches = exclude_documents(
                sketch_df, exact_groups.where("size = 0 OR group <> doc_id")
            )
            members = stage(
                build_candidate_blocks(distinct_sketches, sketching, stage_sketches)
            )
        roots = _connect(
            stage(_join_candidate_texts(members, texts, stage)),
            sketching,
            texts_per_tile,
            stage,
        )
        grouped = _remap_groups(exact_groups, roots).select(
            "doc_id", "size", "group", F.col("group") == F.col("doc_id")
        )
        return materialize(grouped.toDF("doc_id", "n_shingles", "component_id", "kept"))


def minhash_dedup(
    docs: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return the documents that ``minhash_groups`` keeps, preserving all input columns regardless of name."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, minhash_groups(docs, sketching).where("NOT kept"))


def _group_identical_sets(sketch_df: DataFrame) -> DataFrame:
    """Return each document's ``size`` and ``group``, the smallest ID with the same set. Empty sets are not grouped."""
    documents = sketch_df.select("doc_id", "size", "digest")
    digest_groups = (
        documents.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    joined = lookup_join(
        documents, digest_groups.where("n > 1"), "digest", "left", spread_by="doc_id"
    )
    return joined.select("doc_id", "size", F.coalesce("first", "doc_id").alias("group"))


def _join_candidate_texts(
    members: DataFrame, texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return each text in a candidate block with its ``pivots``. Most other texts are filtered out before the join."""
    key = F.xxhash64("doc_id")
    pivots_by_doc = members.groupBy("doc_id").agg(
        F.collect_list("pivot").alias("pivots")
    )
    key_filter = KeyFilter.of(members.withColumn("key", key), members.count(), stage)
    return join_annotations(
        key_filter.thin(texts.withColumn("key", key)).drop("key"),
        pivots_by_doc,
        "inner",
    )


def _remap_groups(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, roots.toDF("group", "root"), "group", "left", spread_by="doc_id"
    )
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _connect(
    texts: DataFrame, sketching: SketchConfig, texts_per_tile: int, stage: Stage
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest ID in its connected component."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return stage(
            tiles.mapInArrow(partial(_link_tiles, sketching), "a bigint, b bigint")
        )

    members = texts.select(
        "doc_id",
        "text",
        F.col("doc_id").alias("group"),
        F.explode("pivots").alias("pivot"),
    )
    tiles = stage(_build_tiles(members, ["pivot"], texts_per_tile))
    roots = find_connected_components(
        find_edges(tiles.select("texts", F.size("texts").alias("n_left")))
    )
    multi_tile_members = tiles.where("n_tiles > 1").select(
        "pivot", "tile", F.inline("texts")
    )
    if multi_tile_members.isEmpty():
        return roots
    distinct_members = multi_tile_members.where("doc_id <> pivot OR tile = 0").drop(
        "tile"
    )
    classified = stage(
        _classify_members(
            stage(_remap_groups(distinct_members, roots)), sketching, stage
        )
    )
    tiles = stage(
        _build_tiles(classified, ["pivot", "settled", "loose"], texts_per_tile)
    )
    return find_connected_components(find_edges(_tile_pairs(tiles)).union(roots))


def _build_tiles(members: DataFrame, keys: list[str], texts_per_tile: int) -> DataFrame:
    """Hash-partition each key's members into ``n_tiles`` rows, each with a ``tile`` index and its ``texts``."""
    n_slots = F.sum(1 + F.octet_length("text") / _BYTES_PER_SLOT)
    tile_counts = members.groupBy(keys).agg(
        F.ceil(n_slots / texts_per_tile).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("doc_id", "pivot"), "n_tiles")
    # Replicate the pivot to every tile so that a near-duplicate cluster stays connected across tiles.
    all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
    assigned_tile = F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), all_tiles).otherwise(F.array(tile))
    )
    tiled_members = lookup_join(
        members, tile_counts, keys, spread_by="doc_id"
    ).withColumn("tile", assigned_tile)
    member = F.struct("doc_id", "text", "group")
    return tiled_members.groupBy(*keys, "n_tiles", "tile").agg(
        F.collect_list(member).alias("texts")
    )


def _classify_members(
    members: DataFrame, sketching: SketchConfig, stage: Stage
) -> DataFrame:
    """Return the members that could have a match, flagged so that two ``settled`` or two ``loose`` ones can be skipped.

    ``settled`` members already belong to the largest group in their block. The similarity threshold gives a pair a
    limited budget of private shingles (those that no other member has). ``loose`` members each use more than half of
    it, as is typical of documents generated from a template, so two of them cannot match.
    """

    def count_shared_shingles(
        shard: pa.Table, _: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray
    ) -> pa.Table:
        n_shared = np.diff(lengths_to_offsets(frequencies > 0)[offsets])
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "shared": n_shared,
                "private": np.diff(offsets) - n_shared,
            }
        )

    texts = members.select("doc_id", "text").distinct()
    shingle_fn = partial(shingles_of_shard, sketching.shingle_words)
    counts = map_with_hash_frequencies(
        texts,
        F.octet_length("text"),
        shingle_fn,
        count_shared_shingles,
        _SHINGLE_COUNTS_SCHEMA,
    )
    private_cost = sketching.percent * F.col("private")
    budget = (100 - sketching.percent) * F.col("shared")
    candidates = stage(
        counts.where(private_cost <= budget).select(
            "doc_id", (2 * private_cost > budget).alias("loose")
        )
    )

    group_sizes = members.groupBy("pivot", "group").count()
    largest_groups = stage(
        group_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "group"))["group"].alias("largest")
        )
    )
    joined = lookup_join(
        join_annotations(members, candidates, "inner"),
        largest_groups,
        "pivot",
        spread_by="doc_id",
        sample_from=members,
    )
    return joined.withColumn("settled", F.col("group") == F.col("largest"))


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and every later tile in its block, unless both are settled or both are loose."""
    tile_key = F.struct("pivot", "settled", "loose", "tile")
    left_keys = tiles.select("pivot", tile_key.alias("one"))
    categories = tiles.select("pivot", "settled", "loose", "n_tiles").distinct()
    category_pairs = left_keys.join(categories, "pivot").where(
        "NOT (one.settled AND settled OR one.loose AND loose)"
    )
    exploded = category_pairs.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    pairs = exploded.select("one", tile_key.alias("other")).where("one < other")

    def join_tile_texts(side: str) -> DataFrame:
        return tiles.select(
            tile_key.alias(side), F.col("texts").alias(f"{side}_texts")
        ).join(pairs.hint("shuffle_hash"), side)

    self_pairs = tiles.where("NOT (settled OR loose)").select(
        "texts", F.size("texts").alias("n_left")
    )
    cross_pairs = join_tile_texts("one").join(
        join_tile_texts("other").hint("merge"), ["one", "other"]
    )
    return self_pairs.union(
        cross_pairs.select(F.concat("one_texts", "other_texts"), F.size("one_texts"))
    )


def _link_tiles(
    sketching: SketchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge ``(a, b)`` from each group to the smallest group ID it is connected to in a tile, except itself."""

    def find_edges(texts: pa.StructArray, n_left: int) -> np.ndarray:
        old_groups = texts.field("group").to_numpy()
        new_groups = link_sets(
            *build_shingle_sets(texts.field("text"), sketching.shingle_words),
            old_groups,
            n_left,
            sketching,
        )
        return np.stack([old_groups, new_groups])[:, new_groups < old_groups]

    for batch in batches:
        tiles = zip(batch["texts"], batch["n_left"].to_pylist(), strict=True)
        edges = np.hstack([find_edges(texts.values, n_left) for texts, n_left in tiles])
        yield pa.record_batch(list(np.unique(edges, axis=1)), names=["a", "b"])
