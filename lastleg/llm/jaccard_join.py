"""Exact Jaccard similarity self-join over the word shingles of documents, using signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps would be saturated. The
corpus is therefore split into neighbourhoods (candidate blocks) with one tree each, without losing any pair:

1. Compute shingle document frequencies, drop shingles that occur in only one document, and sort the rest by rarity.
2. Deduplicate documents whose sets are now identical (exact copies, or a template filled with unique values). Each
   group is identified by its ``twin`` key and reduced to one representative.
3. Apply prefix filtering (Xiao et al., 2008): similar sets share one of their rarest shingles. All sets with such a
   shingle in their prefix are assigned to the neighbourhood of one of them, the shingle's pivot.
4. In large near-duplicate families, link the members close to the centre in bulk (see ``families``).
5. Split each large neighbourhood's tree into subtrees of bounded size, and distribute the subtree pairs across the
   cluster. A family's sets are delta-encoded against its centre, so its subtrees are few and small. Each task finds
   links with a dual-tree traversal. A pair is counted only under the smallest pivot it shares.

Tasks return link counts and a spanning forest instead of pairs. The forests are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.llm.corpus import (
    Stage,
    deduplicate_by_doc_id,
    staging,
    select_texts,
    exclude_documents,
)
from lastleg.llm.families import compute_clique_links, find_families
from lastleg.llm.shingles import compute_shared_shingles
from lastleg.llm.signature_tree import (
    TreeLevel,
    build_bitmaps,
    build_bitmaps_from_deltas,
    find_similar_pairs,
)
from lastleg.operators.components import find_connected_components
from lastleg.operators.joins import lookup_join
from lastleg.session import get_shuffle_partitions
from lastleg.sources.scratch import materialize

SHINGLE_WORDS, PERCENT = 5, 80
SUBTREE_SETS = 512
# A set uses one extra subtree slot per this many shingles, which also bounds a subtree's size in bytes.
_SHINGLES_PER_SLOT = 1024
# Sets in a family have mostly the same shingles, so their bitmaps are narrow and this many can share a slot.
_RELATED_SETS_PER_SLOT = 16
_LINKS_SCHEMA = "id bigint, root bigint, links bigint"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    subtree_sets: int = SUBTREE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked when their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component. ``subtree_sets`` controls task size and does not affect the result.

    Text is split on ASCII whitespace, with A-Z lowercased, and shingles are compared as 64-bit hashes. A text with
    fewer than ``shingle_words`` words is a single shingle; null or blank text has no shingles and no links. Texts are
    never truncated. Rows with a null id are dropped, rows with the same id count once, and other columns are
    ignored. Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    with staging(docs.sparkSession, "jaccard") as stage:
        sets = stage(
            compute_shared_shingles(
                select_texts(deduplicate_by_doc_id(docs)), shingle_words, percent
            )
        )
        distinct_sets = stage(_deduplicate_shared_sets(sets))
        neighbourhoods = stage(_assign_pivots(distinct_sets, percent, stage))
        neighbourhoods, centres = find_families(
            neighbourhoods, distinct_sets, percent, subtree_sets, stage
        )
        subtrees = stage(
            _build_subtrees(
                stage(
                    _build_neighbourhood_members(distinct_sets, neighbourhoods, centres)
                ),
                centres,
                subtree_sets,
            )
        )
        tree_links = _subtree_pairs(subtrees, percent).mapInArrow(
            partial(_traverse_subtrees, percent), _LINKS_SCHEMA
        )
        links = stage(tree_links.union(compute_clique_links(neighbourhoods, stage)))
        return materialize(
            _build_document_results(
                sets, stage(_assign_components(distinct_sets, links, percent))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep only the document with the smallest id in each connected component, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, jaccard_join(docs, shingle_words, percent).where("component_id <> doc_id")
    )


def _deduplicate_shared_sets(sets: DataFrame) -> DataFrame:
    grouped = sets.where(F.col("twin").isNotNull()).groupBy("twin", "size")
    distinct_sets = grouped.agg(
        F.min("doc_id").alias("id"),
        F.count("*").alias("copies"),
        F.first("shared").alias("shared"),
    )
    return distinct_sets.withColumn("n_shared", F.size("shared").cast("long"))


def _assign_pivots(distinct_sets: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Assign ``pivots`` to each set that passes the prefix filter.

    The rarest shingle common to two similar sets is in the prefix of both, since enough common shingles must follow
    it. In the smaller set it falls within an even shorter prefix, and only sets that have the shingle in this
    shorter prefix can be its pivot.
    """

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = F.ceil(F.col("size") * numerator / denominator)
        return (F.col("n_shared") - min_overlap + 1).cast("int")

    prefix_shingles = F.posexplode(
        F.slice("shared", 1, prefix_length(percent, 100))
    ).alias("place", "shingle")
    postings = distinct_sets.select("id", "size", "n_shared", "copies", prefix_shingles)
    pivot = F.min(
        F.when(F.col("place") < prefix_length(2 * percent, 100 + percent), F.col("id"))
    ).alias("pivot")
    pivots = postings.groupBy("shingle").agg(pivot, F.count("*").alias("holders"))
    shared_pivots = stage(
        pivots.where("holders > 1 AND pivot IS NOT NULL").drop("holders")
    )
    assignments = lookup_join(postings, shared_pivots, "shingle", spread_by="id")
    return assignments.groupBy("id", "n_shared", "copies").agg(
        F.collect_set("pivot").alias("pivots")
    )


def _build_neighbourhood_members(
    distinct_sets: DataFrame, neighbourhoods: DataFrame, centres: DataFrame
) -> DataFrame:
    """Return one row per set and ``pivot`` under which the set must be compared.

    ``difference`` is the symmetric difference between the set and the pivot's centre, or the set itself if the
    pivot has no centre.
    """
    members = neighbourhoods.withColumn("pivot", F.explode("pivots"))
    is_one_clique = F.every(F.col("clique").isNotNull()) & (
        F.min("clique") == F.max("clique")
    )
    open_pivots = (
        members.groupBy("pivot")
        .agg(is_one_clique.alias("is_one_clique"))
        .where("NOT is_one_clique")
    )
    with_sets = lookup_join(members, open_pivots, "pivot", spread_by="id").join(
        distinct_sets.select("id", "size", "shared"), "id"
    )
    has_centre = F.col("centre").isNotNull()
    symmetric_diff = F.concat(
        F.array_except("shared", "centre"), F.array_except("centre", "shared")
    )
    return lookup_join(
        with_sets, centres, "pivot", "left", spread_by="id", sample_from=members
    ).select(
        *("pivot", "id", "size", "copies", "pivots", "clique"),
        has_centre.alias("is_kin"),
        F.when(has_centre, symmetric_diff)
        .otherwise(F.col("shared"))
        .alias("difference"),
    )


def _build_subtrees(
    members: DataFrame, centres: DataFrame, subtree_sets: int
) -> DataFrame:
    """Return one row per subtree with its ``pivot``, ``centre``, index, ``sets`` and min and max set size.

    Each neighbourhood has ``n_open`` subtrees for the sets outside its own clique, followed by ``n_settled``
    subtrees for the clique members.
    """
    in_clique = F.col("clique").eqNullSafe(F.col("pivot"))
    id_hash = F.xxhash64("id")
    slots = (
        F.when(F.col("is_kin"), 1 / _RELATED_SETS_PER_SLOT).otherwise(1)
        + F.size("difference") / _SHINGLES_PER_SLOT
    )

    def count_subtrees(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, slots).otherwise(0)) / subtree_sets)

    subtree_counts = members.groupBy("pivot").agg(
        count_subtrees(~in_clique).alias("n_open"),
        count_subtrees(in_clique).alias("n_settled"),
    )
    index = F.when(in_clique, F.col("n_open") + F.pmod(id_hash, "n_settled")).otherwise(
        F.pmod(id_hash, "n_open")
    )
    subtrees = (
        lookup_join(members, subtree_counts, "pivot", spread_by="id")
        .groupBy("pivot", index.alias("subtree"), "n_open", "n_settled")
        .agg(
            F.collect_list(
                F.struct("id", "size", "copies", "difference", "pivots", "clique")
            ).alias("sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    return lookup_join(
        subtrees, centres, "pivot", "left", spread_by="subtree", sample_from=members
    )


def _subtree_pairs(subtrees: DataFrame, percent: int) -> DataFrame:
    """Pair each open (non-clique) subtree with itself and with every later sibling that passes the size filter.

    This is the top level of the traversal. Siblings are paired on their size ranges first, so sets are shuffled
    only for pairs that cannot be pruned.
    """
    index = F.col("subtree")
    last_index = F.col("n_open") + F.col("n_settled") - 1
    open_subtrees = subtrees.where(index < F.col("n_open"))
    earlier = open_subtrees.where(index < last_index).withColumn(
        "sibling", F.explode(F.sequence(index + 1, last_index))
    )
    later = subtrees.select(
        "pivot", index.alias("sibling"), F.struct("smallest", "largest").alias("other")
    )
    lower = F.greatest("smallest", "other.smallest")
    upper = F.least("largest", "other.largest")
    pair_keys = ["pivot", "subtree", "sibling"]
    candidates = earlier.join(later, ["pivot", "sibling"]).where(
        100 * upper >= percent * lower
    )
    pairs = candidates.select(pair_keys).hint("shuffle_hash")

    with_siblings = subtrees.where(last_index > 0)
    left = with_siblings.select("pivot", "subtree", "centre", "sets").join(
        pairs, ["pivot", "subtree"]
    )
    right = with_siblings.selectExpr(
        "pivot", "subtree AS sibling", "sets AS other_sets"
    ).join(pairs, ["pivot", "sibling"])
    # Pairs are small but CPU-intensive, so set the partition count explicitly instead of deriving it from data size.
    left, right = (
        side.repartition(get_shuffle_partitions(subtrees.sparkSession), *pair_keys)
        for side in (left, right)
    )
    self_pairs = open_subtrees.select(
        "pivot", "centre", "sets", F.size("sets").alias("n_left")
    )
    sibling_pairs = left.join(right.hint("merge"), pair_keys)
    return self_pairs.union(
        sibling_pairs.select(
            "pivot", "centre", F.concat("sets", "other_sets"), F.size("sets")
        )
    )


def _traverse_subtrees(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centres = (
            np.sort(np.array(centre or [], np.int64))
            for centre in batch["centre"].to_pylist()
        )
        rows = zip(
            batch["pivot"].to_pylist(),
            centres,
            batch["sets"],
            batch["n_left"].to_pylist(),
            strict=True,
        )
        links = np.hstack(
            [
                _find_links(pivot, centre, sets.values, n_left, percent)
                for pivot, centre, sets, n_left in rows
            ]
        )
        yield pa.record_batch(list(links), names=["id", "root", "links"])


def _find_links(
    pivot: int, centre: np.ndarray, sets: pa.StructArray, n_left: int, percent: int
) -> np.ndarray:
    """Return the id, local component root and linked document count of each set that has a link."""
    ids, sizes, copies = (
        sets.field(name).to_numpy() for name in ("id", "size", "copies")
    )
    (shingles, shingle_rows), (pivots, pivot_rows) = (
        _flatten_lists(sets.field(name)) for name in ("difference", "pivots")
    )
    is_earlier = pivots < pivot
    cliques = sets.field("clique")
    earlier_pivot_bitmaps = build_bitmaps(
        pivots[is_earlier], pivot_rows[is_earlier], len(ids)
    )
    clique_bitmaps = build_bitmaps(
        cliques.drop_null().to_numpy(), np.flatnonzero(cliques.is_valid()), len(ids)
    )
    shingle_bitmaps = build_bitmaps_from_deltas(
        centre, shingles, shingle_rows, len(ids)
    )
    leaves = TreeLevel(
        shingle_bitmaps,
        sizes,
        sizes,
        np.hstack([earlier_pivot_bitmaps, clique_bitmaps]),
    )

    # Sets in the same size bucket whose deltas have the same MinHash are likely similar, so sort them together.
    min_hashes = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, shingle_rows, shingles)
    order = np.lexsort((sizes, min_hashes, np.floor(4 * np.log(sizes))))
    left = order[order < n_left]
    right = order[order >= n_left]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in find_similar_pairs(
        leaves.take(left), leaves.take(right) if len(right) else None, percent
    ):
        src = left[src]
        dst = (right if len(right) else left)[dst]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = _union_components(roots, src, dst)

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return np.stack([ids, min_ids[roots], link_counts])[:, link_counts > 0]


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), np.repeat(
        np.arange(len(lists)), np.diff(lists.offsets.to_numpy())
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find on a batch of edges, attaching higher roots to lower and compressing paths until convergence."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_components(
    distinct_sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``twin`` group whose documents have at least one link.

    Documents in a group overlap only on their shared shingles, which may not be enough to link them to each other.
    """
    roots = find_connected_components(
        links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    ).toDF("id", "root")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    linked_within_group = 100 * F.col("n_shared") >= percent * (
        2 * F.col("size") - F.col("n_shared")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.when(
        linked_within_group, F.col("copies") - 1
    ).otherwise(0)
    joined = (
        distinct_sets.join(totals, "id", "left")
        .join(roots, "id", "left")
        .where(n_links > 0)
    )
    return joined.select(
        "twin", F.coalesce("root", "id").alias("component_id"), n_links.alias("n_links")
    )


def _build_document_results(sets: DataFrame, components: DataFrame) -> DataFrame:
    documents = sets.select("doc_id", "size", "twin")
    has_group_key = F.col("twin").isNotNull()
    with_components = lookup_join(
        documents.where(has_group_key), components, "twin", "left", spread_by="doc_id"
    )
    return with_components.unionByName(
        documents.where(~has_group_key), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
