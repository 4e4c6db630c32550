import numpy as np
import pytest
from pyspark.sql import functions as F

from lastleg.llm import census, signature_tree
from lastleg.llm import jaccard_join as joining
from lastleg.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lastleg.llm.signature_tree import TreeLevel, build_bitmaps, find_similar_pairs
from tests.llm.samples import collect_by_doc_id, documents
from tests.llm.similar_texts import (
    cluster_by_brute_force,
    generate_corpus,
    generate_near_duplicates,
)


@pytest.mark.parametrize(
    ("width", "percent", "subtree_sets"), [(5, 80, 6), (2, 55, 512)]
)
def test_join_matches_brute_force(
    spark, no_broadcast, monkeypatch, width, percent, subtree_sets
):
    monkeypatch.setattr(census, "_SHARD_BYTES", 20_000)
    texts = generate_corpus()
    result_df = jaccard_join(
        documents(spark, enumerate(texts)), width, percent, subtree_sets
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == cluster_by_brute_force(texts, width, percent)


def test_links_large_cluster_without_comparing_highly_similar_members(
    spark, monkeypatch
):
    pair_counts = []
    original_subtree_pairs = joining._subtree_pairs

    def record_pair_count(subtrees, percent):
        pair_counts.append(original_subtree_pairs(subtrees, percent).count())
        return original_subtree_pairs(subtrees, percent)

    monkeypatch.setattr(joining, "_subtree_pairs", record_pair_count)
    texts = generate_near_duplicates([2] * 600 + [5] * 8)
    result_df = jaccard_join(documents(spark, enumerate(texts)), subtree_sets=16)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == cluster_by_brute_force(texts, 5, 80)
    assert 0 < pair_counts[0] < 150


def test_shuffle_size_scales_linearly_for_cluster_near_threshold(spark, monkeypatch):
    shuffle_sizes = []
    original_subtree_pairs = joining._subtree_pairs

    def record_shuffle_size(subtrees, percent):
        shuffle_sizes.append(
            original_subtree_pairs(subtrees, percent)
            .agg(F.sum(F.size(F.flatten("sets.difference"))))
            .first()[0]
        )
        return original_subtree_pairs(subtrees, percent)

    monkeypatch.setattr(joining, "_subtree_pairs", record_shuffle_size)
    # Give each near-duplicate unique words so the cluster forms a single neighbourhood.
    texts = [
        text.replace("other", f"w{i}")
        for i, text in enumerate(generate_near_duplicates([5] * 1600))
    ]
    half_result_df, _ = (
        jaccard_join(documents(spark, enumerate(texts[:count])))
        for count in (800, 1600)
    )
    assert collect_by_doc_id(
        half_result_df, "n_shingles", "component_id", "n_links"
    ) == cluster_by_brute_force(texts[:800], 5, 80)
    assert shuffle_sizes[0] < 800 * 60 and shuffle_sizes[1] < 2.2 * shuffle_sizes[0]


def test_edge_case_rows_and_inclusive_threshold(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\x0bWORDS "),
        (5, "two words"),
        (5, "two words"),
    ]
    rows += [(6, "É"), (7, "é"), (None, "é"), (-8, long_text), (9, f"{long_text} more")]
    rows += [(10, "a b c d e f g h"), (11, "a b c d e f g h i")]
    assert collect_by_doc_id(
        jaccard_join(documents(spark, rows)), "n_shingles", "component_id", "n_links"
    ) == {
        **{doc_id: (0, doc_id, 0) for doc_id in (1, 2, 3)},
        4: (1, 4, 1),
        5: (1, 4, 1),
        6: (1, 6, 0),
        7: (1, 7, 0),
        -8: (199_996, -8, 1),
        9: (199_997, -8, 1),
        10: (4, 10, 1),
        11: (5, 10, 1),
    }


def test_keeps_one_document_per_group(spark):
    docs = documents(
        spark,
        [
            (3, "same words"),
            (2, "Same Words"),
            (4, "other words"),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_doc_id(deduplicated_df)
    ) == [2, 4, 5, 6]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_traversal_prunes_dissimilar_subtrees(monkeypatch):
    comparison_counts = []
    original_may_be_similar = signature_tree._may_be_similar

    def record_comparison_count(left, right, percent):
        comparison_counts.append(len(left.tokens))
        return original_may_be_similar(left, right, percent)

    monkeypatch.setattr(signature_tree, "_may_be_similar", record_comparison_count)
    set_ids = np.repeat(np.arange(1000), 10)
    tokens = set_ids // 2 * 10 + np.tile(np.arange(10), 1000)
    sizes = np.full(1000, 10)
    leaves = TreeLevel(
        build_bitmaps(tokens, set_ids, 1000),
        sizes,
        sizes,
        np.zeros((1000, 1), np.uint64),
    )
    actual = sorted(
        pair
        for batch in find_similar_pairs(leaves, None, 80)
        for pair in zip(*batch, strict=True)
    )
    assert actual == [(i, i + 1) for i in range(0, 1000, 2)]
    assert sum(comparison_counts) < 3000
