from random import Random

import numpy as np
import pytest

from lastleg.llm import minhash, sketch_index
from lastleg.llm.bottom_k import (
    SketchConfig,
    count_sketch_overlaps,
    count_union_sketch_matches,
)
from lastleg.llm.minhash import minhash_dedup, minhash_groups
from tests.llm.samples import collect_by_doc_id, documents, generate_words
from tests.llm.similar_texts import (
    cluster_by_brute_force,
    generate_corpus,
    generate_near_duplicates,
)


def group_by_brute_force(texts, sketch_config):
    expected = cluster_by_brute_force(
        texts, sketch_config.shingle_words, sketch_config.percent
    )
    return {
        doc_id: (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id, _) in expected.items()
    }


def groups(spark, texts, *args):
    return collect_by_doc_id(
        minhash_groups(documents(spark, enumerate(texts)), *args),
        "n_shingles",
        "component_id",
        "kept",
    )


def test_overlaps_and_union_sketches_match_python_sets():
    rng, sketch_size = Random(0), 8
    hash_sets = [sorted(rng.sample(range(40), rng.randint(1, 30))) for _ in range(50)]
    sketches = [hashes[:sketch_size] for hashes in hash_sets]
    values = np.concatenate(sketches)
    lengths = np.array(list(map(len, sketches)))
    overlaps = [
        [len({*left} & {*right}) for right in sketches] for left in sketches[:20]
    ]
    assert count_sketch_overlaps(values, lengths, 20).tolist() == overlaps
    for left in hash_sets:
        ranks = np.array(
            [left.index(value) + 1 if value in left else 0 for value in values]
        )
        expected = [
            len({*left} & {*right} & {*sorted({*left, *right})[:sketch_size]})
            for right in hash_sets
        ]
        assert (
            count_union_sketch_matches(ranks, lengths, sketch_size).tolist() == expected
        )


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    match_counts = np.random.default_rng(0).hypergeometric(80_000, 20_000, 128, 200_000)
    min_matches = SketchConfig(miss_probability=0.01).least_agreement
    assert (
        np.mean(match_counts < min_matches)
        <= 0.01
        < np.mean(match_counts <= min_matches)
    )
    with pytest.raises(ValueError, match="miss_probability"):
        SketchConfig(sketch_size=4)


@pytest.mark.parametrize(
    ("sketching", "tile", "long_list"),
    [(SketchConfig(2), 4, 3), (SketchConfig(5, 70, 48), 512, 11)],
)
def test_groups_match_brute_force(
    spark, no_broadcast, monkeypatch, sketching, tile, long_list
):
    monkeypatch.setattr(sketch_index, "_LONG_LIST", long_list)
    rng = Random(5)
    short_texts = (
        " ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(150)
    )
    texts = [
        *generate_corpus(),
        *generate_near_duplicates([18] * 60 + [24] * 20),
        *short_texts,
    ]
    assert groups(spark, texts, sketching, tile) == group_by_brute_force(
        texts, sketching
    )


def test_large_cluster_and_shared_template_produce_no_tile_pairs(spark, monkeypatch):
    pair_counts = []
    original_tile_pairs = minhash._tile_pairs
    monkeypatch.setattr(
        minhash,
        "_tile_pairs",
        lambda tiles: pair_counts.append(original_tile_pairs(tiles).count())
        or original_tile_pairs(tiles),
    )
    rng = Random(6)
    template = generate_words(rng, 100)
    texts = [
        *generate_near_duplicates([4] * 400),
        *(" ".join(template + generate_words(rng, 20)) for _ in range(400)),
    ]
    actual = groups(spark, texts, SketchConfig(2), 16)
    assert [actual[doc_id][1] for doc_id in range(800)] == [0] * 400 + [
        *range(400, 800)
    ]
    assert pair_counts == [0]


def test_edge_case_rows_and_inclusive_threshold(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "\x0bWORD "),
        (5, "word"),
        (5, "word"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(None, "é"), (-8, long_text), (9, f"{long_text} more")]
    rows += [(10, "a b c d e"), (11, "a b c d e f"), (12, "a b c d")]
    docs = documents(spark, rows)
    assert collect_by_doc_id(
        minhash_groups(docs, SketchConfig(2)), "n_shingles", "component_id"
    ) == {
        **{doc_id: (0, doc_id) for doc_id in (1, 2, 3)},
        **{4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 7)},
        **{-8: (199_999, -8), 9: (200_000, -8), 10: (4, 10), 11: (5, 10), 12: (3, 12)},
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
    deduplicated_df = minhash_dedup(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_doc_id(deduplicated_df)
    ) == [2, 4, 5, 6]


def test_empty_input(spark):
    assert minhash_groups(documents(spark, [])).isEmpty()
