from collections import Counter
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastleg.llm import census
from lastleg.llm.shingles import shingles_of_shard
from tests.llm.samples import collect_by_doc_id, documents


@pytest.mark.parametrize("fan_out", [128, 5, 3])
def test_frequencies_match_for_one_two_and_three_radix_levels(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(census, "_SHARD_BYTES", 3000)
    monkeypatch.setattr(census, "_FAN_OUT", fan_out)
    rng = Random(0)
    word_sets = [
        {f"w{int(rng.paretovariate(0.3))}" for _ in range(rng.randrange(40))}
        for _ in range(400)
    ]

    def group_frequencies_by_doc(shard, hashes, offsets, log_frequencies):
        frequencies_by_doc = [
            sorted(log_frequencies[start:end].tolist())
            for start, end in pairwise(offsets)
        ]
        return pa.table({"doc_id": shard["doc_id"], "found": frequencies_by_doc})

    docs_df = documents(spark, enumerate(map(" ".join, word_sets))).select(
        "doc_id", "text"
    )
    hash_unigrams = partial(shingles_of_shard, 1)
    result_df = census.map_with_hash_frequencies(
        docs_df,
        F.length("text"),
        hash_unigrams,
        group_frequencies_by_doc,
        "doc_id long, found array<long>",
    )
    doc_frequencies = Counter(word for words in word_sets for word in words)
    expected = [
        (sorted(doc_frequencies[word].bit_length() - 1 for word in words),)
        for words in word_sets
    ]
    assert collect_by_doc_id(result_df, "found") == dict(enumerate(expected))


@pytest.mark.parametrize("n_shards", [100, 10_000, 1_000_000, 12_000_000])
def test_shard_fan_out_stays_bounded_as_corpus_grows(n_shards):
    levels = census._plan_radix_levels(n_shards)
    n_ranges = levels[0].radix * levels[0].stride
    keys = np.unique(
        census._to_range_keys(
            np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64), n_ranges
        )
    )
    assert len(levels) <= 4 and n_shards <= n_ranges < 1.1 * n_shards
    assert (
        len(levels[0].reports(7, keys, np.ones(len(keys))))
        == max(level.radix for level in levels)
        <= 128
    )
