from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lastleg.llm.exact_dedup import find_exact_duplicates, merge_runs
from tests.llm.samples import collect_by_doc_id, documents


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_keeps_smallest_or_largest_id_per_duplicate_group(
    spark, no_broadcast, keep, best, fan_in
):
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"text {doc_id % 2500}"
        for doc_id in range(-500, 8500)
    }
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(text, []).append(doc_id)
    keep_ids = {text: best(ids) for text, ids in groups.items()}
    result_df = find_exact_duplicates(
        documents(spark, texts.items()), keep, fan_in=fan_in
    )
    assert collect_by_doc_id(result_df, "keep_id", "group_size", "kept") == {
        doc_id: (keep_ids[text], len(groups[text]), keep_ids[text] == doc_id)
        for doc_id, text in texts.items()
    }


def test_edge_case_rows(spark):
    long_text = "Word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Élan A"),
        (4, "élan a"),
        (5, "Élan a"),
        (5, "Élan a"),
        (None, "élan a"),
    ]
    rows += [(6, long_text), (7, long_text.upper()), (7, None)]
    actual = collect_by_doc_id(
        find_exact_duplicates(documents(spark, rows)),
        "keep_id",
        "group_size",
        "text_sha256",
    )
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == {
        1: (1, 2),
        2: (1, 2),
        3: (3, 2),
        4: (4, 1),
        5: (3, 2),
        6: (6, 2),
        7: (6, 2),
    }
    assert actual[3][2] == sha256("Élan a".encode()).hexdigest()


def test_case_sensitive_matching_and_empty_input(spark):
    assert (
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "A")]), ignore_case=False)
        .where("kept")
        .count()
        == 2
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_merge_handles_hash_collisions_and_produces_sorted_balanced_runs(spark):
    entries_df = spark.range(4000).selectExpr(
        "id AS doc_id",
        "id % 400 AS digest",
        "binary(string(id % 800)) AS sha256",
        "1 AS n_bytes",
    )
    merged = (
        merge_runs(entries_df, "smallest", 2)
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.keep_id, row.group_size) for row in merged) == [
        (doc_id, 5) for doc_id in range(800)
    ]
    runs = [
        [row.digest for row in merged if row.partition == partition]
        for partition in range(8)
    ]
    assert all(len(run) == 100 and run == sorted(run) for run in runs)
