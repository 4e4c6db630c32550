import re
from random import Random

import pytest

from lastleg.llm.decontamination import decontaminate, find_contamination
from lastleg.session import create_literal_df
from tests.llm.samples import collect_by_doc_id, documents, with_clashing_columns

# A synthetic benchmark question.
BENCHMARK_QUESTION = "Which of the twelve blue ships sailed first from the old harbour?"


def benchmark(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "item_id bigint, text string")
    )


def find_overlap_by_brute_force(text, items, ngram_size):
    words = re.findall(r"\w+", text.lower())
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"\w+", item_text.lower())
        for ngram in (
            item_words[offset : offset + ngram_size]
            for offset in range(max(len(item_words) - ngram_size + 1, 1))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = Random(3)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["a", "B", "é", "7", "ab"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "-"]) for word in words)

    items = [(item_id, generate_text(3, 9)) for item_id in range(15)]
    texts = [generate_text(0, 60) for _ in range(100)]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), 5, broadcast_bytes
    )
    expected = {
        doc_id: find_overlap_by_brute_force(text, items, 5)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "items") == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_edge_case_rows(spark, broadcast_bytes):
    items = [
        (9, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (10, BENCHMARK_QUESTION),
        (11, None),
        (12, " ?! "),
        (None, "Énigme"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "pad " * 200_000 + BENCHMARK_QUESTION),
        (4, "Énigme"),
        (4, "Énigme"),
        (5, "énigme"),
    ]
    docs = documents(spark, [*rows, (None, BENCHMARK_QUESTION)])
    result_df = find_contamination(
        docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "items") == {
        1: (0, [], []),
        2: (0, [], []),
        3: (200_012, list(range(200_000, 200_012)), ["10", "9"]),
        4: (1, [0], []),
        5: (1, [], []),
    }


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_empty_inputs(spark, broadcast_bytes):
    assert find_contamination(
        documents(spark, []),
        benchmark(spark, [(1, BENCHMARK_QUESTION)]),
        10,
        broadcast_bytes,
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_QUESTION)]),
        benchmark(spark, []),
        10,
        broadcast_bytes,
    )
    assert collect_by_doc_id(result_df, "n_words", "hit_words") == {1: (12, [])}


def test_removes_only_contaminated_documents_or_spans(spark):
    docs = documents(
        spark,
        [
            (1, f"> Quiz: {BENCHMARK_QUESTION.upper()}\nNo Idea."),
            (2, "Twelve blue ships."),
            (3, None),
        ],
    )
    benchmark_df = benchmark(spark, [(1, BENCHMARK_QUESTION)])
    uncontaminated = {2: ("Twelve blue ships.",), 3: (None,)}
    for removal_mode, expected in [
        ("documents", uncontaminated),
        ("spans", {1: ("> Quiz: No Idea.",), **uncontaminated}),
    ]:
        cleaned_df = decontaminate(docs, benchmark_df, removal_mode)
        assert (
            cleaned_df.columns == docs.columns
            and collect_by_doc_id(cleaned_df, "text") == expected
        )


def test_skewed_matches_are_verified_without_broadcasting_benchmark(
    spark, no_broadcast
):
    texts = [
        f"Page {i} {BENCHMARK_QUESTION if i % 3 else BENCHMARK_QUESTION[:40]}"
        for i in range(3000)
    ]
    items = [(1, BENCHMARK_QUESTION), (2, "page 7"), (3, "page 9 which")]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), broadcast_bytes=0
    )
    expected = {
        doc_id: find_overlap_by_brute_force(text, items, 10)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(result_df, "n_words", "hit_words", "items") == expected
