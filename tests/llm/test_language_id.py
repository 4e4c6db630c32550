import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastleg.llm import queries
from lastleg.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from lastleg.llm.piece_lattice import Lattice, PieceTrie
from lastleg.session import create_literal_df
from tests.llm.samples import documents, with_clashing_columns

VOCABULARY = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b" aba",
    b"abab",
    "é".encode(),
]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, lang string, text string"),
        "place",
    )


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def test_forward_backward_matches_brute_force():
    words = ["ababa", "b", "abéab"]
    weights = np.array([2, 1, 3])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)))
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word, weight in zip(words, weights, strict=True):
        segmentations = enumerate_segmentations(f" {word}".encode())
        likelihoods.append(sum(probs[piece_ids].prod() for piece_ids in segmentations))
        for piece_ids in segmentations:
            np.add.at(
                expected_counts,
                piece_ids,
                weight * probs[piece_ids].prod() / likelihoods[-1],
            )
    lattice = Lattice(PieceTrie(VOCABULARY), pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), weights) == pytest.approx(
        expected_counts
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == docs.count()
        and len(is_correct) > 300
        and np.mean(is_correct) > 0.98
    )
    assert all(0.25 <= row.score <= 1 and row.lang_pred != "xx" for row in rows)


def test_predictions_match_bayes_rule_over_all_segmentations(spark):
    examples = [(1, "aa", "abab aba ab"), (2, "aa", "ab b"), (3, "zz", "ba bé baba")]
    model = train_language_model(
        make_labelled_df(spark, examples), PieceTrie(VOCABULARY)
    )
    texts = ["".join(Random(seed).choices("abAé ,", k=7)) + "b" for seed in range(40)]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        posterior_weights = np.array([2.0, 1.0])
        for word in re.findall("[abé]+", row.text.lower()):
            segmentations = enumerate_segmentations(f" {word}".encode())
            posterior_weights *= sum(
                np.exp(model.log_probs[piece_ids].sum(axis=0, dtype=float))
                for piece_ids in segmentations
            )
        assert row.lang_pred == model.languages[posterior_weights.argmax()]
        assert row.score == pytest.approx(
            max(posterior_weights) / sum(posterior_weights)
        )


def test_filter_drops_noise_and_unknown_scripts_and_keeps_clean_text(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = train_language_model(
        docs.where("doc_id % 2 = 0"), queries.load_language_vocabulary()
    )
    held_out_df = docs.where("doc_id % 2 = 1")
    assert (
        filter_by_language_confidence(held_out_df, model).count()
        >= 0.99 * held_out_df.count()
    )

    # Cover synthetic noise, greetings in scripts absent from the sample, clean text quoting both, and mixed-language text.
    rng = Random(0)
    clean_text = (
        filter_by_language_confidence(held_out_df, model)
        .where("length(text) > 2000")
        .first()
        .text
    )
    noise = [
        " ".join("".join(rng.choices(letters, k=6)) for _ in range(30))
        for letters in ("bcdfgkqxz", "abcdef")
    ]
    noise += [
        "สวัสดีครับ ยินดีต้อนรับ",
        "مرحبا بكم في المدينة",
        "Добро пожаловать в наш город",
        "欢迎来到我们的城市",
    ]
    language_samples = (
        held_out_df.where("length(text) > 2000")
        .groupBy("lang")
        .agg(F.min_by("text", "doc_id"))
        .collect()
    )
    mixed_text = " ".join(
        text[: 1500 if lang == "en" else 1000] for lang, text in language_samples
    )
    filtered_df = filter_by_language_confidence(
        documents(
            spark, enumerate([" ".join([clean_text, *noise]), mixed_text, *noise])
        ),
        model,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    same_text_df = make_labelled_df(spark, [(1, "zz", "ab ba"), (2, "aa", "ab ba")])
    model = train_language_model(same_text_df, PieceTrie(VOCABULARY))
    assert identify_languages(documents(spark, [(1, "ab")]), model).select(
        "lang_pred", "score"
    ).first() == ("aa", 0.5)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(same_text_df, PieceTrie(VOCABULARY), max_languages=1)


def test_edge_case_rows(spark):
    examples = [(1, "aa", "abab aba ab")] * 2 + [
        (None, "zz", "zéz zéé"),
        (3, None, "b"),
        (4, "qq", None),
    ]
    model = train_language_model(
        make_labelled_df(spark, [*examples, (5, "zz", "")]), PieceTrie(VOCABULARY)
    )
    cases = {None: "und", "": "und", "12 ?! €": "und", "ABAB!": "aa", "ÉZÉ": "zz"}
    cases |= {"ab" * 20_000: "aa", "zé " * 500_000: "zz"}
    docs = documents(spark, [(None, text) for text in cases] * 2)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == 14 and {row.text: row.lang_pred for row in rows} == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    filtered_df = filter_by_language_confidence(docs, model)
    assert (
        filtered_df.schema.names == docs.schema.names
        and [row.score for row in filtered_df.collect()] == ["extra"] * 8
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_without_labels_predicts_undetermined_and_keeps_documents_with_words(
    spark,
):
    model = train_language_model(make_labelled_df(spark, []), PieceTrie(VOCABULARY))
    docs = documents(spark, [(1, "ab"), (2, "7")])
    assert (
        identify_languages(docs, model).select("lang_pred", "score").collect()
        == [("und", 0)] * 2
    )
    assert [
        row.doc_id for row in filter_by_language_confidence(docs, model).collect()
    ] == [1]
