import re
from itertools import pairwise, permutations, product
from random import Random
from textwrap import fill

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastleg.llm.licence_families import FAMILIES
from lastleg.llm.licence_wordings import GRANT_TEMPLATES
from lastleg.llm.licence_words import NGramVocabulary, split_sentences
from lastleg.llm.licences import scan_licences, train_licence_model
from tests.llm.licence_cases import HARD_CASES, LABELLED_CASES
from tests.llm.samples import collect_by_doc_id, documents

# Synthetic statements whose wording does not appear in the training examples.
HELD_OUT_CASES = {
    "Our code is provided under the MIT Licence, see the file COPYING.": ["MIT"],
    "The library is offered under the Apache License 2.0": ["Apache"],
    "You may share it under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "This tool is made available under the GNU Affero General Public License.": [
        "AGPL"
    ],
    "It is distributed under the GNU General Public License v2.": ["GPL"],
    "Photo by a reader, CC BY-SA 2.0": ["CC-BY-SA"],
    "Photo by a reader, CC BY 2.0": ["CC-BY"],
    "© 1999 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "She renewed her fishing license last week.": [],
    "All of the rights were reserved for members.": [],
    "He went to MIT and flew an Apache.": [],
}
SAMPLE_DATA_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "All rights reserved.": "proprietary",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Licensed under the Apache License, Version 2.0.": "Apache",
}


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))


@pytest.fixture(scope="module")
def model(corpus):
    return train_licence_model(corpus)


def test_classifies_held_out_statements(spark, model):
    result_df = scan_licences(documents(spark, enumerate(HELD_OUT_CASES)), model)
    assert dict(result_df.select("text", "licences").collect()) == HELD_OUT_CASES


def test_short_names_negations_mentions_and_unlisted_licences(spark, model):
    result_df = scan_licences(documents(spark, enumerate(HARD_CASES)), model)
    assert dict(result_df.select("text", "licences").collect()) == HARD_CASES
    assert dict(result_df.select("text", "findings.family").collect()) == HARD_CASES


def test_precision_and_recall_on_held_out_statements(spark, model):
    result_df = scan_licences(documents(spark, enumerate(LABELLED_CASES)), model)
    actual = set(result_df.select("text", F.explode("licences")).collect())
    expected = {
        (text, family) for text, family in LABELLED_CASES.items() if family != "none"
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_probabilities_are_calibrated_on_held_out_statements(model):
    probs = model.classifier.probabilities(pa.array(list(LABELLED_CASES)))
    is_correct = np.take(model.classifier.classes, probs.argmax(axis=1)) == list(
        LABELLED_CASES.values()
    )
    low_confidence, high_confidence = np.array_split(np.argsort(probs.max(axis=1)), 2)
    assert is_correct[low_confidence].mean() < is_correct[high_confidence].mean()
    assert all(
        abs(probs[indices].max(axis=1).mean() - is_correct[indices].mean()) < 0.15
        for indices in (low_confidence, high_confidence)
    )


def test_sentences_and_ngrams_match_python_reference():
    rng = Random(0)
    fragments = ["ab ", "CD ", "mit ", "x", "é", ". ", "!", "\n", " * ", "\n\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) + "x" for _ in range(200)
    ]
    sentences, text_indices, _ = split_sentences(pa.array(texts))
    boundary_pattern = re.compile(r"(?<=[.!])(?!\w)|(?=\n[^\w\n]*\n)")
    expected = [
        (i, sentence)
        for i, text in enumerate(texts)
        for sentence in boundary_pattern.split(text)
        if sentence
    ]
    assert list(zip(text_indices, sentences.to_pylist(), strict=True)) == expected

    def extract_ngrams(text):
        bigrams = set(pairwise([",", *re.findall(r"\w+", text.lower()), ","]))
        return (
            bigrams
            | {word for word, _ in bigrams}
            | {(word, None) for word, next_word in bigrams if next_word == "mit"}
        )

    ngram_sets = list(
        zip(
            map(set, NGramVocabulary(texts, ["MIT"]).lists(texts)),
            map(extract_ngrams, texts),
            strict=True,
        )
    )
    assert all(
        len(left_ids & right_ids) == len(left_ngrams & right_ngrams)
        for (left_ids, left_ngrams), (right_ids, right_ngrams) in product(
            ngram_sets, repeat=2
        )
    )


def test_ignores_licences_cited_within_full_licence_text(spark, model):
    mpl_text = (
        'Mozilla Public License Version 2.0\n\n1.1. "Contributor"\n    means each individual or legal entity that '
        'creates, contributes to\n    the creation of, or owns Covered Software.\n\n1.12. "Secondary License"\n'
        "    means either the GNU General Public License, Version 2.0, the GNU\n"
        "    Lesser General Public License, Version 2.1."
    )
    bsd_text = f"Copyright (c) The Regents.\nAll rights reserved.\n\n{fill(': '.join(FAMILIES['BSD'].notices))}"
    result_df = scan_licences(documents(spark, enumerate([mpl_text, bsd_text])), model)
    assert collect_by_doc_id(result_df, "licences") == {0: (["MPL"],), 1: (["BSD"],)}


def test_detects_all_sample_statements_without_false_positives(corpus, model):
    expected, actual = [], []
    for text, findings in (
        scan_licences(corpus, model).select("text", "findings").collect()
    ):
        lines = text.split("\n")
        expected += [
            (line, SAMPLE_DATA_CASES[line])
            for line in lines
            if line in SAMPLE_DATA_CASES
        ]
        actual += [
            (lines[finding.paragraph], finding.family)
            for finding in findings
            if finding.confirmed
        ]
    assert (
        expected
        and [pair for pair in actual if pair[0] in SAMPLE_DATA_CASES] == expected
    )
    assert all(
        "icense" in line or "rights" in line or "BY" in line for line, _ in actual
    )


def test_reports_all_licences_in_paragraph(spark, model):
    # Synthetic dual-licence statements, and notices concatenated without line breaks.
    expected = {
        "Released under the MIT License or the Apache License 2.0": ["Apache", "MIT"]
    }
    for names in permutations(FAMILIES, 2):
        first, second = (FAMILIES[name] for name in names)
        if first.names and second.names:
            expected[
                f"Released under the {first.names[0]} or the {second.names[0]}."
            ] = sorted(names)
        if first.notices and second.notices:
            expected[
                f"{max(first.notices, key=len)} {max(second.notices, key=len)}"
            ] = sorted(names)
    expected[
        " ".join(FAMILIES[name].notices[0] for name in ("MIT", "BSD", "Apache"))
    ] = ["Apache", "BSD", "MIT"]
    result_df = scan_licences(documents(spark, enumerate(expected)), model)
    assert dict(result_df.select("text", "licences").collect()) == expected


def test_single_grant_reports_single_licence(spark, model):
    cases = product(GRANT_TEMPLATES[1:], ["MIT", "LGPL", "CC-BY-SA"])
    expected = {
        template.format(FAMILIES[name].names[0]): [name] for template, name in cases
    }
    result_df = scan_licences(documents(spark, enumerate(expected)), model)
    assert dict(result_df.select("text", "licences").collect()) == expected


def test_prediction_requires_template_confirmation(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                "Permission is hereby granted, free of charge, to any person obtaining a copy",
            )
        ],
    )
    row = scan_licences(docs, model).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ] and row.licences == []
    assert scan_licences(docs, model, min_template_share=0.4).first().licences == [
        "MIT"
    ]


@pytest.mark.parametrize(
    ("width", "margin"), [(80, ""), (72, " * "), (60, "# "), (30, ""), (20, "")]
)
def test_notices_wrapped_over_comment_lines_are_confirmed(spark, model, width, margin):
    names = ["MIT", "Apache", "BSD", "GPL"]
    texts = [
        fill(
            FAMILIES[name].notices[0],
            width,
            initial_indent=margin,
            subsequent_indent=margin,
        )
        for name in names
    ]
    result_df = scan_licences(documents(spark, enumerate(texts)), model)
    assert collect_by_doc_id(result_df, "licences") == {
        doc_id: ([name],) for doc_id, name in enumerate(names)
    }


def test_notices_do_not_match_across_document_boundaries(spark, model):
    notice_parts = FAMILIES["MIT"].notices[0].split(" of this ")
    docs = (
        documents(spark, enumerate(notice_parts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_by_doc_id(scan_licences(docs, model), "licences") == {
        0: ([],),
        1: ([],),
    }


def test_edge_case_rows_with_model_trained_on_empty_corpus(spark):
    model = train_licence_model(documents(spark, []))
    two_licence_text = (
        "All rights reserved.\n\n"
        + "prose\n" * 200_000
        + "Released under the MIT License."
    )
    docs = documents(
        spark, [(1, None), (2, ""), (None, two_licence_text), (None, two_licence_text)]
    ).withColumn("findings", F.lit(0))
    result_df = scan_licences(docs, model)
    assert collect_by_doc_id(result_df.where("doc_id > 0"), "licences", "findings") == {
        1: ([], []),
        2: ([], []),
    }
    duplicates_df = result_df.where("doc_id IS NULL").select(
        "licences", "findings.paragraph"
    )
    assert duplicates_df.collect() == [(["MIT", "proprietary"], [0, 200_002])] * 2
    assert scan_licences(documents(spark, []), model).isEmpty()
