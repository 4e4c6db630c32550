"""Detect licence statements with a trained paragraph classifier and confirm them against templates.

Paragraphs are unwrapped and scored by a multinomial logistic regression on unigrams and bigrams. Each sentence is
scored separately, so a statement is not diluted by the rest of its paragraph or negated by an unrelated "not". In
addition to the licence families, there is a class for non-licence text and an ``unknown`` class for unlisted licences;
both are calibrated on held-out sentence templates (``licence_training``). A prediction is confirmed only if the words
also align with one of that family's templates (``licence_templates``).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lastleg.llm.batches import limit_batch_bytes
from lastleg.llm.licence_families import FAMILIES, LicenceFamily
from lastleg.llm.licence_templates import TokenizedText, TemplateMatch, TemplateMatcher
from lastleg.llm.licence_training import NO_LICENCE, LicenceClassifier, train_classifier
from lastleg.llm.licence_words import split_sentences

_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
# Sampled sentences that match at least this fraction of a template are excluded from the negative examples.
_SUSPECT_MATCH_THRESHOLD = 0.5
_SENTENCES_PER_STEP = 50_000


@dataclass(frozen=True)
class LicenceModel:
    """A classifier that predicts licence families, and the templates that confirm its predictions."""

    classifier: LicenceClassifier
    templates: TemplateMatcher

    def scan(
        self, texts: pa.Array, min_probability: float, min_share: float
    ) -> pa.ListArray:
        """Return the findings for each text. Template matching runs only on texts with a candidate sentence."""
        sentences, text_indices, byte_offsets = split_sentences(texts)
        findings = [[] for _ in range(len(texts))]
        for text_index, candidates in groupby(
            self._examined(sentences, min_probability),
            lambda candidate: text_indices[candidate[0]],
        ):
            doc = TokenizedText(texts[text_index].as_py())
            predictions = {}
            for sentence_index, probs in candidates:
                sentence = doc.words_in(
                    byte_offsets[sentence_index],
                    sentences[sentence_index].as_buffer().size,
                )
                predictions.update(
                    self._predictions(doc, sentence, probs, min_probability, min_share)
                )
            findings[text_index] = list(self._findings(doc, predictions, min_share))
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    def _examined(
        self, sentences: pa.Array, min_probability: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and class probabilities of each sentence that may state a licence."""
        for start in range(0, len(sentences), _SENTENCES_PER_STEP):
            probs = self.classifier.probabilities(
                sentences[start : start + _SENTENCES_PER_STEP]
            )
            yield from (
                (start + row, probs[row])
                for row in np.flatnonzero(1 - probs[:, 0] >= min_probability)
            )

    def _predictions(
        self,
        doc: TokenizedText,
        sentence: range,
        probs: np.ndarray,
        min_probability: float,
        min_share: float,
    ) -> list[tuple[TemplateMatch, float]]:
        """Return the best match and the probability for each family that is confirmed or likely in a sentence."""
        class_probs = dict(zip(self.classifier.classes, probs.tolist(), strict=True))
        no_licence_prob = class_probs.pop(NO_LICENCE)
        candidate_families = {
            family
            for family, prob in class_probs.items()
            if prob >= min_probability * (prob + no_licence_prob)
        }
        likely_families = {
            family for family, prob in class_probs.items() if prob > 0.5 and sentence
        }

        matches = self.templates.statements(doc, sentence, min_share)
        matches.sort(key=lambda match: (match.share, len(match.words)))
        # Confirm by span so that both licences in a dual-licence grant are accepted or rejected together.
        confirmed_spans = {
            match.words
            for match in matches
            if match.share >= min_share and match.family in candidate_families
        }
        best_matches = {
            family: TemplateMatch(family, "nothing", 0.0, sentence)
            for family in likely_families
        }
        best_matches |= {
            match.family: match
            for match in matches
            if match.words in confirmed_spans or match.family in likely_families
        }
        return [
            (best_matches[family], class_probs[family])
            for family in sorted(best_matches)
        ]

    def _findings(
        self,
        doc: TokenizedText,
        predictions: dict[TemplateMatch, float],
        min_share: float,
    ) -> Iterator[tuple]:
        incidental = self.templates.incidental(list(predictions), min_share)
        line_ends = np.flatnonzero(np.frombuffer(doc.data, np.uint8) == ord("\n"))
        for match, prob in predictions.items():
            if match not in incidental:
                line_index = line_ends.searchsorted(doc.starts[match.words.start])
                yield line_index, match.family, prob, match.share, match.share >= min_share


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    sample_sentences: int = 2000,
) -> LicenceModel:
    """Train the classifier on synthetic licence statements, with mentions, negated grants and corpus text as negatives.

    Up to ``sample_sentences`` sentences of any length are sampled from ``docs`` by hash, and those that resemble a
    template are discarded. If the corpus is empty, only the built-in negative examples are used.
    """
    matcher = TemplateMatcher(families)

    def is_non_licence_text(text: str) -> bool:
        doc = TokenizedText(text)
        matches = matcher.statements(
            doc, range(len(doc.words)), _SUSPECT_MATCH_THRESHOLD
        )
        return all(match.share < _SUSPECT_MATCH_THRESHOLD for match in matches)

    negatives = list(
        filter(is_non_licence_text, _sample_sentences(docs, sample_sentences))
    )
    return LicenceModel(
        train_classifier(docs.sparkSession, families, negatives), matcher
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.1,
    min_template_share: float = 0.7,
) -> DataFrame:
    """Add ``findings`` and ``licences`` columns to every row, replacing any existing columns with those names.

    A sentence is a candidate if its probability of stating any licence is at least ``min_probability``. The default
    is low because a template match is strong evidence on its own. A ``family`` that reaches this probability relative
    to non-licence text is ``confirmed`` if its ``template_share`` is at least ``min_template_share``. The share is the
    fraction of a notice's words matched in order, or 1 for a licence name within a grant.

    ``findings`` contains every family that is confirmed or has a probability above 0.5. ``paragraph`` is the
    zero-based line on which the finding starts. Licences outside the listed families are reported as ``unknown``.
    Licences that are only cited in another licence's full text are excluded, as is "All rights reserved" next to
    another statement.

    ``licences`` lists the confirmed families, sorted by name. Both columns are empty if the text is null, empty or
    has no licence. Texts are never truncated, and rows are not deduplicated.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = (
            batch["text"]
            for batch in limit_batch_bytes([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [model.scan(chunk, min_probability, min_template_share) for chunk in chunks]
        )

    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return docs.withColumn("findings", scan("text")).withColumn(
        "licences", F.sort_array(F.array_distinct(confirmed_families))
    )


def _sample_sentences(docs: DataFrame, max_sentences: int) -> list[str]:
    sampled_docs = docs.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() // max_sentences + 1)) == 0
    )
    sentences = sampled_docs.select(
        F.explode(F.split("text", r"(?<=[.!?])\s|\n")).alias("sentence")
    )
    return [
        row.sentence
        for row in sentences.distinct()
        .orderBy(F.xxhash64("sentence"))
        .take(max_sentences)
    ]
