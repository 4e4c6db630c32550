"""Train the licence classifier and calibrate it on held-out sentence templates."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import SparkSession

from lastleg.llm import licence_wordings as wordings
from lastleg.llm.licence_families import LicenceFamily
from lastleg.llm.licence_templates import UNKNOWN
from lastleg.llm.licence_words import NGramVocabulary
from lastleg.session import create_literal_df, run_concurrently

NO_LICENCE = "none"
_HELD_OUT_EVERY = 5
# Number of examples generated per sentence template (for each family), per notice and per hard negative.
_PER_WORDING = 6
_PER_NOTICE = 40
_PER_LOOKALIKE = 8
_MIN_WORDS_TO_TRUNCATE = 16
_AUXILIARY_VERB_PATTERN = re.compile(r"\b(is|are|may|can) ")


class Example(NamedTuple):
    """A labelled sentence. ``held_out`` is true if its template is reserved for calibration."""

    label: str
    text: str
    held_out: bool


@dataclass(frozen=True)
class LicenceClassifier:
    """A linear classifier over n-gram features.

    ``classes`` lists ``none`` (non-licence text), ``unknown`` (an unlisted licence) and then the licence families.
    """

    classes: tuple[str, ...]
    ngrams: NGramVocabulary
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return logits with shape ``(n_texts, n_classes)``."""
        features, offsets = self.ngrams.find(texts)
        logits = np.tile(self.intercepts, (len(texts), 1))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        logits[nonempty_rows] += np.add.reduceat(
            self.weights[features], offsets[nonempty_rows]
        )
        return logits

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape ``(n_texts, n_classes)``."""
        return np.exp(_log_softmax(self.logits(texts)))


def train_classifier(
    spark: SparkSession, families: Mapping[str, LicenceFamily], negatives: Sequence[str]
) -> LicenceClassifier:
    """Train a classifier on all examples, calibrated using a second fit that holds out a fifth of the templates."""
    examples = list(make_examples(families, negatives))
    train_set, holdout_set = (
        [example for example in examples if example.held_out == held_out]
        for held_out in (False, True)
    )
    names = [
        name
        for family in families.values()
        for name in (*family.names, *family.short_names)
    ]
    ngrams = NGramVocabulary(
        [example.text for example in make_examples(families, [])], names
    )
    fit = partial(_fit_classifier, spark, (NO_LICENCE, UNKNOWN, *families), ngrams)
    calibration_model, final_model = run_concurrently(
        spark, lambda: fit(train_set), lambda: fit(examples)
    )
    scale, biases = fit_calibration(calibration_model, holdout_set)
    weights = np.ascontiguousarray(scale * final_model.weights, np.float32)
    return replace(
        final_model,
        weights=weights,
        intercepts=(scale * final_model.intercepts + biases).astype(np.float32),
    )


def fit_calibration(
    classifier: LicenceClassifier, examples: Sequence[Example]
) -> tuple[float, np.ndarray]:
    """Grid-search the global logit scale and the ``none`` and ``unknown`` biases that minimize log loss."""
    logits = classifier.logits(pa.array([example.text for example in examples]))
    label_indices = np.arange(len(examples)), [
        classifier.classes.index(example.label) for example in examples
    ]
    biases = (
        np.pad(pair, (0, len(classifier.classes) - 2))
        for pair in product(np.linspace(-2, 2, 9), repeat=2)
    )
    param_grid = product(np.geomspace(0.5, 2, 7), biases)
    return max(
        param_grid,
        key=lambda params: _log_softmax(params[0] * logits + params[1])[
            label_indices
        ].sum(),
    )


def make_examples(
    families: Mapping[str, LicenceFamily], negatives: Sequence[str]
) -> Iterator[Example]:
    """Yield examples from each family's filled-in templates and notices, the hard negatives and ``negatives``."""
    rng, context_rng = Random(0), Random(1)
    samples = [
        (NO_LICENCE, text, template_id)
        for template_id, text in enumerate(wordings.HARD_NEGATIVES)
    ] * _PER_LOOKALIKE
    for label, family in {
        UNKNOWN: LicenceFamily(
            wordings.UNLISTED_LICENCES + _generate_synthetic_names(rng)
        ),
        **families,
    }.items():
        samples += _generate_statements(label, family, rng)
    for label, text, template_id in samples:
        # Prepend non-licence text to some examples to simulate a missing sentence boundary.
        prefix = (
            f"{context_rng.choice(negatives)} "
            if negatives and context_rng.random() < 0.25
            else ""
        )
        yield Example(
            label,
            prefix + text,
            template_id is not None and template_id % _HELD_OUT_EVERY == 0,
        )
    yield from (Example(NO_LICENCE, text, False) for text in ("", *negatives))


def _generate_statements(
    label: str, family: LicenceFamily, rng: Random
) -> Iterator[tuple[str, str, int | None]]:
    """Yield ``(label, text, template_id)`` for each sentence generated for a family. Notices have no template ID."""
    all_names = (*family.names, *family.short_names * 2)
    for target_label, templates, names in (
        (label, wordings.GRANT_TEMPLATES, all_names),
        (label, wordings.CREDIT_TEMPLATES, family.names),
        (NO_LICENCE, wordings.MENTION_TEMPLATES, all_names),
    ):
        for (template_id, template), variant in product(
            enumerate(templates, start=1), range(_PER_WORDING if names else 0)
        ):
            name = names[
                (template_id * _PER_WORDING + variant) % len(names)
            ] + rng.choice(wordings.VERSION_SUFFIXES)
            prefix, suffix = (
                rng.choice(phrases + ("",) * 20)
                for phrases in (wordings.SENTENCE_PREFIXES, wordings.SENTENCE_SUFFIXES)
            )
            text = f"{prefix} {template.format(name)} {suffix}"
            yield target_label, text, template_id
            negated = _AUXILIARY_VERB_PATTERN.sub(
                rf"\1 {rng.choice(wordings.NEGATION_PHRASES)} ", template, count=1
            )
            if negated != template and target_label != NO_LICENCE and variant % 2:
                yield NO_LICENCE, negated.format(name), template_id
    for notice in (*family.notices, *family.terms) * _PER_NOTICE:
        yield label, (
            notice
            if any(name in notice for name in all_names)
            else _augment_notice(notice, rng)
        ), None


def _generate_synthetic_names(rng: Random) -> tuple[str, ...]:
    """Generate random licence names whose words each occur about once, mimicking the rare words of unlisted licences."""
    words = (
        "".join(rng.choices(ascii_lowercase, k=8))
        for _ in range(4 * len(wordings.UNLISTED_LICENCES))
    )
    return tuple(
        f"{word} {rng.choice(('', 'Public', 'Software'))} License" for word in words
    )


def _fit_classifier(
    spark: SparkSession,
    classes: tuple[str, ...],
    ngrams: NGramVocabulary,
    examples: Sequence[Example],
) -> LicenceClassifier:
    labels = (classes.index(example.label) for example in examples)
    features = (
        list(map(str, feature_ids))
        for feature_ids in ngrams.lists([example.text for example in examples])
    )
    train_df = create_literal_df(
        spark, zip(labels, features, strict=True), "label int, ngrams array<string>"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(ngrams.size))), "ngrams", "features"
    )
    regression = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False, maxIter=60
    )
    model = regression.fit(vectorizer.transform(train_df.repartition(1)))
    return LicenceClassifier(
        classes,
        ngrams,
        model.coefficientMatrix.toArray().T,
        model.interceptVector.toArray(),
    )


def _augment_notice(notice: str, rng: Random) -> str:
    """Randomly crop a long notice and drop some of its words to simulate partial copies."""
    words = notice.split()
    if len(words) < _MIN_WORDS_TO_TRUNCATE:
        return notice
    start = rng.randrange(len(words) // 2)
    return " ".join(
        word
        for word in words[start : start + rng.randint(10, len(words))]
        if rng.random() > 0.1
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
