"""Language identification using unigram models over subword pieces, marginalised over segmentations.

Each language has its own piece probabilities over a fixed, shared vocabulary, trained by expectation-maximisation
(as in Kudo, "Subword regularization", 2018). The forward algorithm sums a text's likelihood over all segmentations,
so no language is scored on a segmentation that suits another.

Text is lowercased, and ASCII digits and punctuation act as word separators. Pieces do not cross word boundaries, so
the likelihood factorises over words and each distinct word is scored once per batch.

Comparing known languages cannot detect out-of-distribution text. For that, each language has a fit threshold
(``floors``): the per-character likelihood reached by nearly all of its held-out text. A text fits if most of its
bytes are in words that reach the threshold of at least one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastleg.llm.batches import (
    normalize_ascii,
    limit_batch_bytes,
    split_words,
    chunk_ranges,
)
from lastleg.llm.corpus import staging
from lastleg.llm.piece_lattice import Lattice, PieceTrie

UNDETERMINED = "und"
_SMOOTHING = 0.05
_LATTICE_BYTES = 1 << 16
# Hold out every nth sampled document. Fit thresholds use this byte-weighted quantile of their scores, binned by step.
_HELD_OUT_EVERY = 5
_UNDER_FLOOR = 0.05
_FLOOR_STEP = 0.01
# Allow this many more bytes below the threshold than above it, so that a rare word or two cannot reject a text.
_FIT_TOLERANCE_BYTES = 12
_PREDICTION_SCHEMA = "lang_pred string, score double, fits boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probs`` has one row per trie piece and one column per language. ``floors`` has one threshold per language.
    """

    trie: PieceTrie
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray
    floors: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable language (``lang_pred``), its probability (``score``) and ``fits`` flag."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        fits = np.zeros(len(texts), bool)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            words, occurrences, offsets = _words(texts)
            word_scores = self.word_log_likelihoods(words)
            text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
            totals = np.column_stack(
                [
                    np.bincount(text_ids, column[occurrences], len(texts))
                    for column in word_scores.T
                ]
            )
            log_joint = totals + self.log_priors
            top_lang = log_joint.argmax(axis=1)
            has_threshold = np.isfinite(self.floors)
            labels[has_letter] = top_lang[has_letter]
            scores[has_letter] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letter
                ]
            )
            word_fits = (
                word_scores >= self.floors * _char_lengths_with_space(words)[:, None]
            )[:, has_threshold].any(axis=1)
            byte_margin = np.bincount(
                text_ids,
                (np.where(word_fits, 1, -1) * _byte_lengths_with_space(words))[
                    occurrences
                ],
                len(texts),
            )
            fits = has_letter & (
                (byte_margin >= -_FIT_TOLERANCE_BYTES) | ~has_threshold[top_lang]
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, scores, fits], ["lang_pred", "score", "fits"]
        )

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per word and one column per language."""
        return np.vstack(
            [
                lattice.log_likelihoods(self.log_probs)
                for _, lattice in _iter_lattices(self.trie, words)
            ]
        )


def train_language_model(
    labelled: DataFrame,
    trie: PieceTrie,
    documents_per_language: int = 2000,
    passes: int = 3,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model on rows with non-null ``text`` and ``lang``. If there are none, the model has no languages.

    Priors are computed from all such rows. Piece probabilities are fitted on up to ``documents_per_language`` full
    texts per language, sampled by a hash of ``doc_id``. Each of the ``passes`` is a Spark job over their word counts.
    One fifth of the sample is held out of all but the last pass to calibrate the fit thresholds; a language with
    fewer than five texts gets no threshold.

    Each task receives four bytes per piece and language. To guard against a free-text column being used as labels,
    more than ``max_languages`` distinct values raise ``ValueError``; languages are never silently dropped.
    """
    if passes < 2:
        raise ValueError(
            "it takes two passes: one before the held-out texts are measured, and one after"
        )
    rows = labelled.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    doc_counts = dict(
        rows.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages = {max_languages} values")
    uniform = np.full((trie.size, len(doc_counts)), -np.log(trie.size), np.float32)
    model = LanguageModel(
        trie,
        tuple(doc_counts),
        np.log(list(doc_counts.values())),
        uniform,
        np.full(len(doc_counts), -np.inf),
    )
    if not doc_counts:
        return model

    with staging(labelled.sparkSession, "languages") as stage:
        sample = _sample_rows(rows, doc_counts, documents_per_language)
        batch_counts = sample.mapInArrow(
            _count_words, "lang string, word string, count bigint, held_out bigint"
        )
        words = stage(
            batch_counts.groupBy("lang", "word").agg(
                *(F.sum(name).alias(name) for name in ("count", "held_out"))
            )
        )
        train_words = words.withColumn(
            "count", F.col("count") - F.col("held_out")
        ).where("count > 0")
        for _ in range(passes - 1):
            model = _reestimate_log_probs(model, train_words)
        return _reestimate_log_probs(
            replace(
                model,
                floors=_compute_fit_thresholds(model, words.where("held_out > 0")),
            ),
            words,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, replacing existing columns with those names.

    Predictions depend only on the text, which is never truncated. Ties are broken by language name. Null text, text
    with no letters, and any text scored by a model with no languages get ``und`` and a score of 0.
    """
    prediction = F.col("prediction")
    row = (
        F.col("row")
        .withField("lang_pred", prediction["lang_pred"])
        .withField("score", prediction["score"])
    )
    return _with_prediction(docs, model).select(row.alias("row")).select("row.*")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` and fit the known languages.

    Noise and unknown scripts do not fit, but text that only quotes them or that mixes known languages does. A model
    with no languages has no basis for rejecting text, so it keeps every row that contains a letter.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    accepted = F.col("prediction.fits") & (F.col("prediction.score") >= min_score)
    return _with_prediction(docs, model).where(accepted).select("row.*")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(batch["text"])
                for batch in limit_batch_bytes([pa.record_batch({"text": texts})])
            ]
        )

    return docs.select(F.struct("*").alias("row"), predict("text").alias("prediction"))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, occurrences, offsets = split_words(
        normalize_ascii(texts, keep=ascii_lowercase)
    )
    return pc.utf8_lower(words), occurrences, offsets


def _byte_lengths_with_space(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() + 1


def _char_lengths_with_space(words: pa.Array) -> np.ndarray:
    return pc.utf8_length(words).to_numpy() + 1


def _iter_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    for start, end in chunk_ranges(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        yield slice(start, end), Lattice(trie, words[start:end])


def _sample_rows(rows: DataFrame, doc_counts: dict[str, int], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows per language, prefiltering map-side so the window sees only about that many."""
    unit_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    fractions = F.create_map(
        *map(
            F.lit,
            chain.from_iterable(
                (lang, limit / count) for lang, count in doc_counts.items()
            ),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(unit_hash, "text")
    )
    return (
        rows.where(unit_hash < fractions[F.col("lang")])
        .withColumn("place", row_number)
        .where(F.col("place") <= limit)
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(limit_batch_bytes(batches)):
        words, occurrences, offsets = _words(batch["text"])
        is_held_out = np.repeat(
            batch["place"].to_numpy() % _HELD_OUT_EVERY == 0, np.diff(offsets)
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(words)),
                "word": words.cast(pa.string()),
                "count": np.bincount(occurrences, minlength=len(words)),
                "held_out": np.bincount(occurrences[is_held_out], minlength=len(words)),
            }
        )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(model.log_probs.shape)
    for lang, batch in _split_by_language(batches):
        lang_index = model.languages.index(lang)
        word_counts = batch["count"].to_numpy()
        for chunk, lattice in _iter_lattices(model.trie, batch["word"]):
            piece_counts[:, lang_index] += lattice.expected_counts(
                model.log_probs[:, lang_index], word_counts[chunk]
            )
    flat_indices = np.flatnonzero(piece_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "uses": piece_counts.flat[flat_indices]}
    )


def _reestimate_log_probs(model: LanguageModel, words: DataFrame) -> LanguageModel:
    expected_counts = words.mapInArrow(
        partial(_compute_expected_counts, model), "cell bigint, uses double"
    )
    totals = expected_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.full(model.log_probs.shape, _SMOOTHING)
    piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    return replace(
        model,
        log_probs=np.log(piece_counts / piece_counts.sum(axis=0)).astype(np.float32),
    )


def _compute_fit_thresholds(model: LanguageModel, held_out: DataFrame) -> np.ndarray:
    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            lang_model = replace(
                model, log_probs=model.log_probs[:, [model.languages.index(lang)]]
            )
            score_per_char = lang_model.word_log_likelihoods(batch["word"])[
                :, 0
            ] / _char_lengths_with_space(batch["word"])
            n_bytes = (
                _byte_lengths_with_space(batch["word"]) * batch["held_out"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "steps": score_per_char // _FLOOR_STEP,
                    "bytes": n_bytes,
                }
            )

    scored = held_out.mapInArrow(score_words, "lang string, steps double, bytes bigint")
    quantiles = dict(
        scored.groupBy("lang")
        .agg(F.percentile("steps", _UNDER_FLOOR, F.col("bytes")))
        .collect()
    )
    return np.array(
        [quantiles.get(lang, -np.inf) * _FLOOR_STEP for lang in model.languages]
    )
