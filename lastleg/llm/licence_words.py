"""Sentence splitting, tokenization and n-gram indexing for the licence scanner."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastleg.llm.batches import (
    normalize_ascii,
    flatten_to_bytes,
    split_words,
    strings_from_buffers,
)

WORD_CHARS = ascii_lowercase + digits
# All numbers and versions are normalized to this token.
NUMBER_TOKEN = "0"
# "t" is what remains of "n't" after tokenization.
NEGATIONS = frozenset(
    {"not", "no", "never", "cannot", "t", "neither", "nor", "none", "nothing"}
)
# Non-breaking and fixed-width spaces, dashes, quotation marks and the copyright sign.
_TYPOGRAPHIC_CHARS = "[\u00a0\u00a9\u2000-\u203f]"
_ARTICLES = ("a", "an", "the")


def normalize_spellings(words: pa.Array) -> pa.Array:
    """Normalize lowercase words by spelling "licence" as "license" and replacing numbers and versions with a token."""
    words = pc.replace_substring_regex(
        pc.replace_substring(words, "licenc", "licens"), r"^v?\d+$", NUMBER_TOKEN
    )
    return pc.replace_substring_regex(
        words, r"^([al]?gpl|mpl|apache|bsd)v?\d+$", rf"\1v{NUMBER_TOKEN}"
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all sentences, the index of each one's source text, and its byte offset within that text.

    A sentence ends at ".", "!" or "?" not followed by a letter or digit, or at a paragraph break (a line with no
    letters or digits). Other line breaks are ignored, so the result does not depend on line wrapping.
    """
    data, offsets = flatten_to_bytes(texts)
    punctuation_ends = (
        np.flatnonzero(
            (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
        )
        + 1
    )
    newlines = np.flatnonzero(data == ord("\n"))
    is_word_char = flatten_to_bytes(normalize_ascii(texts, WORD_CHARS))[0] != ord(" ")
    blank_lines = newlines[~np.logical_or.reduceat(is_word_char, newlines)]
    boundaries = np.unique(
        np.concatenate(
            [offsets, punctuation_ends[~is_word_char[punctuation_ends]], blank_lines]
        )
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return (
        strings_from_buffers(data, boundaries),
        text_indices,
        boundaries[:-1] - offsets[text_indices],
    )


class NGramVocabulary:
    """Map the unigrams and bigrams of the given texts to feature IDs. Out-of-vocabulary n-grams are ignored.

    A word that precedes the first word of any of the ``names`` produces an extra feature shared by all names, so
    context learned for one licence generalizes to the others.
    """

    def __init__(self, texts: Sequence[str], names: Sequence[str]) -> None:
        self._words = _words(pa.array([*texts, *names]))[0].unique()
        word_ids, offsets = self._numbered(pa.array(names, pa.string()))
        self._starts_name = np.isin(
            np.arange(len(self._words)), word_ids[offsets[:-1] + 1]
        )
        self._starts_name[
            pc.equal(self._words, NUMBER_TOKEN).to_numpy(zero_copy_only=False)
        ] = False
        self._codes = np.unique(self._encode(pa.array(texts))[1])
        self.size = len(self._codes)

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, offsets = _words(texts)
        return (
            pc.index_in(words, self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[word_indices],
            offsets,
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_ids, offsets = self._numbered(texts)
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions]
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        bigram_starts = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(text_indices) == 0)
        )
        bigram_codes = (word_ids[bigram_starts] + 1) * len(self._words) + word_ids[
            bigram_starts + 1
        ]
        before_name = bigram_starts[self._starts_name[word_ids[bigram_starts + 1]]]
        codes = np.concatenate([word_ids, bigram_codes, ~word_ids[before_name]])
        return (
            np.concatenate(
                [text_indices, text_indices[bigram_starts], text_indices[before_name]]
            ),
            codes,
        )

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-vocabulary n-grams in CSR format: concatenated feature IDs and each text's offset."""
        text_indices, codes = self._encode(texts)
        features = np.searchsorted(self._codes, codes).clip(max=self.size - 1)
        flat_indices = np.sort(
            (text_indices * self.size + features)[self._codes[features] == codes]
        )
        text_indices, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size
        )
        return features, np.searchsorted(text_indices, np.arange(len(texts) + 1))

    def lists(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the feature IDs of each text's in-vocabulary n-grams."""
        features, offsets = self.find(pa.array(texts, pa.string()))
        return [features[start:end].tolist() for start, end in pairwise(offsets)]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the word dictionary, each token's index into it, and each text's offset.

    Articles are dropped so that a licence name forms a bigram with the word that grants it. All negations map to one
    token. Commas and text boundaries also share a token, which distinguishes a standalone name from one surrounded
    by out-of-vocabulary words.
    """
    normalized = pc.replace_substring_regex(
        normalize_ascii(texts, keep=f"{WORD_CHARS},"), _TYPOGRAPHIC_CHARS, " "
    )
    clauses = pc.replace_substring(normalized, ",", " , ").cast(pa.string())
    words, word_indices, offsets = split_words(
        pc.binary_join_element_wise(",", clauses, ",", " ")
    )
    is_article = pc.is_in(words, pa.array(_ARTICLES)).to_numpy(zero_copy_only=False)
    article_positions = np.flatnonzero(is_article[word_indices])
    words = pc.if_else(
        pc.is_in(words, pa.array(sorted(NEGATIONS))), "not", normalize_spellings(words)
    )
    return (
        words,
        np.delete(word_indices, article_positions),
        offsets - np.searchsorted(article_positions, offsets),
    )
