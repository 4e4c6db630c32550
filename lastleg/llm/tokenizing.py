"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lastleg.llm.batches import flatten_to_bytes, chunk_ranges, strings_from_buffers
from lastleg.llm.plain_words import PlainWordTokenizer, plain_word_mask

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 48 << 20
_CHARS_PER_CALL = 1 << 11
# Covers cases where per-word and whole-text tokenization can differ: text boundaries, whitespace runs, punctuation
# and digits.
_PROBE_TEXT = (
    "It's  a test,\n of 12 345 Σίσυφος é \t words. \n\n The\nend,e.g.\nthis\n\n "
)


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizationConfig:
    """Tokenizer settings. Each document is encoded without adding special tokens, then ``end_id`` is appended."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> TokenizationConfig:
        """Load a ``tokenizers`` JSON file. Its contents are broadcast, so executors do not need a local copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def on_executors(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return an encoder factory for tasks to call. Each Python worker builds one encoder and reuses it across tasks."""
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})
        end_id = self.end_id

        def get_encoder() -> Encoder:
            worker_cache = broadcast.value
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["definition"], end_id)
            return worker_cache["encoder"]

        return get_encoder


class Encoder:
    """Batch tokenizer with a per-word cache.

    Most tokenizers never merge across word boundaries, and most words in a corpus repeat. Each distinct
    word is therefore encoded once, and a size-limited cache is shared across batches. If per-word encoding
    changes the token ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.binary()}
        ).empty_table()
        self._by_word = True
        self._separator = None
        self._plain_words = None
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0][
            :-1
        ].tobytes() == self._ids_of(_PROBE_TEXT)
        # A tokenizer that passes the probe does not special-case the start of a text, so words can be batched in one call.
        self._separator = (
            _find_separator_token(self._tokenizer) if self._by_word else None
        )
        self._plain_words = (
            PlainWordTokenizer.of(self._tokenizer) if self._by_word else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all documents and each document's offset."""
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = strings_from_buffers(data, boundaries).dictionary_encode()

        encoded, word_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            encoded.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding only cache misses. ``words`` must be distinct."""
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known["ids"].filter(positions.is_valid()).combine_chunks(), new_ids]
        )
        if self._known.nbytes + new_ids.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._plain_words is None:
            return self._tokenize(words)
        is_plain = plain_word_mask(words)
        ids = pa.concat_arrays(
            [
                self._tokenize(words.filter(~is_plain)),
                self._plain_words.encode(words.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start, end in chunk_ranges(
            pc.utf8_length(words).to_numpy(), _CHARS_PER_CALL
        ):
            ids += self._as_one_text(texts[start:end]) or map(
                self._ids_of, texts[start:end]
            )
        return pa.array(ids, pa.binary())

    def _as_one_text(self, words: list[str]) -> list[bytes] | None:
        """Encode the words in one call, joined by a separator token. Return ``None`` if there is none or a word contains it."""
        if self._separator is None:
            return None
        ids = self._ids_of(self._separator.join(words))
        separator_indices = np.flatnonzero(
            np.frombuffer(ids, TOKEN_ID_DTYPE)
            == self._tokenizer.token_to_id(self._separator)
        )
        boundaries = [
            -TOKEN_ID_DTYPE.itemsize,
            *(separator_indices * TOKEN_ID_DTYPE.itemsize).tolist(),
            len(ids),
        ]
        parts = [
            ids[start + TOKEN_ID_DTYPE.itemsize : end]
            for start, end in pairwise(boundaries)
        ]
        return parts if len(parts) == len(words) else None

    def _ids_of(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()


def _find_separator_token(tokenizer: Tokenizer) -> str | None:
    """Return the shortest special token that matches in any context and does not strip adjacent whitespace."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    candidates = (
        token
        for token in added_tokens
        if not (token.normalized or token.single_word or token.lstrip or token.rstrip)
    )
    return min(
        (token.content for token in candidates if token.special), key=len, default=None
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: a space after a visible character, or a period, comma or newline after a lowercase letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    # No two-byte UTF-8 character with a lead byte in 0xC3-0xDF is whitespace.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_delimiter = (
        (current == ord(".")) | (current == ord(",")) | (current == ord("\n"))
    )
    is_boundary[2:-1] = (
        current == ord(" ")
    ) & after_visible | is_delimiter & after_letter
    return is_boundary
