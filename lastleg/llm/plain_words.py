"""A tokenizer fast path for plain words, defined as a space followed only by Latin letters.

For such words, most normalizers and pre-tokenizers amount to a per-character mapping, yet take three times as
long to run as the model itself. This module computes the mapping once and passes words directly to the model.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))


@dataclass(frozen=True)
class PlainWordTokenizer:
    """A tokenizer's ``model``, with a translation table (``spelling``) for the space and each letter."""

    model: Model
    spelling: dict[int, str]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordTokenizer | None:
        """Build the fast path, or return ``None`` if any letter pair is split or rewritten, or an added token is plain."""
        if any(
            set(token.content) <= {" ", *LETTERS}
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return None
        char_map = {
            ord(letter): "".join(_pre_tokenize(tokenizer, letter)) for letter in LETTERS
        }
        char_map[ord(" ")] = "".join(_pre_tokenize(tokenizer, " a")).removesuffix(
            char_map[ord("a")]
        )
        all_pairs = " " + "".join(map("".join, product(LETTERS, repeat=2)))
        is_char_mapping = _pre_tokenize(tokenizer, all_pairs) == [
            all_pairs.translate(char_map)
        ]
        return cls(tokenizer.model, char_map) if is_char_mapping else None

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word, packed as bytes."""
        translated = (
            word.translate(self.spelling)
            for word in words.to_numpy(zero_copy_only=False)
        )
        tokenized = map(self.model.tokenize, translated)
        return pa.array(
            [
                array("I", [token.id for token in tokens]).tobytes()
                for tokens in tokenized
            ],
            pa.binary(),
        )


def plain_word_mask(words: pa.Array) -> np.ndarray:
    """Return a boolean mask that is true for plain words."""
    return pc.match_substring_regex(words, rf"\A [{LETTERS}]+\z").to_numpy(
        zero_copy_only=False
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
