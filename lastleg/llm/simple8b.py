"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of each word are a selector giving the number of values packed into the 60-bit payload, starting
from the lowest bits. A value wider than 60 bits is escaped: it is stored unpacked after its block's coded words,
and an escape word holds its relative offset. Blocks are encoded independently, so any contiguous range of them
can be decoded on its own in one vectorized pass.
"""

from __future__ import annotations

import numpy as np

from lastleg.llm.batches import lengths_to_offsets, ranges

BLOCK_VALUES = 2048
# Per block: the offset of its first word, its value count, and the number of coded words before its escaped values.
BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("n_values", "<i4"), ("n_coded", "<i4")])
# Values per word and bits per value, indexed by selector. The last selector is the escape.
SELECTOR_COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE_SELECTOR = 15
_PAYLOAD_BITS = 60
_END_SENTINEL = 255


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the 64-bit words and the block table."""
    densest_selectors = _find_densest_selectors(values)
    word_starts = _find_word_starts(densest_selectors, len(values))
    selectors = densest_selectors[word_starts]
    coded_words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.setdiff1d(selectors, ESCAPE_SELECTOR):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = coded_words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[starts + slot].astype(np.uint64) << int(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        coded_words[word_indices] = packed

    blocks = np.zeros(-(-len(values) // BLOCK_VALUES), BLOCK_DTYPE)
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    n_escaped = np.bincount(
        word_starts[escape_indices] // BLOCK_VALUES, minlength=len(blocks)
    )
    blocks["n_coded"] = np.bincount(word_starts // BLOCK_VALUES, minlength=len(blocks))
    blocks["n_values"] = np.minimum(
        len(values) - np.arange(len(blocks)) * BLOCK_VALUES, BLOCK_VALUES
    )
    blocks["offset"] = lengths_to_offsets(blocks["n_coded"] + n_escaped)[:-1]

    coded_positions = ranges(blocks["offset"], blocks["n_coded"])
    escaped_positions = ranges(blocks["offset"] + blocks["n_coded"], n_escaped)
    coded_words[escape_indices] |= (
        escaped_positions - coded_positions[escape_indices]
    ).astype(np.uint64)
    words = np.empty(len(coded_words) + len(escape_indices), "<u8")
    words[coded_positions], words[escaped_positions] = (
        coded_words,
        values[word_starts[escape_indices]],
    )
    return words, blocks


def decode(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks. ``words`` must start at the first block's offset."""
    coded_positions = ranges(blocks["offset"] - blocks["offset"][:1], blocks["n_coded"])
    coded_words = words[coded_positions]
    selectors = (coded_words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    if word_starts[-1] != blocks["n_values"].sum():
        raise ValueError("the words do not hold as many values as their blocks should")

    values = np.empty(word_starts[-1], np.uint64)
    for selector in np.unique(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_BIT_WIDTHS[selector])
        starts = word_starts[word_indices]
        packed = coded_words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[starts + slot] = packed >> slot * width & (1 << width) - 1
        if selector == ESCAPE_SELECTOR:
            values[starts] = words[
                coded_positions[word_indices] + values[starts].astype(np.int64)
            ]
    return values


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values without crossing a block boundary."""
    bit_widths = np.full(
        -(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, _END_SENTINEL, np.uint8
    )
    # Float rounding can only overestimate a bit width, and widths below 54 bits are exact.
    bit_widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    max_widths = bit_widths.reshape(-1, BLOCK_VALUES)
    window_size = 1
    selectors = np.full(max_widths.shape, ESCAPE_SELECTOR, np.uint8)
    # Values that fit one selector also fit every sparser one, so counting the selectors that fit gives the densest.
    for count, width in zip(
        SELECTOR_COUNTS[:ESCAPE_SELECTOR][::-1].tolist(),
        SELECTOR_BIT_WIDTHS[:ESCAPE_SELECTOR][::-1].tolist(),
        strict=True,
    ):
        shifted = np.pad(
            max_widths[:, count - window_size :],
            ((0, 0), (0, count - window_size)),
            constant_values=_END_SENTINEL,
        )
        max_widths = np.maximum(max_widths, shifted)
        window_size = count
        fits = max_widths <= width
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()


def _find_word_starts(densest_selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of the first value in each word under greedy packing.

    Packing is sequential within a block, so the loop is vectorized across blocks.
    """
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[densest_selectors[positions]]
        positions = positions[(positions % BLOCK_VALUES > 0) & (positions < n_values)]
    return np.flatnonzero(is_start)
