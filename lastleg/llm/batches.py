"""Helpers for converting between Arrow and NumPy inside a task, using size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 4 << 20


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` bytes of ``text`` each. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in chunk_ranges(sizes, max_bytes):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, so release Arrow's unused memory for the executor's other work.
    pa.default_memory_pool().release_unused()


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that each total less than ``max_size``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def normalize_ascii(texts: pa.Array, keep: str) -> pa.Array:
    """Lowercase A-Z, then replace each ASCII character that is not in ``keep`` with a space."""
    ascii_codes = [
        ord(lower if (lower := chr(code).lower()) in keep else " ")
        for code in range(128)
    ]
    data, offsets = flatten_to_bytes(texts)
    return strings_from_buffers(
        np.array([*ascii_codes, *range(128, 256)], np.uint8)[data], offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the vocabulary, each token's index into it, and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.values.dictionary_encode()
    indexes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Arrow emits an empty token for an empty string and for leading or trailing whitespace.
    empty_positions = np.flatnonzero(indexes == encoded.dictionary.index("").as_py())
    return (
        encoded.dictionary,
        np.delete(indexes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
