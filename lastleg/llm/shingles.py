"""Build word-shingle sets as 64-bit hashes and find the shingles each document shares with others."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.llm.batches import lengths_to_offsets, ranges, split_words
from lastleg.llm.census import map_with_hash_frequencies

SHARED_SETS_SCHEMA = "doc_id bigint, size bigint, twin binary, shared array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets."""
    words, word_indices, word_offsets = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that texts with fewer than ``width`` words need no special case.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], n_words)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
    )[word_indices]

    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def shingles_of_shard(width: int, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``build_shingle_sets`` to the shard's ``text`` column."""
    return build_shingle_sets(shard["text"].combine_chunks(), width)


def compute_shared_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's shingle set ``size`` and the shingles ``shared`` with other documents, rarest first.

    ``shared`` is null if less than ``percent`` of the set is shared, since no other document can then reach the
    similarity threshold. Documents with the same size and shared shingles have the same ``twin`` digest.
    """
    build_shingles = partial(shingles_of_shard, width)
    filter_shared = partial(_filter_shared_shingles, percent)
    return map_with_hash_frequencies(
        texts, F.octet_length("text"), build_shingles, filter_shared, SHARED_SETS_SCHEMA
    )


def _filter_shared_shingles(
    percent: int,
    shard: pa.Table,
    hashes: np.ndarray,
    offsets: np.ndarray,
    commonness: np.ndarray,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(commonness > 0)[offsets])
    digests = [None] * len(sizes)
    shared = [None] * len(sizes)
    for row in np.flatnonzero((sizes > 0) & (100 * n_shared >= percent * sizes)):
        frequency_order = offsets[row] + np.argsort(
            commonness[offsets[row] : offsets[row + 1]], kind="stable"
        )
        shared[row] = hashes[frequency_order[-n_shared[row] :]].view(np.int64)
        digests[row] = xxhash.xxh3_128_digest(
            shared[row].tobytes(), seed=int(sizes[row])
        )
    columns = {
        "twin": pa.array(digests, pa.binary()),
        "shared": pa.array(shared, pa.list_(pa.int64())),
    }
    return pa.table({"doc_id": shard["doc_id"], "size": sizes, **columns})
