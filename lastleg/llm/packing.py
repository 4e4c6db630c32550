"""Pack documents into fixed-length training sequences using Karmarkar-Karp differencing.

Each document first fills as many full sequences as it can. Its remainder goes into a pool, which multiway
differencing distributes across windows of near-equal load. Pools of about a hundred windows pack as tightly
as much larger ones, so each task packs its own partition and tokens are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lastleg.llm.batches import limit_batch_bytes, lengths_to_offsets, chunk_ranges
from lastleg.llm.corpus import deduplicate_by_doc_id, select_texts
from lastleg.llm.differencing import balance_windows
from lastleg.llm.tokenizing import TOKEN_ID_DTYPE, TokenizationConfig

SEQUENCE_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>"""
_POOL_WINDOWS = 128
_CUTS_PER_ATTEMPT = 8


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at ``start``. ``document`` is the document's index in its batch."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenization: TokenizationConfig,
    capacity: int = 1024,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, token ``ids`` and document ``pieces``.

    ``ids`` holds ``capacity`` little-endian 32-bit integers, padded with the end token. Every document token
    belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0. Sequence ids are unique
    but not consecutive. Remainders are split further only if a pool's padding would exceed ``max_padding`` of
    its tokens by a full sequence; pass ``math.inf`` to disable splitting.

    Null or empty text encodes to just the end token. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by it. Texts are never truncated, other columns are ignored, and empty input yields no tokens.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive, and max_padding not negative")
    get_encoder = tokenization.on_executors(docs.sparkSession)
    pad_id = tokenization.end_id

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for batch in limit_batch_bytes(batches):
            token_ids, offsets = get_encoder().encode(batch["text"])
            windows = plan_windows(np.diff(offsets), capacity, max_padding)
            yield _build_sequence_batch(
                windows, next_id, batch["doc_id"], token_ids, offsets, capacity, pad_id
            )
            next_id += len(windows)

    # Sort so that packing is deterministic across task retries.
    return (
        select_texts(deduplicate_by_doc_id(docs))
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def plan_windows(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Return the pieces assigned to each sequence, given the documents' lengths in tokens."""
    remainder_lengths = lengths % capacity
    n_pools = max(round(remainder_lengths.sum() / (capacity * _POOL_WINDOWS)), 1)
    windows: list[list[Piece]] = []
    for pool_start, pool_end in chunk_ranges(
        remainder_lengths, remainder_lengths.sum() // n_pools + 1
    ):
        remainders = []
        for doc_index, length in enumerate(
            lengths[pool_start:pool_end].tolist(), pool_start
        ):
            aligned_length = length - length % capacity
            windows += [
                [Piece(doc_index, start, capacity)]
                for start in range(0, aligned_length, capacity)
            ]
            if aligned_length < length:
                remainders.append(
                    Piece(doc_index, aligned_length, length - aligned_length)
                )
        windows += _pack_pool(
            remainders, capacity, max_padding * lengths[pool_start:pool_end].sum()
        )
    return windows


def _pack_pool(
    pieces: list[Piece], capacity: int, padding_budget: float
) -> list[list[Piece]]:
    """Pack pieces starting from the minimum number of windows, adding more until none overflows.

    Once the padding budget is exhausted, split the excess off the fullest windows instead. The resulting
    small pieces help differencing balance the next attempt.
    """
    total_tokens = sum(piece.length for piece in pieces)
    n_windows = math.ceil(total_tokens / capacity)
    max_windows = math.ceil(
        min((total_tokens + padding_budget) / capacity, len(pieces))
    )
    while True:
        windows = balance_windows([piece.length for piece in pieces], n_windows)
        overflows = [
            (load - capacity, indices) for load, indices in windows if load > capacity
        ]
        if not overflows:
            return [sorted(pieces[i] for i in indices) for _, indices in windows]
        if n_windows < max_windows:
            n_windows = min(
                n_windows
                + math.ceil(sum(excess for excess, _ in overflows) / capacity),
                max_windows,
            )
        elif not sum(
            _split_overflow(pieces, indices, excess)
            for excess, indices in overflows[:_CUTS_PER_ATTEMPT]
        ):
            n_windows += 1


def _split_overflow(pieces: list[Piece], indices: tuple[int, ...], excess: int) -> bool:
    """Split the excess into a new piece, preferring an already split document. Return whether a split was made."""
    split_index = max(
        indices,
        key=lambda i: (
            pieces[i].length > excess and pieces[i].start > 0,
            pieces[i].length,
        ),
    )
    doc_index, start, length = pieces[split_index]
    head_length = length - excess if length > excess else length // 2
    if head_length:
        pieces[split_index] = Piece(doc_index, start, head_length)
        pieces.append(Piece(doc_index, start + head_length, length - head_length))
    return head_length > 0


def _build_sequence_batch(
    windows: list[list[Piece]],
    first_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.RecordBatch:
    sequences = np.full((len(windows), capacity), pad_id, TOKEN_ID_DTYPE)
    piece_rows, token_counts = [], []
    for sequence, window in zip(sequences, windows, strict=True):
        n_tokens = 0
        for doc_index, start, length in window:
            source_offset = offsets[doc_index] + start
            sequence[n_tokens : n_tokens + length] = token_ids[
                source_offset : source_offset + length
            ]
            piece_rows.append((doc_index, start, length, n_tokens))
            n_tokens += length
        token_counts.append(n_tokens)

    doc_indices, *span_columns = np.array(piece_rows, np.int64).T
    fields = [doc_ids.take(doc_indices), *span_columns, np.diff(offsets)[doc_indices]]
    pieces = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "offset", "doc_tokens"]
    )
    return pa.record_batch(
        {
            "sequence_id": np.arange(first_id, first_id + len(windows)),
            "n_tokens": token_counts,
            "ids": pa.array(
                [sequence.tobytes() for sequence in sequences], pa.binary()
            ),
            "pieces": pa.ListArray.from_arrays(
                lengths_to_offsets([len(window) for window in windows]), pieces
            ),
        }
    )
