"""Signature trees over token sets, with a dual-tree traversal to find pairs with high Jaccard similarity.

Each node stores the bitwise OR of its descendants' token bitmaps and their minimum and maximum set sizes. The
overlap of two nodes' bitmaps is an upper bound on the overlap of any two sets beneath them, so a single test can
prune all of those pairs. Each token has its own bit, so the same test is exact for two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_WORDS_PER_STEP = 1 << 20


class TreeLevel(NamedTuple):
    """The nodes at one level of the tree. Pairs of sets that share a ``settled`` bit are handled elsewhere."""

    tokens: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    settled: np.ndarray

    def take(self, indices: np.ndarray) -> TreeLevel:
        """Select the nodes at ``indices``, in the given order."""
        return TreeLevel(*(values[indices] for values in self))

    def parents(self) -> TreeLevel:
        """Build the parent level by aggregating groups of adjacent nodes."""
        group_starts = np.arange(0, len(self.tokens), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.bitwise_and)
        return TreeLevel(
            *(
                ufunc.reduceat(values, group_starts)
                for ufunc, values in zip(reducers, self, strict=True)
            )
        )


def build_bitmaps(
    tokens: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return one row of 64-bit words per set, with a bit for each token that occurs in at least two sets."""
    _, token_indices, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[token_indices]
    bits = (np.cumsum(is_shared) - 1)[token_indices[shared_mask]]
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices[shared_mask], bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps


def build_bitmaps_from_deltas(
    base_set: np.ndarray, tokens: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Like ``build_bitmaps``, for sets encoded as their symmetric difference from a sorted ``base_set``."""
    if not len(base_set):
        return build_bitmaps(tokens, set_indices, n_sets)
    positions = np.searchsorted(base_set, tokens).clip(max=len(base_set) - 1)
    is_removed = base_set[positions] == tokens
    base_bitmap = np.packbits(
        np.arange((len(base_set) // 64 + 1) * 64) < len(base_set), bitorder="little"
    ).view(np.uint64)
    bitmaps = np.tile(base_bitmap, (n_sets, 1))
    bits = positions[is_removed]
    np.bitwise_xor.at(
        bitmaps,
        (set_indices[is_removed], bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return np.hstack(
        [bitmaps, build_bitmaps(tokens[~is_removed], set_indices[~is_removed], n_sets)]
    )


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(left, right)`` leaf indices whose sets have a Jaccard similarity of at least ``percent``.

    If ``right`` is ``None``, self-join ``left`` and yield each pair once. Pruning works best when adjacent leaves
    are similar. The traversal is depth-first over batches of node pairs, which bounds memory use.
    """
    left_levels = [left]
    right_levels = [right or left]
    while (
        len(left_levels[-1].tokens) > 1
        or len(right_levels[-1].tokens) > 1
        or len(left_levels) == 1
    ):
        left_levels.append(left_levels[-1].parents())
        right_levels.append(right_levels[-1].parents() if right else left_levels[-1])

    batch_size = max(
        _WORDS_PER_STEP // (left.tokens.shape[1] + left.settled.shape[1]), 1
    )
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(left_levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        is_candidate = _may_be_similar(
            left_levels[height].take(left_nodes),
            right_levels[height].take(right_nodes),
            percent,
        )
        left_nodes, right_nodes = left_nodes[is_candidate], right_nodes[is_candidate]
        if height == 0:
            yield left_nodes, right_nodes
            continue
        left_nodes = (left_nodes[:, None] * _FAN_OUT + left_child).ravel()
        right_nodes = (right_nodes[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (left_nodes < len(left_levels[height - 1].tokens)) & (
            right_nodes < len(right_levels[height - 1].tokens)
        )
        if not right:
            is_valid &= (
                left_nodes < right_nodes if height == 1 else left_nodes <= right_nodes
            )
        left_nodes, right_nodes = left_nodes[is_valid], right_nodes[is_valid]
        stack += [
            (
                height - 1,
                left_nodes[i : i + batch_size],
                right_nodes[i : i + batch_size],
            )
            for i in range(0, len(left_nodes), batch_size)
        ]


def _may_be_similar(one: TreeLevel, other: TreeLevel, percent: int) -> np.ndarray:
    n_shared_bits = np.bitwise_count(one.tokens & other.tokens).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(n_shared_bits, np.minimum(one.largest, other.largest))
    min_union = (
        np.maximum(one.smallest, max_overlap)
        + np.maximum(other.smallest, max_overlap)
        - max_overlap
    )
    return (100 * max_overlap >= percent * min_union) & ~(
        one.settled & other.settled
    ).any(axis=1)
