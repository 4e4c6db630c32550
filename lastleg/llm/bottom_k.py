"""Bottom-k sketches: a set's ``k`` smallest values under one hash function (Broder, 1997; Cohen and Kaplan, 2007).

The ``k`` smallest values across two sketches form the sketch of the sets' union, which is a uniform sample of it.
The fraction of that sample present in both sketches estimates the Jaccard similarity of the sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from lastleg.llm.batches import lengths_to_offsets, ranges

_LISTS_PER_STEP = 4096


@dataclass(frozen=True)
class SketchConfig:
    """Sketch settings: ``percent`` is the Jaccard threshold and ``miss_probability`` the max false negative rate."""

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and sketch_size must be positive, and percent between 1 and 100"
            )
        if not 0 <= self.miss_probability < 1 or self.least_agreement == 0:
            raise ValueError(
                "sketches of this size cannot keep to this miss_probability"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of shared values in a full union sketch, from the binomial CDF at the threshold."""
        size, percent = self.sketch_size, self.percent
        terms = (
            math.comb(size, hits) * percent**hits * (100 - percent) ** (size - hits)
            for hits in range(size + 1)
        )
        return next(
            hits
            for hits, total in enumerate(accumulate(terms))
            if total / 100**size > self.miss_probability
        )

    def needed_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap for a match, per set size. A small union fits entirely in its sketch."""
        return np.minimum(-(-sizes * self.percent // 100), self.least_agreement)

    def retained(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of the sketch values in concatenated sorted sets, and each sketch's offset into them."""
        lengths = np.minimum(np.diff(offsets), self.sketch_size)
        return ranges(offsets[:-1], lengths), lengths_to_offsets(lengths)


def link_sets(
    hashes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_left: int,
    config: SketchConfig,
) -> np.ndarray:
    """Link similar sorted sets and return, for each set, the smallest of the ``labels`` in its connected component.

    The first ``n_left`` sets are compared with the remaining sets or, if there are none, with each other. Each pair
    goes through three filters of increasing cost: sketch overlap, the union sketch estimate, and exact Jaccard
    similarity. Pairs that are already in the same component are skipped.
    """
    sizes, (sketch_indexes, sketch_offsets) = np.diff(offsets), config.retained(offsets)
    tokens = np.unique(hashes, return_inverse=True)[1]
    lengths = np.diff(sketch_offsets)
    required = config.needed_overlap(sizes)
    is_candidate = count_sketch_overlaps(
        tokens[sketch_indexes], lengths, n_left
    ) >= np.maximum.outer(required[:n_left], required)
    is_candidate[:, :n_left] &= np.tri(n_left, k=-1, dtype=bool).T & (
        n_left == len(sizes)
    )

    labels = labels.copy()
    rank_in_left = np.zeros(len(hashes), np.int32)
    for left in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[left] & (labels != labels[left]))
        if not len(candidates):
            continue
        left_tokens = tokens[offsets[left] : offsets[left + 1]]
        rank_in_left[left_tokens] = np.arange(1, len(left_tokens) + 1)
        ranks = rank_in_left[tokens[ranges(offsets[candidates], lengths[candidates])]]
        n_matches = count_union_sketch_matches(
            ranks, lengths[candidates], config.sketch_size
        )
        candidates = candidates[
            n_matches >= np.maximum(required[left], required[candidates])
        ]
        n_shared = _segment_sums(
            rank_in_left[tokens[ranges(offsets[candidates], sizes[candidates])]] > 0,
            sizes[candidates],
        )
        linked_labels = labels[
            [
                left,
                *candidates[
                    100 * n_shared
                    >= config.percent * (sizes[left] + sizes[candidates] - n_shared)
                ],
            ]
        ]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
        rank_in_left[left_tokens] = 0
    return labels


def count_sketch_overlaps(
    values: np.ndarray, lengths: np.ndarray, n_left: int
) -> np.ndarray:
    """Count the inverted lists that each of the first ``n_left`` sketches shares with every sketch."""
    _, list_ids, list_sizes = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = list_sizes > 1
    sketch_ids = np.repeat(np.arange(len(lengths)), lengths)[is_shared[list_ids]]
    steps, list_ids = np.divmod(
        (np.cumsum(is_shared) - 1)[list_ids[is_shared[list_ids]]], _LISTS_PER_STEP
    )
    overlaps = np.zeros((n_left, len(lengths)), np.float32)
    for step in np.unique(steps):
        incidence = np.zeros(
            (len(lengths), list_ids[steps == step].max() + 1), np.float32
        )
        incidence[sketch_ids[steps == step], list_ids[steps == step]] = 1
        overlaps += incidence[:n_left] @ incidence.T
    return overlaps


def count_union_sketch_matches(
    ranks: np.ndarray, lengths: np.ndarray, sketch_size: int
) -> np.ndarray:
    """For each sketch, count the values in its union sketch with a reference set that appear in both.

    ``ranks`` holds the 1-based rank of every sketch value in the reference set, or 0 if the value is absent.
    """
    starts = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    is_shared = ranks > 0
    n_shared_before = lengths_to_offsets(is_shared)
    union_ranks = (
        ranks
        + np.arange(len(ranks))
        - starts
        - (n_shared_before[:-1] - n_shared_before[starts])
    )
    return _segment_sums(is_shared & (union_ranks <= sketch_size), lengths)


def _segment_sums(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(flags)[lengths_to_offsets(lengths)])
