"""Subword segmentation lattices and the forward-backward algorithm, vectorized over batches of words."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from lastleg.llm.batches import flatten_to_bytes, lengths_to_offsets, ranges

# End-of-word sentinel. It is outside the byte range, so no piece can contain it.
_STOP_SYMBOL = 256
_ALPHABET_SIZE = 257


class PieceTrie:
    """A trie over a fixed byte-string vocabulary. All single bytes are added so that any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        vocabulary = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = children.setdefault(
                    node * _ALPHABET_SIZE + byte, len(children) + 1
                )
            terminal_nodes.append(node)
        self.size = len(terminal_nodes)
        self.piece_at = np.full(len(children) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(self.size)
        self._edges = pd.Index(np.fromiter(children, np.int64))

    @classmethod
    def from_rank_file(cls, path: str | Path) -> PieceTrie:
        """Load a tiktoken-style vocabulary file, in which each line starts with a base64-encoded piece."""
        return cls(
            b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 if there is none."""
        return self._edges.get_indexer(nodes * _ALPHABET_SIZE + symbols) + 1


class Lattice:
    """A segmentation lattice for space-prefixed words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = flatten_to_bytes(words)
        n_positions = np.diff(offsets) + 2
        position_offsets = lengths_to_offsets(n_positions)
        self._firsts = position_offsets[:-1]
        self._lasts = position_offsets[1:] - 1
        self._word_of = np.repeat(np.arange(len(words)), n_positions)
        symbols = np.full(position_offsets[-1], _STOP_SYMBOL)
        symbols[self._firsts] = ord(" ")
        symbols[ranges(self._firsts + 1, n_positions - 2)] = data

        arcs = []
        sources = np.flatnonzero(symbols != _STOP_SYMBOL)
        nodes = np.zeros(len(sources), np.int64)
        while len(sources):
            nodes = trie.step(nodes, symbols[sources + len(arcs)])
            active = np.flatnonzero(nodes)
            sources, nodes = sources[active], nodes[active]
            matches = np.flatnonzero(trie.piece_at[nodes] >= 0)
            arcs.append(
                (
                    sources[matches],
                    sources[matches] + len(arcs) + 1,
                    trie.piece_at[nodes[matches]],
                )
            )
        sources, targets, pieces = map(np.concatenate, zip(*arcs, strict=True))

        # Arcs starting at the same offset within their words have distinct targets, so one vectorized update suffices.
        depths = (sources - self._firsts[self._word_of[sources]]).astype(
            np.min_scalar_type(n_positions.max())
        )
        order = np.argsort(depths, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._rounds = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of ``log_probs``."""
        return self._forward(log_probs)[self._lasts]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``weights``."""
        forward = self._forward(log_probs)
        backward = self._backward(log_probs)
        word_indices = self._word_of[self._sources]
        arc_scores = (
            forward[self._sources] + log_probs[self._pieces] + backward[self._targets]
        )
        return np.bincount(
            self._pieces,
            np.exp(arc_scores - forward[self._lasts][word_indices])
            * weights[word_indices],
            len(log_probs),
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.full((len(self._word_of), *log_probs.shape[1:]), -np.inf)
        log_alpha[self._firsts] = 0
        for arcs in self._rounds:
            incoming = log_alpha.take(self._sources[arcs], axis=0) + log_probs.take(
                self._pieces[arcs], axis=0
            )
            log_alpha[self._targets[arcs]] = np.logaddexp(
                log_alpha.take(self._targets[arcs], axis=0), incoming
            )
        return log_alpha

    def _backward(self, log_probs: np.ndarray) -> np.ndarray:
        log_beta = np.full(len(self._word_of), -np.inf)
        log_beta[self._lasts] = 0
        for arcs in reversed(self._rounds):
            np.logaddexp.at(
                log_beta,
                self._sources[arcs],
                log_beta[self._targets[arcs]] + log_probs[self._pieces[arcs]],
            )
        return log_beta
