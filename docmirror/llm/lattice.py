"""Marginalize over all segmentations of words into subword pieces from a fixed vocabulary.

Under a unigram model, a segmentation's probability is the product of its piece probabilities,
and a word's probability is the sum over its segmentations (Kudo, "Subword Regularization").
The forward algorithm computes that sum in a single pass, vectorized here across many words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from docmirror.llm.arrays import (
    slice_by_size,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from docmirror.llm.tokenizing import Vocabulary

# Lower bound on the probability of any piece in any language.
MIN_PROBABILITY = 1e-9
# Longer words are split into chunks of this size. Combined with a constant per-byte scale factor,
# which is the same for all segmentations, this prevents float64 underflow and overflow.
_STRETCH_BYTES, _LOG_GAIN = 64, 10.0
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Pieces:
    """A vocabulary stored as a byte trie. Every byte is a piece, so any text can be segmented."""

    spellings: tuple[bytes, ...]
    steps: pd.Index
    piece_at: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Pieces":
        """Build the trie. Transition ``steps[n]`` (parent * 256 + byte) leads to node ``n + 1``."""
        tokens = tuple(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *tokens])
        )
        transitions, terminal_nodes = {}, []
        for token in tokens:
            node = 0
            for byte in token:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        node_to_piece = np.full(len(transitions) + 1, -1)
        node_to_piece[terminal_nodes] = np.arange(len(terminal_nodes))
        lengths = np.minimum(list(map(len, tokens)), _STRETCH_BYTES)
        return cls(
            tokens,
            pd.Index(list(transitions)),
            node_to_piece,
            np.exp(_LOG_GAIN * lengths),
        )

    @classmethod
    def read(cls, vocabulary: Vocabulary) -> "Pieces":
        """Load the non-special pieces of a SentencePiece model, ignoring its scores."""
        model = vocabulary.sentencepiece()
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = (
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        )
        return cls.of(
            [model.id_to_piece(n).replace("▁", " ").encode() for n in piece_ids]
        )


def log_likelihoods(
    words: pa.Array, pieces: Pieces, probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods of space-prefixed words (rows) under each ``probabilities`` column."""
    weights = probabilities * pieces.gains[:, None]
    totals = np.zeros((len(words), weights.shape[1]))
    for lattice in _build_lattices(words, pieces):
        log_scale = _LOG_GAIN * (lattice.ends - lattice.starts)[:, None]
        np.add.at(
            totals,
            lattice.owners,
            np.log(lattice.forward(weights)[lattice.ends]) - log_scale,
        )
    return totals


def expected_counts(
    words: pa.Array, counts: np.ndarray, pieces: Pieces, probabilities: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, given ``words`` with frequencies ``counts``."""
    weights = probabilities * pieces.gains
    expected = np.zeros(len(weights))
    for lattice in _build_lattices(words, pieces):
        forward = lattice.forward(weights)
        # Backward pass: propagate the expected path count at each position along the edges.
        path_counts = np.zeros(len(forward))
        path_counts[lattice.ends] = counts[lattice.owners]
        for positions, length, piece_ids in reversed(lattice.edges):
            edge_probs = (
                forward[positions] * weights[piece_ids] / forward[positions + length]
            )
            edge_counts = edge_probs * path_counts[positions + length]
            path_counts[positions] += edge_counts
            np.add.at(expected, piece_ids, edge_counts)
    return expected


@dataclass(frozen=True)
class _Lattice:
    """A lattice over word chunks, with (positions, length, piece IDs) edges from left to right."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: list[tuple[np.ndarray, int, np.ndarray]]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all segmentations ending at each position."""
        sums = np.zeros((self.ends[-1] + 1, *weights.shape[1:]))
        sums[self.starts] = 1
        for positions, length, piece_ids in self.edges:
            incoming = sums.take(positions, axis=0) * weights.take(piece_ids, axis=0)
            sums[positions + length] = sums.take(positions + length, axis=0) + incoming
        return sums


def _build_lattices(words: pa.Array, pieces: Pieces) -> Iterator[_Lattice]:
    data, offsets = flatten(words)
    data = np.insert(data, offsets[:-1], ord(" "))
    sizes = np.diff(offsets) + 1
    chunk_counts = -(-sizes // _STRETCH_BYTES)
    word_ids = np.repeat(np.arange(len(sizes)), chunk_counts)
    offsets_in_word = _STRETCH_BYTES * concat_ranges(np.zeros_like(sizes), chunk_counts)
    sizes = np.minimum(sizes[word_ids] - offsets_in_word, _STRETCH_BYTES)
    offsets = lengths_to_offsets(sizes)
    for batch in slice_by_size(sizes, _LATTICE_BYTES):
        # Pad each chunk with one extra position where its segmentations end.
        batch_data = data[offsets[batch.start] : offsets[batch.stop]]
        padded = np.insert(batch_data, lengths_to_offsets(sizes[batch])[1:], 0)
        starts = lengths_to_offsets(sizes[batch] + 1)[:-1]
        ends = starts + sizes[batch]
        yield _Lattice(
            word_ids[batch],
            starts,
            ends,
            list(_iter_edges(padded, starts, ends, pieces)),
        )


def _iter_edges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces
) -> Iterator:
    in_chunk = np.ones(len(data), bool)
    in_chunk[ends] = False
    while len(starts):
        positions = starts
        nodes = np.zeros_like(starts)
        length = 0
        while len(positions):
            nodes = pieces.steps.get_indexer(nodes * 256 + data[positions + length]) + 1
            length += 1
            piece_ids = pieces.piece_at[nodes]
            yield positions[piece_ids >= 0], length, piece_ids[piece_ids >= 0]
            active = np.flatnonzero((nodes > 0) & in_chunk[positions + length])
            positions = positions[active]
            nodes = nodes[active]
        starts = (starts + 1)[in_chunk[starts + 1]]
