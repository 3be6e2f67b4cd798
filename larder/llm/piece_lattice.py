"""Subword segmentation lattices over a fixed vocabulary, with the forward-backward algorithm."""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.words import counts_to_offsets, positions_within_runs

# Longer words are split into runs of this many bytes, forcing a piece boundary at each split. Runs
# are processed in lockstep, which bounds the number of steps even for a text without spaces.
_MAX_RUN_BYTES = 512


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a rank file, where each line is a base64-encoded piece and its rank."""
    with open(path, "rb") as rank_file:
        return [base64.b64decode(line.split()[0]) for line in rank_file if line.strip()]


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie in which ``steps[n]`` is the transition to node n + 1: 256 * parent + byte.

    ``piece_at`` maps each node to its piece id, or -1. Every single byte is a piece, so every text
    has a segmentation.
    """

    steps: pd.Index
    piece_at: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie of the 256 bytes followed by ``pieces``, deduplicated and numbered in order."""
        distinct_pieces = dict.fromkeys(
            [*(bytes([byte]) for byte in range(256)), *filter(None, pieces)]
        )
        transitions, terminal_nodes = {}, []
        for piece in distinct_pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        return cls(pd.Index(list(transitions)), piece_at, len(terminal_nodes))


class SegmentationLattice:
    """A lattice of all segmentations for a batch of words, each prefixed with a space.

    Nodes are byte boundaries, and each edge is a piece spanning two nodes. Edges are grouped by start
    offset and length and ordered by start offset, so iterating over the groups performs a forward
    pass over all words at once.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        prefixed_words = pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, b" ")
        word_lengths = pc.binary_length(prefixed_words).to_numpy()
        text_bytes = np.frombuffer(
            prefixed_words.buffers()[2], np.uint8, word_lengths.sum()
        )

        self._runs_per_word = -(-word_lengths // _MAX_RUN_BYTES)
        word_length_by_run = np.repeat(word_lengths, self._runs_per_word)
        run_lengths = np.minimum(
            word_length_by_run
            - positions_within_runs(self._runs_per_word) * _MAX_RUN_BYTES,
            _MAX_RUN_BYTES,
        )
        run_offsets = counts_to_offsets(run_lengths + 1)
        self._first = run_offsets[:-1]
        self._last = run_offsets[1:] - 1
        self._points = run_offsets[-1]

        # Terminate each run with a sentinel that matches no trie transition.
        next_bytes = np.insert(
            text_bytes.astype(np.int64), np.cumsum(run_lengths), np.iinfo(np.int64).min
        )
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        run_starts = self._first
        for offset in range(run_lengths.max(initial=0)):
            run_starts = run_starts[run_lengths > offset]
            run_lengths = run_lengths[run_lengths > offset]
            self._add_edges(trie, next_bytes, run_starts + offset)

    def _add_edges(
        self, trie: PieceTrie, next_bytes: np.ndarray, sources: np.ndarray
    ) -> None:
        trie_nodes = np.zeros(len(sources), np.int64)
        length = 0
        while len(sources):
            trie_nodes = (
                trie.steps.get_indexer(trie_nodes * 256 + next_bytes[sources + length])
                + 1
            )
            sources = sources[trie_nodes > 0]
            trie_nodes = trie_nodes[trie_nodes > 0]
            length = length + 1
            piece_ids = trie.piece_at[trie_nodes]
            if (is_piece := piece_ids >= 0).any():
                self._edges.append((sources[is_piece], length, piece_ids[is_piece]))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.full((self._points, *log_probabilities.shape[1:]), -np.inf)
        log_alpha[self._first] = 0
        for sources, length, piece_ids in self._edges:
            edge_scores = log_alpha.take(sources, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            targets = sources + length
            log_alpha[targets] = np.logaddexp(
                log_alpha.take(targets, axis=0), edge_scores
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalised over all segmentations.

        The input has shape (pieces, models) and the result has shape (words, models).
        """
        run_log_likelihoods = self._forward(log_probabilities)[self._last]
        return np.add.reduceat(
            run_log_likelihoods, counts_to_offsets(self._runs_per_word)[:-1], axis=0
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting words by ``word_counts``.

        The backward pass is initialised with word count / likelihood, so the forward-backward
        product at an edge is its expected count.
        """
        log_alpha = self._forward(log_probabilities)
        log_beta = np.full(self._points, -np.inf)
        log_beta[self._last] = (
            np.log(np.repeat(word_counts, self._runs_per_word)) - log_alpha[self._last]
        )
        piece_counts = np.zeros(len(log_probabilities))
        for sources, length, piece_ids in reversed(self._edges):
            edge_scores = log_probabilities[piece_ids] + log_beta[sources + length]
            np.add.at(piece_counts, piece_ids, np.exp(log_alpha[sources] + edge_scores))
            log_beta[sources] = np.logaddexp(log_beta[sources], edge_scores)
        return piece_counts
