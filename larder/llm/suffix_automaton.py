"""Build a suffix automaton over one shard of reference passages and compute matching statistics.

Passages are passed as an Arrow batch of ``doc`` (a document key), ``start`` (the index of the
passage's first word in that document) and ``passage`` (its words).
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.words import EncodedWords, positions_within_runs, split_words

# A corpus position packs the document rank into the high bits and the word index into the low bits.
_WORD_BITS = 32


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word sequence in a reference passage and records its first occurrence.

    A word's symbol is its index in ``vocabulary``. ``moves`` holds the sorted transition keys
    (state << 32 | symbol), and ``targets`` their target states. Per state, ``link`` is the suffix
    link, ``length`` the length of its longest sequence, and ``first_end`` the earliest corpus
    position at which its sequences end.
    """

    documents: list[tuple]
    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first_end: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch) -> "SuffixAutomaton":
        """Build the automaton, adding the passages in corpus order."""
        keys = _sort_keys(passages["doc"])
        documents = sorted(set(keys))
        ranks = np.array([bisect_left(documents, key) for key in keys], np.int64)
        starts = ranks << _WORD_BITS | passages["start"].to_numpy()
        order = np.argsort(starts, kind="stable")
        words = split_words(passages["passage"].take(order))
        positions = np.repeat(starts[order], words.counts) + positions_within_runs(
            words.counts
        )

        # Separate passages with an out-of-vocabulary symbol so that no match crosses a boundary.
        symbols = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        transitions, link, length, first_index = _build_automaton(symbols.tolist())
        sources = np.repeat(
            np.arange(len(transitions)), _to_int32_array(map(len, transitions))
        )
        transition_keys = sources << 32 | _to_int32_array(
            chain.from_iterable(transitions)
        )
        transition_order = np.argsort(transition_keys, kind="stable")
        return cls(
            documents,
            words.distinct,
            transition_keys[transition_order],
            _to_int32_array(chain.from_iterable(map(dict.values, transitions)))[
                transition_order
            ],
            _to_int32_array(link),
            _to_int32_array(length),
            np.insert(positions, words.offsets[1:], 0)[_to_int32_array(first_index)],
        )

    def repeated_spans(
        self, passages: pa.RecordBatch, min_words: int
    ) -> pa.RecordBatch:
        """Return maximal (doc, start, stop) spans of ``min_words`` or more that occur earlier."""
        words = split_words(passages["passage"])
        match_lengths = self._matching_statistics(passages, words)
        is_extended = np.append(match_lengths[1:] == match_lengths[:-1] + 1, False)
        ends = np.flatnonzero((match_lengths >= min_words) & ~is_extended)
        row_indices = words.owners[ends]
        stops = (
            passages["start"].to_numpy()[row_indices]
            + ends
            - words.offsets[row_indices]
            + 1
        )
        columns = [
            passages["doc"].take(row_indices),
            stops - match_lengths[ends],
            stops,
        ]
        return pa.record_batch(columns, ["doc", "start", "stop"])

    def _matching_statistics(
        self, passages: pa.RecordBatch, words: EncodedWords
    ) -> np.ndarray:
        """Return the length of the longest previously seen sequence ending at each word.

        Vectorized across passages. Each step follows the transition on the next word if the target
        state first occurs before that word; otherwise it shortens the match via the suffix link.
        """
        vocab_ids = pc.index_in(words.distinct, self.vocabulary).fill_null(
            len(self.vocabulary) + 1
        )
        symbols = vocab_ids.to_numpy()[words.codes]
        positions = self._places(passages, words)
        match_lengths = np.zeros(len(symbols), np.int64)
        cursor = words.offsets[:-1]
        end = words.offsets[1:]
        state, length = np.zeros((2, len(cursor)), np.int64)
        while (is_active := cursor < end).any():
            cursor = cursor[is_active]
            end = end[is_active]
            state = state[is_active]
            length = length[is_active]
            transition_key = state << 32 | symbols[cursor]
            index = self.moves.searchsorted(transition_key, side="right") - 1
            target = self.targets[index]
            can_extend = (self.moves[index] == transition_key) & (
                self.first_end[target] < positions[cursor]
            )
            fallback = np.maximum(self.link[state], 0, dtype=np.int64)
            match_lengths[cursor] = length = np.where(
                can_extend, length + 1, self.length[fallback]
            )
            cursor = cursor + (can_extend | (state == 0))
            state = np.where(can_extend, target, fallback)
        return match_lengths

    def _places(self, passages: pa.RecordBatch, words: EncodedWords) -> np.ndarray:
        """Return the corpus position of each word.

        A document missing from the reference is positioned just before the next reference document.
        """
        keys = _sort_keys(passages["doc"])
        ranks = [bisect_left(self.documents, key) for key in keys]
        in_reference = [
            self.documents[rank : rank + 1] == [key] for rank, key in zip(ranks, keys)
        ]
        row_indices = words.owners
        word_indices = passages["start"].to_numpy()[
            row_indices
        ] + positions_within_runs(words.counts)
        word_indices *= np.array(in_reference, bool)[row_indices]
        return np.array(ranks, np.int64)[row_indices] << _WORD_BITS | word_indices


def _to_int32_array(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int32)


def _sort_keys(docs: pa.StructArray) -> list[tuple]:
    """Convert document keys to tuples that sort by ascending id, nulls last."""
    ids = docs.field("id")
    fields = ids.is_null(), ids.fill_null(0), docs.field("variant")
    return list(
        zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
    )


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build the transitions, suffix links, lengths and first end positions.

    Uses the online construction (Blumer et al., 1985). State n represents the first n symbols, so
    those states and the transitions between them are preallocated. Clones are appended after them.
    """
    transitions = [{symbol: state} for state, symbol in enumerate(symbols, 1)] + [{}]
    link = [-1] + [0] * len(symbols)
    length = list(range(len(transitions)))
    first_end = [0] + length[:-1]
    for current, symbol in enumerate(symbols, 1):
        state = link[current - 1]
        while state >= 0 and symbol not in (outgoing := transitions[state]):
            outgoing[symbol] = current
            state = link[state]
        if state < 0:
            continue
        target = outgoing[symbol]
        suffix_length = length[state] + 1
        if length[target] == suffix_length:
            link[current] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(suffix_length)
        first_end.append(first_end[target])
        link[target] = link[current] = clone
        while state >= 0 and (outgoing := transitions[state])[symbol] == target:
            outgoing[symbol] = clone
            state = link[state]
    return transitions, link, length, first_end
