"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

Each class backs off from bigrams to word continuation counts, from words to stems, and from stems
to a distribution pooled over both classes. At each level a class keeps its own discounted count
only for *discriminative* entries, which are significantly more frequent in toxic texts. All other
counts go to the next backoff level in full. A rare expression is therefore smoothed by the shared
counts and gets nearly the same probability from both models, which keeps small-sample noise out of
their ratio. The same holds for a topic or language that is missing from the toxic examples.

Words are 64-bit hashes whose high bits are the hash of their stem (a fixed-length prefix). Words
too rare to be discriminative are merged into one token per stem, whose low bits are ``RARE_TOKEN``.
Two-column arrays hold the non-toxic class first and the toxic class second.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.words import (
    EncodedWords,
    encode_words,
    hash_strings,
    counts_to_offsets,
    positions_within_runs,
    split_words,
)

# Marks both the start and the end of a text.
BOUNDARY_TOKEN = 0

# An entry is discriminative if its toxic count reaches MIN_DISCRIMINATIVE_COUNT and a log-likelihood
# ratio of at least _MIN_EVIDENCE rejects that it is at most _MIN_RATIO times as common in toxic texts.
MIN_DISCRIMINATIVE_COUNT = 3
_MIN_EVIDENCE = 6.0
_MIN_RATIO = 3.0

_DISCOUNT = 0.75
_STEM_LENGTH = 4
_WORD_BITS = 40
_BIGRAM_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

RARE_TOKEN = (1 << _WORD_BITS) - 1


def tokenize(texts: pa.Array) -> EncodedWords:
    """Split each text into hashed lowercase alphanumeric tokens, followed by the boundary token."""
    raw_words = split_words(texts)
    tokens = encode_words(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.distinct), r"[^\pL\pM\pN]+")
    )
    stem_hashes = hash_strings(
        pc.utf8_slice_codeunits(tokens.distinct, 0, _STEM_LENGTH)
    )
    hashes = stem_hashes << _WORD_BITS | hash_strings(tokens.distinct) >> (
        64 - _WORD_BITS
    )

    token_counts = tokens.counts[raw_words.codes]
    codes = tokens.codes[
        np.repeat(tokens.offsets[raw_words.codes], token_counts)
        + positions_within_runs(token_counts)
    ]
    offsets = counts_to_offsets(token_counts)[raw_words.offsets]
    return EncodedWords(
        pa.array(np.append(hashes.view(np.int64), BOUNDARY_TOKEN)),
        np.insert(codes, offsets[1:], len(hashes)),
        offsets + np.arange(len(offsets)),
    )


def _extract_bigrams(tokens: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's context and word. A text's end token also starts the next text."""
    words = tokens.distinct.to_numpy()[tokens.codes]
    return np.roll(words, 1), words


def extract_distinct_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, word and text index of each bigram.

    Bigrams are deduplicated per text, so repetition within a text cannot make one discriminative.
    """
    tokens = tokenize(texts)
    (context, word), text_indices = _extract_bigrams(tokens), tokens.owners
    is_first = ~pd.Index(
        (context * _BIGRAM_HASH_MULTIPLIER + word) * _BIGRAM_HASH_MULTIPLIER
        + text_indices
    ).duplicated()
    return context[is_first], word[is_first], text_indices[is_first]


@dataclass(frozen=True)
class _Table:
    """A lookup table with one row of ``values`` per key and a final default row for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default) -> "_Table":
        keys, first_indices = np.unique(keys, return_index=True)
        return cls(
            pd.Index(keys),
            np.vstack([values[first_indices], np.broadcast_to(default, 2)]),
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """P(word | context) = ``own[context, word]`` + ``backoff[context]`` * P(word), per class."""

    own: _Table
    backoff: _Table
    known_words: _Table
    other_words_by_stem: _Table

    @classmethod
    def estimate(
        cls, vocabulary: pa.Table, frequent_bigrams: pa.Table
    ) -> "ClassModels":
        """Fit both models from word counts and the counts of candidate discriminative bigrams.

        For each ``word`` and class c, ``vocabulary`` holds ``count_c`` (occurrences as a context)
        and ``contexts_c`` (continuation count). ``frequent_bigrams`` holds ``count_c`` per
        ``context`` and ``word``.
        """
        words = vocabulary["word"].to_numpy()
        context = frequent_bigrams["context"].to_numpy()
        word = frequent_bigrams["word"].to_numpy()
        totals = _Table.of(words, _stack_class_columns(vocabulary, "count"), 0)[context]
        bigram_probs = _discount_discriminative_counts(
            _stack_class_columns(frequent_bigrams, "count"), totals
        ) / np.maximum(totals, 1)
        is_discriminative = bigram_probs.any(axis=1)
        context = context[is_discriminative]
        word = word[is_discriminative]
        bigram_probs = bigram_probs[is_discriminative]
        contexts, _, bigram_mass = _sum_by_key(context, bigram_probs)
        return cls(
            _Table.of(context * _BIGRAM_HASH_MULTIPLIER + word, bigram_probs, 0),
            _Table.of(contexts, 1 - bigram_mass, 1),
            *_estimate_word_probabilities(
                words, _stack_class_columns(vocabulary, "contexts")
            ),
        )

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-token log-likelihood under each model, including the end token."""
        tokens = tokenize(texts)
        distinct_words = tokens.distinct.to_numpy()
        unigram_probs = self.known_words[distinct_words]
        unigram_probs = np.where(
            unigram_probs > 0,
            unigram_probs,
            self.other_words_by_stem[distinct_words >> _WORD_BITS],
        )
        context, word = _extract_bigrams(tokens)
        likelihood = self.backoff[distinct_words].take(np.roll(tokens.codes, 1), axis=0)
        likelihood *= unigram_probs.take(tokens.codes, axis=0)
        likelihood += self.own[context * _BIGRAM_HASH_MULTIPLIER + word]
        log_likelihoods = [
            tokens.sum_per_text(np.log(class_probs)) for class_probs in likelihood.T
        ]
        return np.column_stack(log_likelihoods) / tokens.counts[:, None]


def _estimate_word_probabilities(
    words: np.ndarray, continuation_counts: np.ndarray
) -> tuple[_Table, _Table]:
    """Estimate P(word) for known words, and for out-of-vocabulary words by known or unknown stem."""
    totals = continuation_counts.sum(axis=0)
    is_known = words & RARE_TOKEN != RARE_TOKEN
    discounted_word_counts = (
        _discount_discriminative_counts(continuation_counts, totals) * is_known[:, None]
    )
    stems, stem_indices, stem_counts = _sum_by_key(
        words >> _WORD_BITS, continuation_counts - discounted_word_counts
    )
    discounted_stem_counts = _discount_discriminative_counts(
        stem_counts, stem_counts.sum(axis=0)
    )

    # Reserve one pseudo-count for unknown stems.
    backoff_counts = stem_counts - discounted_stem_counts
    backoff_weights = (backoff_counts.sum(axis=0) + 1) / (backoff_counts.sum() + 1)
    stem_mass = discounted_stem_counts + np.outer(
        backoff_counts.sum(axis=1), backoff_weights
    )

    pooled_word_counts = (continuation_counts - discounted_word_counts).sum(axis=1)
    pooled_stem_counts = stem_counts.sum(axis=1)
    probs_given_stem = (
        is_known
        * (pooled_word_counts - _DISCOUNT / 2)
        / pooled_stem_counts[stem_indices]
    )
    known_probs = (
        discounted_word_counts + stem_mass[stem_indices] * probs_given_stem[:, None]
    ) / (totals + 1)
    oov_probs = (
        stem_mass
        * (1 - np.bincount(stem_indices, probs_given_stem))[:, None]
        / (totals + 1)
    )
    return (
        _Table.of(words[is_known], known_probs[is_known], 0),
        _Table.of(stems, oov_probs, backoff_weights / (totals + 1)),
    )


def _discount_discriminative_counts(
    counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return discounted ``counts`` for discriminative entries and zero for all others."""
    non_toxic_total, toxic_total = np.maximum(totals, 1).T
    (non_toxic, toxic), pooled_counts = counts.T, counts.sum(axis=1)
    expected_toxic = (
        pooled_counts
        * _MIN_RATIO
        * toxic_total
        / (_MIN_RATIO * toxic_total + non_toxic_total)
    )
    llr = _log_likelihood_ratio_term(
        toxic, expected_toxic
    ) + _log_likelihood_ratio_term(non_toxic, pooled_counts - expected_toxic)
    is_discriminative = (
        (toxic > expected_toxic)
        & (llr >= _MIN_EVIDENCE)
        & (toxic >= MIN_DISCRIMINATIVE_COUNT)
    )
    return np.maximum(counts - _DISCOUNT, 0) * is_discriminative[:, None]


def _log_likelihood_ratio_term(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    return observed * np.log(np.where(observed > 0, observed / expected, 1))


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each row's index into them, and ``values`` summed by key."""
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(distinct_keys), 2))
    np.add.at(sums, key_indices, values)
    return distinct_keys, key_indices, sums


def _stack_class_columns(table: pa.Table, prefix: str) -> np.ndarray:
    return np.column_stack([table[f"{prefix}_{c}"].to_numpy() for c in (0, 1)]).astype(
        float
    )
