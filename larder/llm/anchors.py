"""Split texts into passages so that identical word windows get the same anchor.

A window's anchor is the minimum hash of its word n-grams (a minimizer; Schleimer et al., 2003), so
it depends only on the window's content. Consecutive windows usually share a minimizer, and those
that do are merged into one passage.
"""

import numpy as np
import pyarrow as pa

from larder.llm.words import hash_strings, positions_within_runs, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def extract_anchored_passages(
    batch: pa.RecordBatch, window_size: int, ngram_size: int
) -> pa.RecordBatch:
    """Return one row per passage for a batch with ``doc`` and ``text`` columns.

    The output columns are ``doc``, ``start`` (word offset), ``windows`` (window count), ``anchor``
    (minimizer hash) and ``flavour`` (a 6-bit hash of the entire passage).
    """
    words = split_words(batch["text"])
    word_hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(window_size, np.uint64)
    )
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    ngram_hashes ^= ngram_hashes >> 32
    ngram_hashes *= _HASH_MULTIPLIER

    # Pack the index into the low 32 bits so the minimum also gives the argmin (leftmost on ties).
    packed_hashes = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizer_indices = (
        _sliding_minimum(packed_hashes, window_size - ngram_size + 1)
        & _LOW_32_BITS_MASK
    ).view(np.int64)

    windows_per_doc = np.maximum(words.counts - window_size + 1, 0)
    window_starts = np.repeat(
        words.offsets[:-1], windows_per_doc
    ) + positions_within_runs(windows_per_doc)
    boundaries = np.flatnonzero(np.diff(minimizer_indices[window_starts], prepend=-1))
    passage_starts = window_starts[boundaries]
    windows_per_passage = np.diff(boundaries, append=len(window_starts))
    doc_indices = np.searchsorted(words.offsets, passage_starts, side="right") - 1
    prefix_sums = np.cumsum(ngram_hashes)
    passage_hashes = (
        prefix_sums[passage_starts + windows_per_passage + window_size - ngram_size - 1]
        - prefix_sums[passage_starts]
        + ngram_hashes[passage_starts]
    )
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_indices),
            "start": (passage_starts - words.offsets[doc_indices]).astype(np.int32),
            "windows": windows_per_passage.astype(np.int32),
            "anchor": ngram_hashes[minimizer_indices[passage_starts]].view(np.int64),
            "flavour": (passage_hashes >> 58).astype(np.int32),
        }
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
