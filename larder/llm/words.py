"""Splitting an Arrow batch of texts into words, inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 8 << 20


class EncodedWords(NamedTuple):
    """The words of several texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up ``values``, one for each word, within each text."""
        sums = np.zeros(len(self.offsets) - 1)
        filled = self.counts > 0
        sums[filled] = np.add.reduceat(values, self.offsets[:-1][filled])
        return sums


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs between ASCII white space of ``texts``, which holds no null."""
    return encode_words(pc.ascii_split_whitespace(texts))


def encode_words(lists: pa.ListArray) -> EncodedWords:
    """The non-empty strings in ``lists``."""
    flat = lists.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(filled).dictionary_encode()
    offsets = counts_to_offsets(filled)[
        counts_to_offsets(lists.value_lengths().to_numpy())
    ]
    return EncodedWords(coded.dictionary, coded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of consecutive runs of these lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def slice_by_bytes(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut ``texts`` into runs of whole texts of about ``size`` bytes, to bound working memory."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, stop)
