"""SimHash near-duplicate detection: find documents whose 64-bit fingerprints differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from larder.errors import SettingError
from larder.llm.components import find_connected_components
from larder.llm.documents import (
    id_sort_key,
    select_keyed_texts,
    select_one_row_per_doc,
    join_results,
)
from larder.llm.hamming_join import HammingJoin
from larder.operators.keyed import join_skewed_lookup
from larder.sources.scratch import materialize

SHINGLE_WORDS = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    join: HammingJoin = HammingJoin(),
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` columns to ``docs``.

    Documents are linked if their fingerprints are within the Hamming radius of ``join``. The id of
    a connected component is its smallest document id, and is null only if all its ids are null.
    Texts with no words have fingerprint zero and are linked like any other.
    """
    clusters = _cluster_near_duplicates(docs, shingle_words, join).selectExpr(
        "doc",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.id AS component_id",
    )
    return join_results(docs, clusters)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    join: HammingJoin = HammingJoin(),
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per connected component, keeping the smallest id."""
    return select_one_row_per_doc(
        docs, _cluster_near_duplicates(docs, shingle_words, join).filter("doc = leader")
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, join: HammingJoin
) -> DataFrame:
    """Return each ``doc`` with its fingerprint and its component's representative (``leader``).

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        select_keyed_texts(docs).select("doc", fingerprint).distinct()
    )
    min_sort_key = F.min(id_sort_key()).alias("first")
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_sort_key)
    )
    roots = find_connected_components(
        join.spanning_links(fingerprints)
    ).withColumnRenamed("node", "fingerprint")
    components = fingerprints.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )
    leaders = components.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    leader_lookup = join_skewed_lookup(components, leaders, ["root"]).select(
        "fingerprint", "leader"
    )
    return join_skewed_lookup(doc_fingerprints, leader_lookup, ["fingerprint"])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than a shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise SettingError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = (
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(values, pa.int64(), size=len(texts))

    return compute_fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
