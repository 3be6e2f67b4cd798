"""Tests for SimHash, vantage-point tree search and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from larder.llm.components import find_connected_components
from larder.llm.hamming_join import HammingJoin
from larder.llm.simhash import drop_near_duplicates, mark_near_duplicates
from larder.llm.vantage_tree import VantageTree, search
from tests.llm.corpus import (
    collect_multiset,
    components,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def make_clustered_points(count):
    """Generate fingerprints from random bit-flip walks, plus a dense hypercube with odd bits fixed."""
    rng, points = random.Random(2), set()
    while len(points) < count:
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            points.add(point)
    hypercube = (int(f"{vertex:b}", 4) for vertex in range(256))
    return np.array(sorted(points.union(hypercube)), np.uint64)


def find_pairs_within_radius(points, radius):
    return set(zip(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = generate_text(rng, 600).split()
    edited_rows = []
    for doc_id in rng.sample(range(100), 40):
        words[rng.randrange(len(words))] = "Changed"
        edited_rows.append((doc_id, " ".join(words)))
    return [*edited_rows, *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if is_near_duplicate(*map(fingerprints.get, pair))
    )
    groups = components(fingerprints, edges)
    assert any(
        not is_near_duplicate(fingerprints[row], fingerprints[other])
        for row in rows
        for other in groups[row]
    )
    ids = {
        row: [doc_id for doc_id, _ in groups[row] if doc_id is not None] for row in rows
    }
    return [
        (*row, f"{fingerprints[row]:016x}", min(ids[row], default=None)) for row in rows
    ]


def is_near_duplicate(left, right):
    return (left ^ right).bit_count() <= 3


def test_groups_near_duplicates_transitively(spark, rows, expected):
    marked_df = mark_near_duplicates(documents(spark, rows))
    assert collect_multiset(
        marked_df, "doc_id", "text", "fingerprint", "component_id"
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rows, expected):
    deduped_df = drop_near_duplicates(
        documents(spark, rows), join=HammingJoin(shard_size=8)
    )
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        {row[:2] for row in expected if row[0] == row[3]}
    )


def test_empty_input_returns_no_components(spark):
    assert not collect_multiset(
        mark_near_duplicates(documents(spark, [])), "component_id"
    )


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_tree_search_finds_all_pairs_within_radius(radius):
    points = make_clustered_points(2000)
    batches = search(points, points, ALL_BITS, radius, radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    assert len(actual) == len(set(actual)) and set(actual) == find_pairs_within_radius(
        points, radius
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(4).integers(ALL_BITS, size=50_000, dtype=np.uint64)
    tree = VantageTree.grow(points, ALL_BITS // 3, 64)
    leaf_visits = sum(len(queries) for _, queries in tree.route(points, 1))
    assert leaf_visits / len(points) < 0.03 * len(tree.splits)


@pytest.mark.parametrize("trees, max_sample", [(1, 10_000), (2, 10_000), (2, 2)])
def test_join_finds_all_pairs_across_shards_regardless_of_sample_size(
    spark, trees, max_sample
):
    points = make_clustered_points(1200)
    signed = points.view(np.int64)
    join = HammingJoin(trees=trees, shard_size=80, max_sample=max_sample)
    pairs_df = join.pairs(spark.createDataFrame(pa.table({"fingerprint": signed})))
    expected_pairs = (
        (signed[left], signed[right])
        for left, right in find_pairs_within_radius(points, 3)
    )
    assert collect_multiset(pairs_df, "high", "low") == Counter(
        pair for pair in expected_pairs if pair[0] > pair[1]
    )


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(-60, 60), 120)
    edges = [*pairwise(chain), *((5000, leaf) for leaf in range(1000, 1300))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    groups = components({node for edge in edges for node in edge}, edges)
    expected_roots = {
        node: min(group) for node, group in groups.items() if node != min(group)
    }
    assert dict(find_connected_components(edges_df).collect()) == expected_roots
