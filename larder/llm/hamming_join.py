"""An exact self-join of 64-bit fingerprints by Hamming distance, using vantage-point trees.

The top levels of each tree are built from a bounded sample, and their leaves define the shards.
Each fingerprint is indexed in one shard and also queries the other shards within its search radius.
Each shard is then searched with a local tree built from all its fingerprints. The sample only
affects load balancing, never the result.

Distances over all 64 bits concentrate around 32, so a query of radius 3 must visit both sides of
more than half of all splits. The bits are therefore partitioned across ``trees`` trees. Two
fingerprints within the radius are within ``radius // trees`` in at least one tree, and the smaller
radius prunes far better.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from larder.errors import SettingError
from larder.functions.sql import exprs
from larder.llm.components import DisjointSets
from larder.llm.vantage_tree import VantageTree, search
from larder.operators.keyed import join_skewed_lookup
from larder.session import get_shuffle_partitions
from larder.sources.scratch import materialize

_Matches = Iterator[tuple[np.ndarray, np.ndarray]]
_MatchReducer = Callable[[int, _Matches], tuple[np.ndarray, np.ndarray]]

_TILE_KEY = ("tree", "shard", "block", "lane")
_SAMPLES_PER_SHARD = 64
_QUERIES_PER_INDEXED_POINT = 8


@dataclass(frozen=True)
class HammingJoin:
    """Finds all pairs of fingerprints that differ in at most ``radius`` bits.

    Each task holds at most about ``shard_size`` indexed fingerprints and eight times as many
    queries. Up to ``max_sample`` fingerprints are sampled to build the top levels of the trees. Both
    public methods take a DataFrame with distinct values in the long column ``fingerprint``.
    """

    radius: int = 3
    trees: int = 2
    shard_size: int = 1 << 16
    max_sample: int = 1 << 21

    def __post_init__(self) -> None:
        if self.radius < 0 or not 1 <= self.trees <= 64 or self.shard_size < 1:
            raise SettingError(
                "a Hamming join needs a radius, 1 to 64 trees and a shard size"
            )

    def pairs(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return all distinct pairs within the radius, with ``high`` > ``low``."""
        return self._search(fingerprints_df, _collect_all_pairs).distinct()

    def spanning_links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return O(n) edges (``high`` > ``low``) with the same connected components as ``pairs``."""
        return self._search(fingerprints_df, _build_spanning_forest)

    @property
    def _masks(self) -> list[int]:
        return [
            sum(1 << bit for bit in range(tree, 64, self.trees))
            for tree in range(self.trees)
        ]

    def _search(
        self, fingerprints_df: DataFrame, reduce_matches: _MatchReducer
    ) -> DataFrame:
        route = partial(
            _route_to_shards,
            self._top_trees(fingerprints_df),
            self.radius // self.trees,
        )
        routed_df = fingerprints_df.select("fingerprint").mapInArrow(
            route, "tree long, shard long, fingerprint long, at_home boolean"
        )
        masks, radius = self._masks, self.radius

        def search_tile(tile: pa.Table) -> pa.Table:
            values, nodes = np.unique(
                tile["fingerprint"].to_numpy(), return_inverse=True
            )
            indexed = nodes[tile["resides"].to_numpy()]
            queries = nodes[tile["asks"].to_numpy()]
            bits = values.view(np.uint64)
            mask = masks[tile["tree"][0].as_py()]
            matches = search(
                bits[indexed], bits[queries], mask, radius // len(masks), radius
            )
            left, right = reduce_matches(
                len(values), ((queries[q], indexed[i]) for q, i in matches)
            )
            left, right = values[left[left != right]], values[right[left != right]]
            return pa.table(
                {"high": np.maximum(left, right), "low": np.minimum(left, right)}
            )

        tiles_df = self._tiles(materialize(routed_df))
        repartitioned_df = tiles_df.repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), *_TILE_KEY
        )
        return repartitioned_df.groupBy(*_TILE_KEY).applyInArrow(
            search_tile, "high long, low long"
        )

    def _top_trees(self, fingerprints_df: DataFrame) -> list[VantageTree]:
        num_shards = math.ceil(fingerprints_df.count() / self.shard_size)
        sample_size = (
            min(num_shards * _SAMPLES_PER_SHARD, self.max_sample)
            if num_shards > 1
            else 0
        )
        sample_df = (
            fingerprints_df.select("fingerprint")
            .orderBy(xxhash64("fingerprint"))
            .limit(sample_size)
        )
        sample = sample_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
        leaf_size = max(sample_size // max(num_shards, 1), 1)
        return [VantageTree.grow(sample, mask, leaf_size) for mask in self._masks]

    def _tiles(self, routed_df: DataFrame) -> DataFrame:
        """Split skewed shards into index blocks and query lanes based on actual row counts."""
        queries_per_lane = self.shard_size * _QUERIES_PER_INDEXED_POINT
        split_counts_df = routed_df.groupBy("tree", "shard").agg(
            *exprs(
                f"ceil(count_if(at_home) / {self.shard_size}) AS blocks",
                f"ceil(count(*) / {queries_per_lane}) AS lanes",
            )
        )
        salted_df = join_skewed_lookup(
            routed_df, split_counts_df.filter("blocks > 0"), ["tree", "shard"]
        ).selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own_block",
            "pmod(hash(fingerprint), lanes) AS own_lane",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        lane_expr = "explode(if(resides, sequence(0, lanes - 1), array(own_lane)))"
        return (
            salted_df.withColumn("resides", expr("at_home AND block = own_block"))
            .withColumn("lane", expr(lane_expr))
            .withColumn("asks", expr("lane = own_lane"))
            .select(*_TILE_KEY, "fingerprint", "resides", "asks")
        )


def _route_to_shards(
    tops: list[VantageTree], radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and any higher-numbered shards within ``radius``.

    The whole partition is loaded into memory (eight bytes per row) and routed as a single batch.
    """
    values = np.concatenate(
        [np.empty(0, np.int64), *(batch[0].to_numpy() for batch in batches)]
    )
    bits = values.view(np.uint64)
    primary_shards = np.empty(len(values), np.int64)
    for tree, top_tree in enumerate(tops):
        for shard, indices in top_tree.route(bits, 0):
            primary_shards[indices] = shard
        for shard, candidates in top_tree.route(bits, radius):
            indices = candidates[primary_shards[candidates] <= shard]
            key_columns = [np.full(len(indices), tree), np.full(len(indices), shard)]
            columns = [*key_columns, values[indices], primary_shards[indices] == shard]
            yield pa.record_batch(columns, ["tree", "shard", "fingerprint", "at_home"])


def _collect_all_pairs(_size: int, matches: _Matches) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.hstack([np.empty((2, 0), np.int64), *map(np.vstack, matches)])
    return left, right


def _build_spanning_forest(
    size: int, matches: _Matches
) -> tuple[np.ndarray, np.ndarray]:
    disjoint_sets = DisjointSets(size)
    nodes = np.arange(size)
    for left, right in matches:
        disjoint_sets.join(left, right)
    return nodes, disjoint_sets.roots(nodes)
