"""Connected components of a graph whose nodes are integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larder.functions.sql import exprs
from larder.operators.keyed import join_skewed_lookup
from larder.sources.scratch import materialize


class DisjointSets:
    """Vectorized union-find over ``range(size)``, for the edges within a single task."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, which is the smallest member of its set."""
        roots = self._parent[nodes]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[nodes] = roots = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` > ``low``. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., 2014). No step increases the edge count or collects a
    node's neighbours, and the number of steps is polylogarithmic even for a path graph.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_skewed_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    degrees = endpoints.groupBy("node").agg(
        *exprs("max(is_high) AS is_high", "count(*) AS degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
