"""DataFrame-to-DataFrame transformations, independent of the storage layer.

Joins use no broadcast hints: Spark broadcasts a side that it finds to be small, and otherwise
shuffles and splits skewed partitions. Window functions run only over daily or monthly aggregates,
so each window partition is bounded by the date range, regardless of the input rows per key.
"""
