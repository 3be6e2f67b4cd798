"""Exact deduplication by deterministic block labelling, without relying on hashes for equality.

Each text is split into fixed-size blocks. The blocks are sorted and labelled with their dense rank
(the ``name`` column). Adjacent labels are then paired and ranked the same way, level by level, until
each document is reduced to one label. By induction over the levels, two documents end with the same
label at the same level if and only if their bytes are equal. The text is shuffled once; each later
level shuffles half as many rows of integers as the previous one.
"""

import json
from collections.abc import Iterator
from itertools import count, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, get, lit, spark_partition_id

from larder.errors import SettingError
from larder.functions.sql import exprs
from larder.llm.documents import (
    select_keyed_texts,
    select_one_row_per_doc,
    join_results,
)
from larder.operators.keyed import join_skewed_lookup
from larder.operators.tally import union_by_name
from larder.sources.scratch import materialize

BLOCK_BYTES = 1024

_NO_PARTNER = -1

# Used only as the leading sort key. Equality is always checked on the content bytes.
_LEAD = "xxhash64(content)"


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Annotate each row of ``docs`` with its exact-duplicate group.

    Adds ``identity`` (equal if and only if the texts are equal), ``keep_id`` (the group's largest
    id), ``group_size`` (its row count, including duplicate rows) and ``kept``. Null and empty texts
    form one group. A null id is kept only if its group has no non-null id.
    """
    groups = _find_duplicate_groups(docs, block_bytes)
    return join_results(
        docs, groups.select("doc", "keep_id", "group_size", "kept", "identity")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, keeping the largest id."""
    return select_one_row_per_doc(
        docs, _find_duplicate_groups(docs, block_bytes).filter("kept")
    )


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    texts = select_keyed_texts(docs)
    rows_per_doc = texts.groupBy("doc").agg(F.count("*").alias("rows"))
    identities = materialize(
        _compute_text_identities(texts, block_bytes).join(rows_per_doc, "doc")
    )
    groups = identities.groupBy("identity").agg(
        *exprs("max(doc.id) AS keep_id", "sum(rows) AS group_size")
    )
    return join_skewed_lookup(identities, groups, ["identity"]).withColumn(
        "kept", expr("doc.id <=> keep_id")
    )


def _compute_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one ``identity`` per ``doc``: its final label, with the level in the low 5 bits."""
    nodes = _split_into_blocks(texts, block_bytes)
    identity_dfs = []
    for level in count():
        ranked, max_width = _rank_by_content(nodes)
        roots = ranked.filter("width = 1")
        identity_dfs.append(
            roots.selectExpr("doc", f"shiftleft(name, 5) + {level} AS identity")
        )
        if max_width <= 1:
            return union_by_name(identity_dfs).distinct()
        nodes = _pair_adjacent_nodes(ranked.filter("width > 1"))


def _split_into_blocks(texts: DataFrame, size: int) -> DataFrame:
    """Split each text into ``width`` nodes with ``place`` and ``content``. Empty text gives one node."""
    if size < 1:
        raise SettingError("a block needs at least one byte")
    encoded = texts.selectExpr(
        "doc",
        "CAST(text AS binary) AS bytes",
        f"greatest(CAST(ceil(octet_length(text) / {size}) AS int), 1) AS width",
    )
    return encoded.selectExpr(
        "*", "explode(sequence(0, width - 1)) AS place"
    ).selectExpr(
        "doc",
        "place",
        "width",
        f"substring(bytes, place * {size} + 1, {size}) AS content",
    )


def _pair_adjacent_nodes(ranked_nodes: DataFrame) -> DataFrame:
    """Build the next level's nodes, whose content is the two child labels at eight bytes each."""
    pairs = ranked_nodes.groupBy("doc", expr("shiftright(place, 1) AS parent")).agg(
        *exprs(
            "shiftright(max(width) + 1, 1) AS width",
            f"max(if(place % 2 = 0, name, {_NO_PARTNER})) AS former",
            f"max(if(place % 2 = 1, name, {_NO_PARTNER})) AS latter",
        )
    )
    content_sql = (
        "unhex(lpad(hex(former), 16, '0') || lpad(hex(latter), 16, '0')) AS content"
    )
    return pairs.selectExpr("doc", "parent AS place", "width", content_sql)


def _rank_by_content(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return ``nodes`` with the dense rank of their content as ``name``, and their maximum width.

    Nodes are sorted by content hash (``lead``), then by bytes. Range partitioning on hash, document
    and position keeps the sampled rows narrow and spreads skewed content across many partitions. If
    a partition boundary falls within a hash collision, the sort is repeated with the content bytes
    in the partition key. Each task ranks its own partition, and one summary row per partition gives
    its global rank offset. The ranks do not depend on the partition boundaries.
    """
    hashed = nodes.withColumn("lead", expr(_LEAD))
    ranked, summaries = _rank_within_partitions(
        hashed.repartitionByRange("lead", "doc", "place")
    )
    if any(starmap(_has_ambiguous_boundary, pairwise(summaries))):
        ranked, summaries = _rank_within_partitions(
            hashed.repartitionByRange("lead", "content", "doc", "place")
        )

    offsets, next_rank, last_content = {}, 0, None
    for summary in summaries:
        offsets[summary.slice] = next_rank - (summary.low.edge == last_content)
        next_rank = offsets[summary.slice] + summary.high.rank + 1
        last_content = summary.high.edge
    offsets_json = json.dumps(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    global_rank = get(from_json(lit(offsets_json), "array<bigint>"), "slice") + col(
        "rank"
    )
    max_width = max((summary.widest for summary in summaries), default=0)
    return ranked.select("doc", "place", "width", global_rank.alias("name")), max_width


def _rank_within_partitions(nodes: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return nodes with their partition id (``slice``) and local ``rank``, plus partition summaries."""
    sorted_nodes = nodes.sortWithinPartitions("lead", "content")
    with_partition_id = sorted_nodes.withColumn("slice", spark_partition_id())
    schema = f"{with_partition_id.drop('content').schema.toDDL()}, rank long, shares_lead boolean, edge binary"
    ranked = materialize(with_partition_id.mapInArrow(_rank_sorted_partition, schema))
    summaries = ranked.groupBy("slice").agg(
        *exprs(
            "min(struct(rank, lead, edge)) FILTER (WHERE edge IS NOT NULL) AS low",
            "max(struct(rank, lead, edge)) FILTER (WHERE edge IS NOT NULL) AS high",
            "min(lead) FILTER (WHERE shares_lead) AS lowest_shared",
            "max(lead) FILTER (WHERE shares_lead) AS highest_shared",
            "max(width) AS widest",
        )
    )
    return ranked, sorted(summaries.collect(), key=lambda summary: summary.slice)


def _has_ambiguous_boundary(before: Row, after: Row) -> bool:
    """Return whether the boundary between two partitions falls within a hash collision."""
    boundary_hash = before.high.lead
    return boundary_hash == after.low.lead and (
        before.high.edge != after.low.edge
        or boundary_hash in (before.highest_shared, after.lowest_shared)
    )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace sorted content with dense ranks from 0, keeping each batch's first and last as ``edge``."""
    last_rank = -1
    last_hash = None
    last_content = None
    for batch in batches:
        hashes, content = batch["lead"], batch["content"]
        is_new = _flag_value_changes(content, last_content)
        is_collision = is_new & ~_flag_value_changes(hashes, last_hash)
        ranks = last_rank + np.cumsum(is_new)
        last_rank = ranks[-1]
        last_hash = hashes[-1].as_py()
        last_content = content[-1].as_py()
        boundary_values = [None] * len(content)
        boundary_values[0], boundary_values[-1] = content[0].as_py(), last_content
        passthrough = batch.drop_columns("content")
        columns = [
            *passthrough.columns,
            ranks,
            is_collision,
            pa.array(boundary_values, content.type),
        ]
        yield pa.record_batch(
            columns, [*passthrough.schema.names, "rank", "shares_lead", "edge"]
        )


def _flag_value_changes(values: pa.Array, previous: object) -> np.ndarray:
    differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.append(values[0].as_py() != previous, differs)
