"""Detect benchmark contamination in documents using only DataFrame operations.

A document contains a benchmark item if a sliding window with the same number of shingles as the item

1. has a weighted SimHash within a Hamming radius of the item's, found by multi-index hashing on
   bit blocks with no false negatives (Norouzi et al., 2012), and
2. meets the threshold for the exact weighted Jaccard similarity of the two shingle multisets.

Windows start at every word and are processed in segments: for size n, segment k contains the n
windows starting from shingle k * n. A segment is pruned if an upper bound on the similarity of all
its windows is below the threshold, which does not affect results. Within a segment, fingerprints
and similarities are computed from running sums, so the cost is linear in the item length.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lead,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from larder.errors import SettingError, require_columns
from larder.functions.sql import exprs
from larder.llm.documents import (
    document_key,
    select_keyed_texts,
    unique_column_name,
    text_or_empty,
    join_results,
)
from larder.operators.keyed import join_skewed_lookup
from larder.session import get_shuffle_partitions
from larder.sources.scratch import materialize

# In scripts written without spaces, each character is treated as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

_NUM_BLOCKS = 4
_BLOCK_BITS = 16

# Each long packs the vote counters for two fingerprint bits, one per 32-bit half.
_NUM_COUNTERS = 32
_PACKED_COUNTER_MASK = (1 << 32) + 1

_SEGMENT_KEY = ["doc", "size", "offset"]


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for contamination matching. Case and punctuation are always ignored.

    At similarity 0.8, two fingerprints differ in 9.7 bits on average, so a radius of 15 gives about
    97% recall at the threshold, higher recall above it, and full recall for verbatim matches. The
    benchmark's shingle hashes are broadcast if there are at most ``broadcast_shingles`` of them;
    otherwise a shuffle join is used.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    broadcast_shingles: int = 5_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.radius <= 64
        ):
            raise SettingError(
                "leaks need shingles, a threshold in (0, 1] and a radius up to 64"
            )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``leaked_items`` count and the best match to ``docs``.

    The match columns are ``item_id``, ``similarity`` and ``first_word`` (zero-based), all null for
    clean documents. Ties are broken by smallest item id, then earliest window. ``benchmark`` needs
    ``item_id`` and ``text``. Items with the same words are deduplicated, keeping the smallest id. An
    item with no words never matches, and one shorter than a shingle only matches a document with
    exactly the same words. A document shorter than an item is treated as a single window.
    """
    sort_key = "struct(-similarity, item_id IS NULL, item_id, first_word)"
    per_doc = (
        _find_benchmark_matches(docs, benchmark, settings)
        .groupBy("doc")
        .agg(
            *exprs(
                "count(DISTINCT item) AS leaked_items",
                f"min_by(struct(item_id, similarity, first_word), {sort_key}) AS best",
            )
        )
    )
    best_matches = per_doc.selectExpr(
        "doc", "true AS contaminated", "leaked_items", "best.*"
    )
    return join_results(docs, best_matches).withColumns(
        {
            "contaminated": expr("contaminated IS NOT NULL"),
            "leaked_items": expr("coalesce(leaked_items, 0)"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_contamination`` would not flag."""
    key_col = unique_column_name(docs, "doc")
    contaminated_keys = (
        _find_benchmark_matches(docs, benchmark, settings)
        .select(col("doc").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    return keyed_docs.join(materialize(contaminated_keys), key_col, "left_anti").drop(
        key_col
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return doc, item, item_id, first_word and similarity for every window that matches an item."""
    texts = select_keyed_texts(docs)
    item_shingles = materialize(_build_item_shingles(benchmark, settings))
    segments = materialize(_find_candidate_segments(texts, item_shingles, settings))
    segment_shingles = materialize(
        _build_segment_shingles(texts, segments, item_shingles, settings)
    )
    candidates = _join_within_radius(
        _compute_window_fingerprints(segment_shingles),
        _compute_item_fingerprints(item_shingles),
        settings.radius,
    )
    scored = _with_jaccard_similarity(
        materialize(candidates), segment_shingles, item_shingles
    )
    return scored.filter(col("similarity") >= settings.threshold)


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _last_shingle_index_sql(settings: ContaminationSettings) -> str:
    return f"greatest(size(words) - {settings.shingle_words}, 0)"


def _shingle_sql(start_sql: str, settings: ContaminationSettings) -> str:
    """Return SQL for the shingle of ``words`` at ``start_sql``. A too-short text forms one shingle."""
    words = ", ".join(
        f"get(words, {start_sql} + {offset})"
        for offset in range(settings.shingle_words)
    )
    return f"concat_ws(' ', {words})"


def _build_item_shingles(
    benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return each distinct item's shingles with their ``repeats``, ``weight`` and per-item totals.

    A shingle's weight is 16 divided by the number of items containing it, with a minimum of 1,
    which down-weights template boilerplate. Shingles that appear in no item also have weight 16.
    """
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    tokenized = benchmark.select("item_id", _tokenize()).filter("size(words) > 0")
    items = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    keyed_items = items.selectExpr(
        "*", "unhex(sha2(array_join(words, ' '), 256)) AS item"
    )
    positions = keyed_items.selectExpr(
        "*", f"explode(sequence(0, {_last_shingle_index_sql(settings)})) AS place"
    )
    shingle = expr(_shingle_sql("place", settings)).alias("shingle")
    shingle_counts = positions.groupBy("item", "item_id", shingle).agg(
        count("*").alias("repeats")
    )
    weights = shingle_counts.groupBy("shingle").agg(_shingle_weight(count("*")))
    return join_skewed_lookup(shingle_counts, weights, ["shingle"]).selectExpr(
        "*",
        "CAST(sum(repeats) OVER (PARTITION BY item) AS int) AS size",
        "sum(repeats * weight) OVER (PARTITION BY item) AS item_weight",
    )


def _shingle_weight(item_count: Column) -> Column:
    return greatest(floor(16 / item_count), lit(1)).alias("weight")


def _find_candidate_segments(
    texts: DataFrame, item_shingles: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return each ``doc`` with the segments (``stretches``) where a window could meet the threshold.

    A window's similarity is at most the fraction of the item's weight that it contains. Summing
    each segment shingle's largest weight fraction in any item of that size gives an upper bound.
    """
    max_share = F.max(col("weight") / col("item_weight")).alias("share")
    weight_shares = materialize(
        item_shingles.groupBy(xxhash64("shingle").alias("hash"), "size").agg(max_share)
    )
    if weight_shares.count() <= settings.broadcast_shingles:
        weight_shares = broadcast(weight_shares)
    positions = texts.select("doc", _tokenize()).selectExpr(
        "*", f"explode(sequence(0, {_last_shingle_index_sql(settings)})) AS place"
    )
    hashed = positions.selectExpr(
        "doc", "place", f"xxhash64({_shingle_sql('place', settings)}) AS hash"
    )
    offset_sql = "place - place % size"
    hits = hashed.join(weight_shares, "hash").selectExpr(
        "doc",
        "size",
        "share",
        f"explode(array({offset_sql}, {offset_sql} - size)) AS offset",
    )
    upper_bounds = (
        hits.filter("offset >= 0")
        .groupBy(_SEGMENT_KEY)
        .agg(F.sum("share").alias("bound"))
    )
    candidates = upper_bounds.filter(col("bound") + 1e-9 >= settings.threshold)
    return candidates.groupBy("doc").agg(
        expr("collect_list(struct(size, offset)) AS stretches")
    )


def _build_segment_shingles(
    texts: DataFrame,
    segments: DataFrame,
    item_shingles: DataFrame,
    settings: ContaminationSettings,
) -> DataFrame:
    """Return each segment's shingles with their position in the segment (``place``) and ``weight``."""
    candidate_docs = texts.join(segments, "doc").select("doc", "stretches", _tokenize())
    last_index_sql = (
        f"least(2 * size - 2, {_last_shingle_index_sql(settings)} - offset)"
    )
    positions = candidate_docs.selectExpr(
        "doc", "words", "inline(stretches)"
    ).selectExpr(
        "*",
        f"{last_index_sql} AS last",
        f"explode(sequence(0, {last_index_sql})) AS place",
    )
    shingles = positions.selectExpr(
        *_SEGMENT_KEY,
        "last",
        "place",
        f"{_shingle_sql('offset + place', settings)} AS shingle",
    ).distinct()
    weighted = join_skewed_lookup(
        shingles,
        item_shingles.select("shingle", "weight").distinct(),
        ["shingle"],
        "left",
    )
    return weighted.withColumn("weight", coalesce("weight", _shingle_weight(lit(1))))


def _simhash_votes() -> list[Column]:
    """Return a shingle's contribution to each packed counter, based on its ``hash`` and ``weight``."""
    return exprs(
        *(
            f"weight * (shiftright(hash, {bit}) & {_PACKED_COUNTER_MASK})"
            for bit in range(_NUM_COUNTERS)
        )
    )


def _majority_fingerprint(total_weight_col: str) -> Column:
    """Build a fingerprint by setting each bit whose ``votes`` exceed half of ``total_weight_col``."""
    halves = (("votes[{}] & 4294967295", 0), ("shiftright(votes[{}], 32)", 32))
    bits = (
        f"if(2 * ({votes_template.format(bit)}) > {total_weight_col}, shiftleft(1L, {bit + shift}), 0L)"
        for bit in range(_NUM_COUNTERS)
        for votes_template, shift in halves
    )
    return reduce(add, exprs(*bits))


def _compute_item_fingerprints(item_shingles: DataFrame) -> DataFrame:
    item_cols = ["item", "item_id", "size", "item_weight"]
    hashed = item_shingles.selectExpr(
        *item_cols, "xxhash64(shingle) AS hash", "weight * repeats AS weight"
    )
    vote_totals = hashed.groupBy(item_cols).agg(
        array(*map(F.sum, _simhash_votes())).alias("votes")
    )
    return materialize(vote_totals).select(
        *item_cols, _majority_fingerprint("item_weight").alias("item_print")
    )


def _compute_window_fingerprints(segment_shingles: DataFrame) -> DataFrame:
    """Compute the fingerprint and weight of the window at each ``start`` in each segment.

    A shingle's votes are added at the first window containing it and subtracted after the last.
    """
    deltas = segment_shingles.selectExpr(
        *_SEGMENT_KEY,
        "last",
        "xxhash64(shingle) AS hash",
        "stack(2, greatest(place - size + 1, 0), weight, place + 1, -weight) AS (start, weight)",
    ).filter("start <= greatest(last - size + 1, 0)")
    repartitioned = deltas.repartition(
        get_shuffle_partitions(segment_shingles.sparkSession), *_SEGMENT_KEY
    )
    window_spec = Window.partitionBy(_SEGMENT_KEY).orderBy("start")
    running_totals = repartitioned.select(
        *_SEGMENT_KEY,
        "start",
        lead("start").over(window_spec).alias("next_start"),
        F.sum("weight").over(window_spec).alias("window_weight"),
        array(*(F.sum(vote).over(window_spec) for vote in _simhash_votes())).alias(
            "votes"
        ),
    ).filter("NOT next_start <=> start")
    window_fingerprint = _majority_fingerprint("window_weight").alias("window_print")
    return materialize(
        running_totals.select(
            *_SEGMENT_KEY, "start", "window_weight", window_fingerprint
        )
    )


def _fingerprint_block_sql(fingerprint: str, block_index: int | str) -> str:
    return f"(shiftright({fingerprint}, {block_index} * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"


def _join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join windows to items of the same size whose fingerprints differ in at most ``radius`` bits.

    Such a pair has a block that differs in at most ``radius // 4`` bits, so each item is indexed by
    all values within that distance of its blocks. A pair is kept only for its first matching block.
    """
    spark = windows.sparkSession
    block_radius = radius // _NUM_BLOCKS
    flip_masks_sql = f"filter(sequence(0, {(1 << _BLOCK_BITS) - 1}), flip -> bit_count(flip) <= {block_radius})"
    explode_blocks_sql = f"explode(sequence(0, {_NUM_BLOCKS - 1})) AS block"
    index = (
        items.repartition(get_shuffle_partitions(spark), "item")
        .selectExpr("*", explode_blocks_sql)
        .withColumn("flips", spark.range(1).selectExpr(flip_masks_sql).scalar())
        .selectExpr(*items.columns, "block", "explode(flips) AS flip")
        .selectExpr(
            *items.columns,
            "block",
            f"{_fingerprint_block_sql('item_print', 'block')} ^ flip AS bits",
        )
    )
    probes = windows.selectExpr("*", explode_blocks_sql).withColumn(
        "bits", expr(_fingerprint_block_sql("window_print", "block"))
    )
    xor_sql = "window_print ^ item_print"
    block_conditions = (
        f"bit_count({_fingerprint_block_sql(xor_sql, block_index)}) <= {block_radius}"
        for block_index in range(_NUM_BLOCKS)
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded flip masks, so it would
    # broadcast the index regardless of its actual size.
    matches = probes.join(index.hint("merge"), ["size", "block", "bits"]).filter(
        f"bit_count({xor_sql}) <= {radius}"
        f" AND array_position(array({', '.join(block_conditions)}), true) = block + 1"
    )
    return matches.select(
        *_SEGMENT_KEY, "start", "window_weight", "item", "item_id", "item_weight"
    )


def _with_jaccard_similarity(
    candidates: DataFrame, segment_shingles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute each candidate's exact weighted Jaccard similarity, comparing shingles as text.

    If a shingle appears r times in the item, an occurrence counts toward the intersection in windows
    that contain it but not the r-th occurrence before it. Those windows have contiguous start
    positions, so the intersection weight can be computed as a running sum.
    """
    pair_key = [*_SEGMENT_KEY, "item"]
    shared_shingles = (
        segment_shingles.join(candidates.select(pair_key).distinct(), _SEGMENT_KEY)
        .join(item_shingles.select("item", "shingle", "repeats"), ["item", "shingle"])
        .groupBy(*pair_key, "shingle", "repeats", "weight")
        .agg(expr("sort_array(collect_list(place)) AS places"))
        .selectExpr("*", "posexplode(places) AS (nth, place)")
    )
    first_start_sql = (
        "greatest(place - size, get(places, CAST(nth - repeats AS int))) + 1"
    )
    deltas = shared_shingles.selectExpr(
        *pair_key,
        f"stack(2, {first_start_sql}, weight, place + 1, -weight) AS (start, change)",
    )
    intersection_weight = F.sum("change").over(
        Window.partitionBy(pair_key).orderBy("start")
    )
    running_totals = candidates.unionByName(
        deltas, allowMissingColumns=True
    ).withColumn("shared", intersection_weight)
    return running_totals.filter("window_weight IS NOT NULL").selectExpr(
        "doc",
        "item",
        "item_id",
        "offset + start AS first_word",
        "shared / (window_weight + item_weight - shared) AS similarity",
    )
