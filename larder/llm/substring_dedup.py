"""Substring deduplication with suffix automata: remove long word sequences that occur earlier.

The corpus is matched against itself. Streaming every document through the automaton of every shard
would be quadratic, so the reference text is sharded by content instead:

1. Documents are split into passages whose windows share an anchor (``larder.llm.anchors``). Equal
   windows have equal anchors, so a passage maps to one shard, or none if its anchor is unique.
   Adjacent anchors in a document share a shard, so that their passages can be merged again.
2. The first occurrence of each distinct passage is added to the suffix automaton of its shard.
3. Every passage is streamed through that automaton to compute its matching statistics, and the
   maximal matches that reach the length threshold are removed from the documents.

The automata of the hottest shards are broadcast, up to a size limit, and their passages are matched
without a shuffle. Every other shard is replicated only to the tasks that hold its passages. Hashes
are used only to partition passages; matching compares the actual words.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
)

from larder.errors import SettingError
from larder.functions.sql import exprs
from larder.llm.anchors import extract_anchored_passages
from larder.llm.documents import (
    KEY_TYPE,
    WORD_PATTERN,
    id_sort_key,
    select_keyed_texts,
    text_or_empty,
    with_struct_fields,
    join_results,
)
from larder.llm.suffix_automaton import SuffixAutomaton
from larder.llm.words import slice_by_bytes
from larder.operators.keyed import join_skewed_lookup
from larder.session import get_shuffle_partitions
from larder.sources.scratch import materialize_and_clean_up, materialize

_DOC_FIELD = f"doc {KEY_TYPE}"
_SPANS_SCHEMA = f"{_DOC_FIELD}, start long, stop long"
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

_SECTION_WORDS = 128
_MAX_RANGE_LENGTH = 1024
_FREQUENCY_THRESHOLD = 128
_MAX_BROADCAST_SHARDS = 1024
_ANCHOR_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Duplicates of ``min_words`` or more are removed. The other settings affect only performance.

    Longer anchors repeat less often by chance, but produce more passages. A shard holds about
    ``shard_bytes`` of reference text, and a task streams about ``lane_bytes`` through it.
    Automata are broadcast for at most ``broadcast_bytes`` of reference text; they have at most two
    states and three transitions per word.
    """

    min_words: int = 20
    anchor_words: int = 7
    shard_bytes: int = 256 << 10
    lane_bytes: int = 4 << 20
    broadcast_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_words, self.anchor_words, self.shard_bytes, self.lane_bytes)
            < 1
        ):
            raise SettingError(
                "the lengths and sizes for removing repeats must be positive"
            )


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Deduplicate substrings in ``text``, adding ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is in a sequence of ``min_words`` that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Matching uses the original input. Words
    are split on ASCII whitespace and compared without normalization. A removed word's trailing
    whitespace is also removed; other whitespace is preserved, and null text becomes empty. Spans
    are zero-based word offsets with an exclusive ``stop``.
    """
    texts = select_keyed_texts(docs)
    ranges = materialize_and_clean_up(partial(_find_candidate_ranges, texts, settings))
    passages = materialize_and_clean_up(
        partial(_extract_passages, texts, ranges, settings)
    )
    docs_with_spans = join_results(
        docs,
        materialize_and_clean_up(partial(_find_duplicate_spans, passages, settings)),
    )
    remove_spans_udf = arrow_udf(
        _remove_spans,
        "text binary, n_words long, n_removed long,"
        " removed_spans array<struct<start: long, stop: long>>",
    )
    result = with_struct_fields(
        docs_with_spans,
        remove_spans_udf(text_or_empty().cast("binary"), "removed_spans"),
    )
    return result.withColumn("text", col("text").cast("string"))


def _find_candidate_ranges(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return, per ``doc``, the ranges (``places``) of passages whose anchor occurs more than once.

    Each anchor has one shard key (``home``): a section of one of the documents that contain it.
    To avoid oversized shards, a frequent anchor is its own shard key. An anchor seen with all 64
    ``flavour`` values has hundreds of distinct passages, as is typical of a common phrase; these
    are split into single windows with a null shard key.
    """
    window_words = settings.min_words
    anchor_words = min(settings.anchor_words, settings.min_words)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _ANCHOR_SLICE_BYTES):
                yield extract_anchored_passages(
                    batch[row_slice], window_words, anchor_words
                )

    schema = f"{_DOC_FIELD}, start int, windows int, anchor long, flavour int"
    anchors = materialize(texts.mapInArrow(extract_anchors, schema))
    section_id = f"shiftleft(xxhash64(doc), 24) + start DIV {_SECTION_WORDS}"
    shard_key = f"""CASE WHEN bit_or(shiftleft(1L, flavour)) = -1 THEN NULL
                    WHEN count(*) > {_FREQUENCY_THRESHOLD} THEN anchor ELSE min({section_id}) END"""
    anchor_stats = anchors.groupBy("anchor").agg(
        *exprs("count(*) AS uses", f"{shard_key} AS home")
    )
    candidates = join_skewed_lookup(
        anchors, anchor_stats.filter("uses > 1"), ["anchor"]
    ).selectExpr(
        "doc",
        "explode(sequence(start, start + if(home IS NULL, windows - 1, 0))) AS start",
        "if(home IS NULL, 1, windows) AS windows",
        "home",
    )
    ranges_expr = "sort_array(collect_set(struct(start, start + windows AS stop, home))) AS places"
    return _merge_adjacent_ranges(candidates.groupBy("doc").agg(expr(ranges_expr)))


def _merge_adjacent_ranges(docs: DataFrame) -> DataFrame:
    """Merge adjacent ranges in ``places`` that share a shard key, up to a bounded length."""

    def can_merge(left: str, right: str) -> str:
        return f"""({left}.stop = {right}.start AND {left}.home = {right}.home
            AND {left}.start DIV {_MAX_RANGE_LENGTH} = {right}.start DIV {_MAX_RANGE_LENGTH})"""

    heads = f"filter(places, (place, i) -> {can_merge('get(places, i - 1)', 'place')} IS NOT TRUE)"
    tails = f"filter(places, (place, i) -> {can_merge('place', 'get(places, i + 1)')} IS NOT TRUE)"
    merged = "named_struct('start', head.start, 'stop', tail.stop, 'home', head.home)"
    return docs.selectExpr(
        "doc", f"zip_with({heads}, {tails}, (head, tail) -> {merged}) AS places"
    )


def _extract_passages(
    texts: DataFrame, places: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Extract the passage for each range in ``places``, using its hash if the shard key is null."""
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    tokenized = texts.join(places, "doc").select("doc", "places", words)
    passage = f"array_join(slice(words, start + 1, stop - start + {settings.min_words - 1}), ' ')"
    return (
        tokenized.selectExpr("doc", "words", "inline(places)")
        .selectExpr("doc", "start", "home", f"{passage} AS passage")
        .withColumn("home", expr("coalesce(home, xxhash64(passage))"))
    )


def _find_duplicate_spans(
    passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return, per ``doc``, its passages' maximal matches in the reference as ``removed_spans``."""
    earliest = F.min(struct(id_sort_key().alias("order"), "start")).alias("earliest")
    first_occurrences = passages.groupBy("home", "passage").agg(earliest)
    reference = materialize(
        first_occurrences.selectExpr(
            "earliest.order.key AS doc",
            "earliest.start",
            "home",
            "passage",
            "octet_length(passage) AS bytes",
        )
    )
    (total_bytes,) = reference.agg(F.sum("bytes")).first()
    shard = expr(
        f"pmod(xxhash64(home), {math.ceil((total_bytes or 1) / settings.shard_bytes)})"
    )
    reference = reference.withColumn("shard", shard).drop("home")
    passages = passages.withColumn("shard", shard).drop("home")

    reference_sizes = reference.groupBy("shard").agg(F.sum("bytes").alias("bytes"))
    query_sizes = passages.groupBy("shard").agg(
        F.sum(octet_length("passage")).alias("demand")
    )
    shard_stats = materialize(reference_sizes.join(query_sizes, "shard"))
    is_broadcast = col("shard").isin(
        _select_hot_shards(shard_stats, settings.broadcast_bytes)
    )
    broadcast_matches = _match_by_broadcast(
        reference.filter(is_broadcast), passages.filter(is_broadcast), settings
    )
    shuffle_matches = _match_by_shuffle(
        reference, passages, shard_stats.filter(~is_broadcast), settings
    )
    spans = expr("sort_array(collect_set(struct(start, stop))) AS removed_spans")
    return broadcast_matches.union(shuffle_matches).groupBy("doc").agg(spans)


def _select_hot_shards(shard_stats: DataFrame, budget_bytes: int) -> list[int]:
    """Greedily select the most queried shards whose reference text fits in ``budget_bytes``."""
    hot_shards = []
    for row in shard_stats.orderBy(desc("demand"), "shard").head(_MAX_BROADCAST_SHARDS):
        if row.bytes <= budget_bytes:
            hot_shards.append(row.shard)
            budget_bytes -= row.bytes
    return hot_shards


def _match_by_broadcast(
    reference: DataFrame, passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        serialized = pickle.dumps(vars(SuffixAutomaton.of(_to_record_batch(shard))))
        return pa.table({"shard": shard["shard"][:1], "parts": [serialized]})

    spark = reference.sparkSession
    repartitioned = reference.repartition(get_shuffle_partitions(spark), "shard")
    automata_df = repartitioned.groupBy("shard").applyInArrow(
        build_automaton, "shard long, parts binary"
    )
    automata = spark.sparkContext.broadcast(
        {shard: pickle.loads(serialized) for shard, serialized in automata_df.collect()}
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for shard in batch["shard"].unique():
                automaton = SuffixAutomaton(**automata.value[shard.as_py()])
                queries = batch.filter(pc.equal(batch["shard"], shard))
                spans.append(automaton.repeated_spans(queries, settings.min_words))
            if spans:
                yield _merge_spans(pa.concat_batches(spans))

    return passages.mapInArrow(match_batches, _SPANS_SCHEMA)


def _match_by_shuffle(
    reference: DataFrame,
    passages: DataFrame,
    shard_stats: DataFrame,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Match with a salted cogroup, replicating each shard to every salt bucket (``lane``)."""

    def match_group(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if queries.num_rows == 0:
            return pa.table({})
        automaton = SuffixAutomaton.of(_to_record_batch(shard))
        return pa.table(
            _merge_spans(
                automaton.repeated_spans(_to_record_batch(queries), settings.min_words)
            )
        )

    def group_by_salted_shard(df: DataFrame, salt_expr: str):
        salt_counts = shard_stats.selectExpr(
            "shard", f"ceil(demand / {settings.lane_bytes}) AS lanes"
        )
        salted = df.join(salt_counts, "shard").selectExpr(
            "shard", f"{salt_expr} AS lane", "doc", "start", "passage"
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return salted.repartition(num_partitions, "shard", "lane").groupBy(
            "shard", "lane"
        )

    reference_groups = group_by_salted_shard(
        reference, "explode(sequence(0, lanes - 1))"
    )
    passage_groups = group_by_salted_shard(
        passages, "pmod(xxhash64(doc, start), lanes)"
    )
    return reference_groups.cogroup(passage_groups).applyInArrow(
        match_group, _SPANS_SCHEMA
    )


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each document.

    A text with many near duplicates is matched window by window, which produces one span per word.
    """
    if spans.num_rows == 0:
        return spans
    ids = spans["doc"].field("id")
    variants = spans["doc"].field("variant")
    key = [np.asarray(field) for field in (variants, ids.fill_null(0), ids.is_null())]
    order = np.lexsort([spans["start"].to_numpy(), *key])
    starts, stops = (spans[name].to_numpy()[order] for name in ("start", "stop"))
    is_new_doc = np.any(
        [field[order[1:]] != field[order[:-1]] for field in key], axis=0
    )
    # Offset each document past the previous one so a single running maximum works for all of them.
    offsets = np.append(0, np.cumsum(is_new_doc)) * (stops.max() + 1)
    max_stops = np.maximum.accumulate(stops + offsets)
    group_starts = np.flatnonzero(starts + offsets > np.append(-1, max_stops[:-1]))
    columns = [
        spans["doc"].take(order[group_starts]),
        starts[group_starts],
        np.maximum.reduceat(stops, group_starts),
    ]
    return pa.record_batch(columns, spans.schema.names)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the sorted ``spans`` from each text; return the text, word counts and merged spans."""
    bounds = spans.value_lengths().fill_null(0).to_numpy().cumsum()[:-1]
    starts, stops = (
        np.split(field.to_numpy(), bounds) for field in spans.flatten().flatten()
    )
    rows = [
        _remove_spans_from_text(text.as_py(), *span)
        for text, *span in zip(texts, starts, stops)
    ]
    fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(rows, pa.struct({**fields, "removed_spans": _SPAN_LIST_TYPE}))


def _remove_spans_from_text(
    text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple:
    characters = np.frombuffer(b" " + text, np.uint8)
    is_space = (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if len(starts) == 0:
        return text, len(word_starts), 0, []
    max_stops = np.maximum.accumulate(stops)
    group_starts = np.flatnonzero(starts[1:] > max_stops[:-1]) + 1
    starts = starts[np.append(0, group_starts)]
    stops = max_stops[np.append(group_starts - 1, -1)]
    byte_offsets = np.append(word_starts, len(text))
    retained_ranges = zip([0, *byte_offsets[stops]], [*byte_offsets[starts], len(text)])
    deduplicated_text = b"".join(text[begin:end] for begin, end in retained_ranges)
    merged_spans = list(zip(starts.tolist(), stops.tolist()))
    return (
        deduplicated_text,
        len(word_starts),
        int((stops - starts).sum()),
        merged_spans,
    )
