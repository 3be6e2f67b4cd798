"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries, queries_sql
from larder.llm.anchors import extract_anchored_passages
from larder.llm.documents import KEY_TYPE
from larder.llm.substring_dedup import (
    SubstringDedupSettings,
    _match_by_broadcast,
    remove_duplicate_substrings,
)
from larder.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    collect_multiset,
    documents,
    query_duckdb,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SMALL_VOCAB_TEXTS = st.lists(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=30), min_size=1
)


def find_duplicate_span_words(texts, window_size):
    """For each text in corpus order, yield the word positions covered by previously seen windows."""
    seen = set()
    for words in texts:
        positions = set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                positions.update(range(start, start + window_size))
            seen.add(ngram)
        yield positions


def make_record_batch(texts, text_column):
    doc_keys = [{"id": doc_id, "variant": 0} for doc_id in range(len(texts))]
    joined_texts = [" ".join(words) for words in texts]
    return pa.record_batch(
        {"doc": doc_keys, "start": [0] * len(texts), text_column: joined_texts}
    )


@settings(deadline=None)
@given(SMALL_VOCAB_TEXTS, st.integers(1, 6))
def test_maximal_matches_cover_duplicate_windows(texts, window_size):
    passages = make_record_batch(texts, "passage")
    actual = [set() for _ in texts]
    for span in (
        SuffixAutomaton.of(passages[::-1])
        .repeated_spans(passages, window_size)
        .to_pylist()
    ):
        actual[span["doc"]["id"]].update(range(span["start"], span["stop"]))
    assert actual == list(find_duplicate_span_words(texts, window_size))


@settings(deadline=None)
@given(SMALL_VOCAB_TEXTS, st.integers(3, 8), st.integers(1, 3))
def test_identical_windows_have_same_anchor_and_separate_passages(
    texts, window_size, anchor_words
):
    anchors, window_count = {}, 0
    for passage in extract_anchored_passages(
        make_record_batch(texts, "text"), window_size, anchor_words
    ).to_pylist():
        words = texts[passage["doc"]["id"]][passage["start"] :]
        ngrams = {tuple(words[i : i + window_size]) for i in range(passage["windows"])}
        window_count += len(ngrams)
        assert all(
            anchors.setdefault(ngram, passage["anchor"]) == passage["anchor"]
            for ngram in ngrams
        )
    assert window_count == sum(max(len(words) - window_size + 1, 0) for words in texts)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passage = generate_text(rng, 55)
    phrase = generate_text(rng, 17)
    original = generate_text(rng, 3000).split()
    texts = [
        *(
            f"{generate_text(rng, 9)}\n{passage}\t{generate_text(rng, 9)}"
            for _ in range(200)
        ),
        *(
            f"{generate_text(rng, 6, 9)} {phrase} {generate_text(rng, 6, 9)}"
            for _ in range(1200)
        ),
        *(" ".join(word for word in original if rng.random() > 0.03) for _ in range(5)),
        *(" ".join(passage.split()[:size]) for size in (19, 20, 21)),
        passage.upper(),
        "la " * 21,
        "tick tock " * 1500,
    ]
    return [*zip(rng.sample(range(5000), len(texts)), texts), *make_edge_case_rows()]


@pytest.mark.parametrize("broadcast_bytes", [0, 60_000, 10**8])
def test_removes_duplicates_regardless_of_broadcast_threshold(
    spread_out, rows, broadcast_bytes
):
    dedup_settings = SubstringDedupSettings(
        shard_bytes=30_000, lane_bytes=20_000, broadcast_bytes=broadcast_bytes
    )
    deduped_df = remove_duplicate_substrings(
        documents(spread_out, rows), dedup_settings
    )

    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    duplicate_positions = dict(
        zip(
            distinct_rows,
            find_duplicate_span_words(
                [split_words(text) for _, text in distinct_rows], 20
            ),
        )
    )
    expected = Counter()
    for row in rows:
        words = split_words(row[1])
        remaining_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions[row]
        ]
        expected[
            row[0], len(words), len(duplicate_positions[row]), *remaining_words
        ] += 1
    actual = collect_multiset(
        deduped_df, "doc_id", "n_words", "n_removed", "text"
    ).elements()
    assert (
        Counter((*counts, *split_words(text)) for *counts, text in actual) == expected
    )


def test_broadcast_match_merges_windows_into_spans_within_partition(spark):
    words = [f"w{i}" for i in range(120)]
    duplicate_keys = [(1, 0), (1, 1), (None, 0), (0, 0)]
    windows = [
        (doc, start, " ".join(words[start : start + 20]), start % 7)
        for doc in [(-1, 0), *duplicate_keys]
        for start in [*range(30), *range(50, 70), 89]
    ]
    schema = f"doc {KEY_TYPE}, start int, passage string, shard long"
    passages_df = spark.createDataFrame(windows, schema).repartition(1)
    spans_df = _match_by_broadcast(
        passages_df.filter("doc.id = -1"), passages_df, SubstringDedupSettings()
    )
    actual = Counter(
        (tuple(doc), start, stop) for doc, start, stop in spans_df.collect()
    )
    assert actual == Counter(
        (doc, *span) for doc in duplicate_keys for span in [(0, 49), (50, 109)]
    )


def test_preserves_whitespace_around_removed_spans(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, " x\n\na  b\tc y\r\nb c d")])
    actual = (
        remove_duplicate_substrings(docs_df, SubstringDedupSettings(min_words=3))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in actual] == [
        ("a b c d", []),
        (" x\n\ny\r\n", [(1, 4), (5, 8)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        remove_duplicate_substrings(documents(spark, [])), "n_removed"
    )


def test_query_matches_reference_sql(spark, larger_sample_dir):
    deduped_df = queries.repeated_passage_removal(spark, larger_sample_dir)
    actual = Counter(map(tuple, deduped_df.collect()))
    assert actual == query_duckdb(
        larger_sample_dir, queries_sql.WORDS_AFTER_SUBSTRING_DEDUP
    )
