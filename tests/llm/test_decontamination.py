"""Tests for contamination detection against a brute-force comparison of all windows and items."""

import random
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from larder.llm import queries
from larder.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = (
    "doc_id",
    "contaminated",
    "leaked_items",
    "item_id",
    "similarity",
    "first_word",
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def make_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return [" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def brute_force_contamination(rows, items, settings):
    item_shingles = {item_id: Counter(make_shingles(text)) for item_id, text in items}
    item_frequency = Counter(
        shingle for counts in item_shingles.values() for shingle in counts
    )

    def get_weights(counts):
        return np.array(
            [n * max(16 // max(item_frequency[s], 1), 1) for s, n in counts.items()],
            int,
        )

    def simhash(counts):
        hashes = np.array(
            [xxhash.xxh64_intdigest(s.encode(), 42) for s in counts], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        return 2 * get_weights(counts) @ bits > get_weights(counts).sum()

    for doc_id, text in rows:
        doc_shingles, matches = make_shingles(text), []
        for item_id, item in item_shingles.items():
            for start in range(max(len(doc_shingles) - item.total(), 0) + 1):
                window = Counter(doc_shingles[start : start + item.total()])
                similarity = (
                    get_weights(window & item).sum() / get_weights(window | item).sum()
                )
                if similarity >= settings.threshold:
                    if (simhash(window) != simhash(item)).sum() <= settings.radius:
                        matches.append((-similarity, item_id, start))
        neg_similarity, item_id, start = min(matches, default=(None, None, None))
        leaked_items = len({match[1] for match in matches})
        yield doc_id, bool(
            matches
        ), leaked_items, item_id, neg_similarity and -neg_similarity, start


@pytest.mark.parametrize(
    "settings",
    [
        ContaminationSettings(),
        ContaminationSettings(threshold=0.5, radius=10, broadcast_shingles=0),
    ],
)
def test_finds_all_windows_within_radius_and_threshold(spark, settings):
    rng = random.Random(7)
    template = generate_text(rng, 12)
    texts = [generate_text(rng, size) for size in (5, 14, 30, 30, 90)]
    texts += [f"{template} {generate_text(rng, 10)}" for _ in range(4)] + [
        "to be or not " * 8
    ]
    rows = [
        (1000, f"{generate_text(rng, 30)} {template} {generate_text(rng, 30)}"),
        (1001, " ".join(texts)),
    ]
    for doc_id in range(120):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            i = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[i : i + 1] = rng.choice([[], ["other"], [words[i], "more"]])
        padding = [generate_text(rng, rng.choice([0, 3, 70])) for _ in range(2)]
        rows.append((doc_id, f"{padding[0]} {', '.join(words).upper()}! {padding[1]}"))
    items = list(enumerate(texts))

    marked_df = mark_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), settings
    )

    expected = list(brute_force_contamination(rows, items, settings))
    assert not expected[0][1] and sum(row[1] and row[4] < 1 for row in expected) > 10
    assert collect_multiset(marked_df, *RESULT_COLUMNS) == Counter(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "the one two"),
        (2, "序言。天地玄黄，宇宙洪荒。日月"),
    ]
    duplicate_text = rows[6][1]
    long_text_words = rows[12][1].split()
    items = [
        (5, duplicate_text),
        (3, duplicate_text.upper()),
        (3, duplicate_text),
        (6, None),
        (7, "?!"),
        (None, "one, two"),
    ]
    items += [(8, " ".join(long_text_words[-1500:])), (9, "天地玄黄宇宙洪荒")]
    docs_df = documents(spark, rows)
    marked_df = mark_contamination(docs_df, make_benchmark_df(spark, items))
    assert Counter(
        row for row in collect_multiset(marked_df, *RESULT_COLUMNS).elements() if row[1]
    ) == {
        (9005, True, 1, None, 1.0, 0): 1,
        (9007, True, 1, 3, 1.0, 0): 2,
        (None, True, 1, 3, 1.0, 0): 1,
        (-(2**63), True, 1, 8, 1.0, 38_500): 1,
        (2**63 - 1, True, 1, 8, 1.0, 38_500): 1,
        (2, True, 1, 9, 1.0, 2): 1,
    }


def test_empty_benchmark_drops_no_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    )
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        mark_contamination(documents(spark, []), make_benchmark_df(spark, [(1, "a")])),
        *RESULT_COLUMNS,
    )


def test_query_finds_verbatim_benchmark_items_in_sample(spark, larger_sample_dir):
    docs, items = (
        queries.read_table(spark, larger_sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    item_shingles = [set(make_shingles(item.text)) for item in items]
    expected_ids = {
        doc.doc_id
        for doc in docs
        if any(map(set(make_shingles(doc.text)).issuperset, item_shingles))
    }
    marked = queries.benchmark_contamination(spark, larger_sample_dir).collect()
    assert len(marked) == len(docs)
    assert (
        expected_ids
        and {row.doc_id for row in marked if row.contaminated} == expected_ids
    )
