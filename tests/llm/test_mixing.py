"""Tests for source mixing against hand-computed targets and entropy-balancing constraints."""

import random

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.mixing import MixSettings, mix, plan_mix
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    split_words,
)


def make_weights_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source string, weight int")


@pytest.fixture(scope="module")
def rows():
    """Return documents of 1 to 200 words from four sources with 20,100 words each."""
    sizes = [
        (source, size) for source in ("a", "b", "c", None) for size in range(1, 201)
    ]
    random.Random(8).shuffle(sizes)
    return [
        (doc_id, "word " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def given(spark):
    return make_weights_df(
        spark, ("a", 7), ("a", 3), ("b", 7), ("c", 1), (None, 4), ("absent", 9)
    )


@pytest.fixture(scope="module")
def plan(spark, rows, given):
    return plan_mix(documents(spark, rows), given).toPandas().fillna({"source": "null"})


def test_redistributes_excess_until_no_source_exceeds_cap(plan):
    # Budget is 6x the source size: a hits its cap, then b; c and null split the remaining 2x at 1:4.
    targets = plan.groupby("source").target.first() / 20_100
    assert dict(targets) == pytest.approx({"a": 2, "b": 2, "c": 0.4, "null": 1.6})
    assert set(plan.source_size) == {20_100}


@pytest.mark.parametrize("source", ["c", "null"])
def test_rates_follow_capped_exponential_tilt_and_meet_target(plan, source):
    docs_df = plan[plan.source == source].sort_values("size")
    multiplier = np.log(docs_df.rate.iloc[0])
    assert list(docs_df.rate) == pytest.approx(
        list(np.minimum(np.exp(multiplier * docs_df["size"]), 2))
    )
    assert docs_df.rate @ docs_df["size"] == pytest.approx(
        docs_df.target.iloc[0], rel=1e-6
    )


def test_rounded_copies_meet_target_within_half_a_document(plan):
    assert (plan.copies - plan.rate).abs().max() < 1 and plan.copies.max() == 2
    for _, docs_df in plan.groupby("source"):
        assert abs(docs_df.copies @ docs_df["size"] - docs_df.target.iloc[0]) <= 100
        assert docs_df.copies.mean() == pytest.approx(docs_df.rate.mean(), abs=0.07)


def test_mix_matches_plan_regardless_of_partitioning(spread_out, rows, given, plan):
    mixed_df = mix(
        documents(spread_out, rows[::-1]), spread_out.createDataFrame(given.toArrow())
    )
    expected = {
        (row.doc_id, n + 1): 1 for row in plan.itertuples() for n in range(row.copies)
    }
    assert collect_multiset(mixed_df.drop("size"), "doc_id", "copy") == expected


def test_handles_edge_case_rows_and_unweighted_or_empty_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "", "silent"),
        (2, "two words", "unweighted"),
        (2, "two words", None),
    ]
    weights_df = make_weights_df(spark, (None, 1), ("silent", 5), ("unweighted", None))
    plan_df = plan_mix(
        documents(spark, rows), weights_df, MixSettings(budget=9, max_copies=3)
    )
    actual = collect_multiset(plan_df, "text", "source", "size", "copies")
    assert actual.total() == len(rows)
    for text, source, size, copies in actual:
        assert (size, copies) == (
            len(split_words(text)),
            3 if size and source is None else 0,
        )


def test_converges_with_skewed_document_sizes(spark):
    rows = [(0, "word " * 200_000, "a"), *((n, "word", "a") for n in range(1, 50))]
    plan_df = plan_mix(
        documents(spark, rows),
        make_weights_df(spark, ("a", 1)),
        MixSettings(budget=1.9999),
    )
    expected_size, target = plan_df.selectExpr(
        "sum(rate * size)", "max(target)"
    ).first()
    assert expected_size == pytest.approx(target, rel=1e-6)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix(docs_df, queries.assign_source_weights(docs_df)).isEmpty()


def test_assigns_source_weights_in_code_point_order(spark):
    sources = ["B", "a", "src10", "src2", "\uff5e", "😀", None]
    docs_df = documents(spark, [(1, "", source) for source in sources * 2])
    assert dict(queries.assign_source_weights(docs_df).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )
