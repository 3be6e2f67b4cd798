"""Tests for block-based exact deduplication against grouping by the full text."""

import random
import re
from collections import Counter

import pytest

from larder.llm import exact_dedup, queries, queries_sql
from larder.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    collect_multiset,
    documents,
    query_duckdb,
    make_edge_case_rows,
)


def expected_groups(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, text, keep_id, len(ids), doc_id == keep_id


def test_groups_edge_case_rows_by_full_text(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, make_edge_case_rows()), block_bytes=1 << 15
    )
    actual = collect_multiset(
        marked_df, "doc_id", "text", "keep_id", "group_size", "kept"
    )
    assert actual == Counter(expected_groups(make_edge_case_rows()))


@pytest.mark.parametrize("lead", ["xxhash64(content)", "xxhash64(content) % 2"])
def test_identities_map_one_to_one_to_texts_regardless_of_partitioning(
    spark, spread_out, monkeypatch, lead
):
    monkeypatch.setattr(exact_dedup, "_LEAD", lead)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaaé\0", k=rng.randrange(9))) for _ in range(1500)]
    partitioned, coalesced = (
        collect_multiset(
            mark_exact_duplicates(documents(session, list(enumerate(texts))), 3),
            "text",
            "identity",
        )
        for session in (spread_out, spark)
    )
    assert partitioned == coalesced
    assert (
        len(partitioned)
        == len(set(texts))
        == len({identity for _, identity in partitioned})
    )


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df, block_bytes=1 << 17)
    assert deduped_df.columns == docs_df.columns
    expected = {row[:2] for row in expected_groups(make_edge_case_rows()) if row[-1]}
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_drop_exact_duplicates_shuffles_full_rows_once(spread_out, sample_dir, capsys):
    docs_df = queries.read_table(spread_out, sample_dir, "documents")
    drop_exact_duplicates(docs_df).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_empty_input_returns_no_groups(spark):
    assert not collect_multiset(mark_exact_duplicates(documents(spark, [])), "kept")


def test_query_matches_reference_sql(spark, sample_dir):
    actual = Counter(
        map(tuple, queries.exact_duplicate_groups(spark, sample_dir).collect())
    )
    assert actual == query_duckdb(sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
