"""Tests that each corpus pipeline stage removes exactly the rows it is meant to filter out."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from larder.sources.scratch import materialize
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)


def write_tables(spark, data_dir, rows, labels, items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = generate_text(rng, 25)
    texts = {n: generate_text(rng, 120) for n in range(100)}
    # "grawlix" is a placeholder for an insult.
    texts |= {
        n: f"grawlix {generate_text(rng, 50)} grawlix {generate_text(rng, 50)}"
        for n in range(100, 130)
    }
    texts |= {
        200: texts[1],
        201: texts[2].upper(),
        202: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    rows = [
        *((n, text, f"source{n % 3}") for n, text in texts.items()),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n >= 100)) for n in range(20, 125)]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])
    removed_ids_by_stage = [
        list(range(100, 130)),
        [1, 9001, 9007, None, None],
        [201, 9003, 2**63 - 1],
        [202],
    ]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_multiset(filtered_df, "doc_id") + Counter(
            zip(removed_ids)
        ) == collect_multiset(docs_df, "doc_id")
        docs_df = filtered_df

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).where(
        "source IS NOT NULL"
    )
    assert set(collect_multiset(mixed_df.drop("size"), "doc_id").values()) == {2}


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_sample_produces_mix_of_deduplicated_documents(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir).toPandas()
    assert mixed_df.text.nunique() == mixed_df.doc_id.nunique() > 100
    assert mixed_df["size"].sum() == pytest.approx(
        mixed_df.groupby("source").target.max().sum(), rel=0.1
    )
