"""Training corpus pipeline: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns. See ``larder.llm`` for how null texts,
null ids, duplicate rows and empty tables are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import drop_contaminated
from larder.llm.exact_dedup import drop_exact_duplicates
from larder.llm.mixing import mix
from larder.llm.queries import read_table, assign_source_weights
from larder.llm.simhash import drop_near_duplicates
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data. No-op without labels."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, fit_toxicity(*training_tables))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by SimHash Hamming distance <= 3."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. No-op if the benchmark table is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero, one or two times."""
    return mix(docs, assign_source_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
