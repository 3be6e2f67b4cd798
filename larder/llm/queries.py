"""Queries that run the corpus operators on a data directory with production settings.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``
tables, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit, regexp_replace, sha2, trim

from larder.llm.chat import format_chats
from larder.llm.decontamination import mark_contamination
from larder.llm.documents import text_or_empty
from larder.llm.exact_dedup import mark_exact_duplicates
from larder.llm.host_reputation import ALLOW, BLOCK, UrlRule, filter_urls
from larder.llm.language_id import fit_language_model, identify_language
from larder.llm.mixing import plan_mix
from larder.llm.simhash import mark_near_duplicates
from larder.llm.substring_dedup import remove_duplicate_substrings
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.operators.keyed import join_skewed_lookup
from larder.operators.ranking import with_position

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked_sources = with_position(sources, col("source").asc_nulls_last())
    weight_index = ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` falls in ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation.

    Pages are joined to ``labels`` by id and count as bad if labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels_by_page = read_table(spark, data_dir, "labels").groupBy(
        col("doc_id").alias("page_id")
    )
    outcomes = labels_by_page.agg(expr("max(greatest(toxic = 1, quality = 0)) AS bad"))
    verdicts = filter_urls(
        pages, join_skewed_lookup(pages, outcomes, ["page_id"]), URL_RULES
    )
    reputation_columns = ["domain", "labelled_pages", "bad_rate", "bad_rate_low"]
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", *reputation_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(3, 1)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    components = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "fingerprint", "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    docs = read_table(spark, data_dir, "documents")
    duplicate_groups = mark_exact_duplicates(
        docs.withColumn("text_sha256", sha2(text_or_empty(), 256))
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix sized at 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_source_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(4, 2)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(regexp_replace("text", whitespace_pattern, " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation in ChatML after a minimum-cost repair of its role sequence."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the best match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )
