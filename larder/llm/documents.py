"""Document keys and helpers for joining results back to the input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from larder.errors import require_columns
from larder.operators.keyed import join_skewed_lookup
from larder.session import enable_skew_join_optimization

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<id: long, variant: long>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a non-null key from the id and a hash that distinguishes texts sharing that id.

    The fields are declared nullable to match keys read back from Parquet. Otherwise, joining the
    two would cast one side and reshuffle it even if it is already partitioned by the key.
    """
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE)


def id_sort_key(key_col: str = "doc") -> Column:
    """Return a sort key that orders document keys by ascending id, nulls last."""
    return struct(
        col(f"{key_col}.id").isNull().alias("lacks_id"), col(key_col).alias("key")
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``doc`` key, ``text`` and any ``extra_cols``, dropping all other columns."""
    require_columns(docs, ["doc_id", "text"], "the table of documents")
    enable_skew_join_optimization(docs.sparkSession)
    return docs.select(
        document_key().alias("doc"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    docs: DataFrame, results: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc``."""
    key_col = unique_column_name(docs, "doc")
    result_cols = [column for column in results.columns if column != "doc"]
    keyed_docs = docs.withColumn(
        key_col, document_key() if join_key is None else join_key
    ).drop(*result_cols)
    return join_skewed_lookup(
        keyed_docs, results.withColumnRenamed("doc", key_col), [key_col], "left"
    ).drop(key_col)


def select_one_row_per_doc(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` key in ``selected_docs``.

    The non-text columns break ties between duplicates. Each task deduplicates before the shuffle.
    """
    key_col = unique_column_name(docs, "doc")
    row_number_col = unique_column_name(docs, "place")
    tiebreak_cols = [
        f"`{column.replace('`', '``')}`" for column in docs.columns if column != "text"
    ]
    window_spec = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number().over(window_spec)
    )
    selected_keys = selected_docs.select(col("doc").alias(key_col))
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(selected_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
