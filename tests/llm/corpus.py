"""Small synthetic corpora and reference implementations for testing the corpus operators."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "_place",
    "_record",
    "size",
    "score",
    "Kept",
    "place",
    "odd.name",
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Long sequences are unlikely to repeat by chance."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, special characters, long texts, ties and duplicates."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    long_text = generate_text(rng, 40_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ONE  two"),
        (9006, "É\u00a0é\x00 한글\u3000😀 \x1c"),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), long_text),
        (2**63 - 1, long_text + " "),
    ]


def documents(spark, rows, conflicting_columns=CONFLICTING_COLUMNS):
    """Build a DataFrame from (id, text[, source]) tuples, adding columns with conflicting names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([row[2] if row[2:] else None for row in rows], pa.string()),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in conflicting_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_multiset(df, *columns) -> Counter:
    """Collect ``columns`` as a multiset of tuples, asserting pass-through columns are unchanged."""
    rows = df.toArrow().to_pylist()
    for name in set(CONFLICTING_COLUMNS) & set(df.columns) - set(columns):
        assert all(row[name] == "mine" for row in rows)
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def query_duckdb(data_dir: str, query: str) -> Counter:
    """Run a DuckDB query on the documents in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return Counter(connection.sql(query).fetchall())
