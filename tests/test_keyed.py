"""Tests for generic operators: deduplication, surrogate ids, upserts, ranking and lookup tables."""

import pytest

from larder.operators.catalog import LookupTable
from larder.operators.keyed import (
    first_per_key,
    merge_by_key,
    find_rows_to_insert,
    assign_surrogate_ids,
)
from larder.operators.ranking import with_position
from larder.schemas import MEAL_RECORDS, Table
from tests.support import make_df

ITEMS = Table(
    "items",
    {"item_id": "bigint", "name": "string", "value": "int", "created_at": "timestamp"},
    id_column="item_id",
    key=("name",),
)


@pytest.fixture
def stored(spark):
    return make_df(spark, ITEMS, [(2**40, "a", 1), (3, "k", 5)])


@pytest.fixture
def batch(spark):
    return spark.sql(
        "VALUES (1, 'a', NULL), (2, 'b', 2), (3, 'b', 3) AS t(line, name, value)"
    )


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.range(1000).selectExpr(
        "id", "nullif(id % 2, 1) AS key", "nullif(id, 0) AS value"
    )
    deduplicated_df = first_per_key(df.repartition(7), ["key"], "id").orderBy("id")
    assert list(map(tuple, deduplicated_df.collect())) == [(0, 0, None), (1, None, 1)]


def test_insert_skips_existing_keys(stored, batch):
    (row,) = find_rows_to_insert(
        first_per_key(batch, ITEMS.key, "line"), stored, ITEMS
    ).collect()
    assert (row.name, row.value) == ("b", 2)


@pytest.mark.parametrize("days", [0, 40, 3000])
def test_insert_skips_existing_rows_for_any_number_of_dates(spark, days):
    def make_meals(num_days, step):
        return spark.range(0, num_days, step).selectExpr(
            "1L AS school_id",
            "DATE '2000-01-01' + int(id) AS meal_date",
            "'중식' AS menu_type",
        )

    assert (
        find_rows_to_insert(
            make_meals(days, 1), make_meals(5000, 2), MEAL_RECORDS
        ).count()
        == days // 2
    )


def test_upsert_uses_latest_values_and_preserves_ids(stored, batch):
    updated, inserted, unchanged = (
        merge_by_key(batch, stored, ITEMS, order="line").orderBy("name").collect()
    )
    assert tuple(updated) == (2**40, "a", None, None, "updated")
    assert (
        (inserted.value, inserted.action) == (3, "inserted")
        and inserted.item_id > 2**40
        and inserted.created_at
    )
    assert tuple(unchanged) == (3, "k", 5, None, "kept")
    changed_df = merge_by_key(batch, stored, ITEMS, keep_untouched=False, order="line")
    assert {row.name for row in changed_df.collect()} == {"a", "b"}


def test_surrogate_ids_are_unique_compact_and_independent_of_partitioning(
    spark, stored
):
    def generate_ids(num_partitions):
        names_df = spark.range(20_000, numPartitions=num_partitions).selectExpr(
            "string(id) AS name"
        )
        return dict(assign_surrogate_ids(names_df, stored, ITEMS).collect())

    ids_by_name = generate_ids(3)
    assert ids_by_name == generate_ids(11)
    assert len(set(ids_by_name.values())) == 20_000
    assert (
        2**40 < min(ids_by_name.values()) and max(ids_by_name.values()) < 2**40 + 30_000
    )


@pytest.mark.parametrize("count", [0, 5000])
def test_positions_are_consecutive_across_partitions(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(count).selectExpr("id", "if(id % 3 = 0, 0, hash(id)) AS score")
    ranked_rows = with_position(df, "score", "id").collect()
    assert [row.position for row in ranked_rows] == list(range(1, count + 1))
    assert ranked_rows == sorted(ranked_rows, key=lambda row: (row.score, row.id))


@pytest.mark.parametrize("inline_limit", [100, 4])
def test_lookup_table_expands_rows_regardless_of_inline_limit(spark, inline_limit):
    lookup_df = spark.range(23).selectExpr(
        "id AS entry", "CAST(id / 4 AS decimal(10,2)) AS cost"
    )
    df = spark.range(6).selectExpr("id", "if(id = 5, 99, NULL) AS entry")
    expanded_df = LookupTable(lookup_df, inline_limit).spread(df)
    expected = [
        (row_id, entry, entry / 4) for row_id in range(5) for entry in range(23)
    ]
    assert sorted(map(tuple, expanded_df.collect())) == [*expected, (5, 99, None)]
    assert LookupTable(lookup_df.limit(0)).spread(df).count() == 1
