"""Tests for the query plan properties the jobs need to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from larder.operators import cleaning, coverage, deliveries, log_reports, meal_reports
from larder.operators.keyed import (
    join_skewed_lookup,
    merge_by_key,
    prune_by_batch_dates,
    find_rows_to_insert,
    prune_by_batch_ids,
)
from larder.plans import reports, risk, supply
from larder.schemas import INGREDIENTS, INVENTORY_LOG, MEAL_RECORDS, RECIPES, SCHOOLS
from larder.sources.store import Store
from larder.streaming.totals import MONTHLY_SUMS
from tests.support import make_df

COPIES = 200_000


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_balance_prunes_columns_and_shuffles_only_aggregates(spark, sample_dir, capsys):
    plan = get_query_plan(risk.risk_labels(spark, sample_dir), capsys)
    scanned_columns = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert scanned_columns == [
        {"school_id", "category_id", "delivery_start", "contract_amount"},
        {"school_id", "meal_date", "actual_meal_cnt"},
    ]
    assert plan.count("hashpartitioning") == 3 and "Join" not in plan


def test_ingredient_needs_avoid_shuffle_after_recipe_fan_out(spark, sample_dir, capsys):
    plan = get_query_plan(reports.meal_ingredient_needs(spark, sample_dir), capsys)
    assert len(re.findall("(hash|range)partitioning", plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        risk.prorated_risk_labels,
        risk.top_category_balance,
        reports.meal_ingredient_needs,
        reports.supplier_risk_exposure,
        supply.runout_dates,
        supply.uncovered_meal_days,
        supply.overlapping_contracts,
        supply.contract_fulfilment,
        supply.ingredient_cost_per_person,
        supply.perishable_stock,
    ],
)
def test_job_requires_no_broadcast_cross_join_or_python_udf(
    without_broadcasts, sample_dir, capsys, job
):
    plan = get_query_plan(job(without_broadcasts, sample_dir), capsys)
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(COPIES, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = join_skewed_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == COPIES
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_load_pushes_down_batch_date_filter(spark, sample_dir, capsys):
    batch_df = make_df(spark, MEAL_RECORDS, [(None, 1, date(2024, 3, 4), 10, "야식")])
    inserts_df = find_rows_to_insert(
        batch_df, Store(spark, sample_dir).read(MEAL_RECORDS), MEAL_RECORDS
    )
    assert re.search(
        r"PushedFilters: .*meal_date,2024-03-04", get_query_plan(inserts_df, capsys)
    )


def test_overlaps_are_counted_without_pairwise_join(spark):
    contracts_df = spark.range(COPIES).selectExpr(
        "id AS contract_id",
        "1L AS school_id",
        "id % 2 AS supplier_id",
        "1L AS category_id",
        "DATE '2024-03-01' - int(id % 90) AS delivery_start",
        "DATE '2024-03-01' + int(id % 70) AS delivery_end",
        "CAST(10 AS decimal(15,2)) AS contract_amount",
    )
    totals = (
        coverage.find_overlapping_contracts(contracts_df)
        .drop("contract_id")
        .distinct()
        .collect()
    )
    assert list(map(tuple, totals)) == [
        (1, 1, COPIES - 1, COPIES // 2 - 1, 10 * (COPIES - 1))
    ]


def test_duplicate_deliveries_are_numbered_without_window(spark, capsys):
    deliveries_df = spark.range(COPIES).selectExpr(
        "id * 1000003 AS delivery_id",
        *(f"1L AS {name}_id" for name in ("school", "ingredient", "supplier")),
        "DATE '2024-03-01' AS delivery_date",
        *(f"1 AS {name}" for name in ("quantity", "unit_price", "total_price")),
    )
    duplicates_df = deliveries.find_duplicate_deliveries(deliveries_df)
    assert "Window" not in get_query_plan(duplicates_df, capsys)
    assert duplicates_df.where("delivery_id = copy_no * 1000003").count() == COPIES - 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, capsys):
    feed_df = spark.range(COPIES).selectExpr(
        "id AS line_no",
        "concat('가', repeat(' ', id % 3)) AS school_name",
        "'20240301' AS meal_date",
        "string(id + 7) AS actual_meal_cnt",
        "'중식' AS menu_type",
    )
    meals_df = cleaning.clean_meals(feed_df)
    assert "partial_min_by" in get_query_plan(meals_df, capsys)
    assert [row[:5] for row in meals_df.collect()] == [
        (0, "가", date(2024, 3, 1), "중식", 7)
    ]


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled to simulate large partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def count_scanned_rows(df):
    """Execute ``df``, a filtered table, and return the output row count of its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_single_month_load_skips_files_of_other_months(uncoalesced, tmp_path):
    store = Store(uncoalesced, str(tmp_path))
    meals_df = uncoalesced.range(24_000).selectExpr(
        "id DIV 720 AS school_id",
        "DATE '2023-01-01' + int(id % 720) AS meal_date",
        "'중식' AS menu_type",
        "1 AS actual_meal_cnt",
    )
    store.append(MEAL_RECORDS, meals_df)
    batch_df = meals_df.where("meal_date BETWEEN '2023-05-01' AND '2023-05-31'")
    assert (
        count_scanned_rows(
            prune_by_batch_dates(store.read(MEAL_RECORDS), batch_df, "meal_date")
        )
        < 24_000 / 3
    )


def test_small_batch_prunes_state_scan_by_school_id(uncoalesced, tmp_path):
    store = Store(uncoalesced, str(tmp_path))
    null_columns = (
        f"NULL AS {name}" for name in MONTHLY_SUMS.columns if name != "school_id"
    )
    sums_df = uncoalesced.range(24_000).selectExpr(
        "id % 8000 AS school_id", *null_columns
    )
    store.append(MONTHLY_SUMS, sums_df)
    for batch_df in (
        sums_df.where("school_id IN (5, 7777)"),
        sums_df.where("school_id < 1100"),
    ):
        pruned_df = prune_by_batch_ids(store.read(MONTHLY_SUMS), batch_df, "school_id")
        assert (
            pruned_df.count() == batch_df.count()
            and count_scanned_rows(pruned_df) < 24_000 / 3
        )


def make_skewed_log(spark, num_rows):
    """Build an inventory log in which every third row has the same school, category and date."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id * 1000003 AS log_id",
        "if(id % 3 = 0, 0, id) AS school_id",
        "1L AS category_id",
        "DATE '2024-03-31' AS log_date",
        "id AS estimated_stock",
        "id AS predicted_demand",
        "id % 2 AS stockout_risk_level",
        "sha1(string(id)) AS note",
        "current_timestamp() AS created_at",
    )


def test_upsert_splits_skewed_key_and_assigns_ids_only_to_new_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    existing_df = make_skewed_log(session, 60_000)
    merged_df = merge_by_key(make_skewed_log(session, 3), existing_df, INVENTORY_LOG)
    partition_ids = merged_df.withColumn("task", spark_partition_id()).toPandas().task
    assert (
        len(partition_ids) == 60_000
        and partition_ids.value_counts(normalize=True).max() < 0.2
    )
    existing_rows_plan = (
        merged_df._jdf.queryExecution().optimizedPlan().children().head().toString()
    )
    assert "kept" in existing_rows_plan and "Window" not in existing_rows_plan


def test_escalations_for_skewed_key_are_balanced_across_partitions(uncoalesced):
    escalations_df = log_reports.find_escalations(make_skewed_log(uncoalesced, 30_000))
    assert (
        escalations_df.where("stock_change = 3 AND eased_date IS NULL").count()
        == escalations_df.count()
        == 5000
    )
    assert max_partition_fraction(escalations_df) < 0.25


def test_demand_for_duplicated_meal_is_sorted_and_balanced_across_partitions(
    spark, sample_dir
):
    meals_df, *dimension_dfs = Store(spark, sample_dir).read_all(
        MEAL_RECORDS, SCHOOLS, RECIPES, INGREDIENTS
    )
    duplicates_df = (
        meals_df.where("menu_type = '중식'")
        .limit(1)
        .withColumn(
            "meal_record_id", expr(f"explode(sequence(-{meals_df.count()}L, -1L))")
        )
    )
    demand_df = meal_reports.compute_demand_per_meal(
        meals_df.union(duplicates_df), *dimension_dfs
    )
    sort_keys = demand_df.select("meal_date", "school_name", "category").collect()
    assert sort_keys == sorted(sort_keys)
    assert (
        demand_df.select(spark_partition_id())
        .toPandas()
        .value_counts(normalize=True)
        .max()
        < 0.25
    )
