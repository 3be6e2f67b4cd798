"""Data quality jobs that audit the inputs and the store without modifying any table."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import (
    audits,
    cleaning,
    feed_quality,
    integrity,
    schools,
    title_model,
)
from larder.operators.tally import union_by_name
from larder.schemas import (
    CATEGORIES,
    CONTRACT_FEED,
    CONTRACTS,
    MEAL_FEED,
    MEAL_RECORDS,
    RECIPES,
    SCHOOLS,
    SOURCE_FILES,
    STORE_TABLES,
    SUPPLIERS,
)
from larder.sources.csv_files import SCHOOL_REGISTERS, read_records
from larder.sources.reports import Reports
from larder.sources.store import Store


def meal_load_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count meal export lines by expected load outcome and write the dropped lines."""
    store = Store(spark, data_dir, work_dir)
    lines = audits.audit_meal_lines(*store.read_all(MEAL_FEED, SCHOOLS, MEAL_RECORDS))
    return audits.count_meal_outcomes(
        _write_line_outcomes(lines, Reports(store, "meal_load_audit"))
    )


def contract_load_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Total contract export lines and amounts by load outcome and write the dropped lines."""
    store = Store(spark, data_dir, work_dir)
    tables = store.read_all(CONTRACT_FEED, SCHOOLS, SUPPLIERS, CATEGORIES, CONTRACTS)
    reports = Reports(store, "contract_load_audit")
    lines = _write_line_outcomes(audits.audit_contract_lines(*tables), reports)
    return audits.count_contract_outcomes(lines)


def school_load_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the rows of both school registers by their expected outcome in a school master load."""
    files, stored_schools = Store(spark, data_dir, work_dir).read_all(
        SOURCE_FILES, SCHOOLS
    )
    return schools.count_register_outcomes(
        read_records(files, SCHOOL_REGISTERS), stored_schools
    )


def same_name_schools(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find names shared by different schools, since the master keeps only one school per name."""
    files = Store(spark, data_dir, work_dir).read(SOURCE_FILES)
    return schools.find_name_collisions(read_records(files, SCHOOL_REGISTERS))


def store_constraint_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that violate each declared range or value constraint."""
    return integrity.count_rule_violations(
        Store(spark, data_dir, work_dir).read_by_table(*STORE_TABLES)
    )


def store_orphan_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that reference a missing school, supplier, ingredient or category."""
    return integrity.count_orphans(
        Store(spark, data_dir, work_dir).read_by_table(*STORE_TABLES)
    )


def store_duplicate_key_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the business keys that violate uniqueness in each table."""
    keyed_tables = (table for table in STORE_TABLES if table.key)
    return integrity.count_duplicate_keys(
        Store(spark, data_dir, work_dir).read_by_table(*keyed_tables)
    )


def miscategorised_contracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List stored contracts whose title implies a different category.

    Each one distorts the balances of both the assigned and the implied category.
    """
    store = Store(spark, data_dir, work_dir)
    return integrity.find_category_conflicts(*store.read_all(CONTRACTS, CATEGORIES))


def duplicate_meal_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the duplicate meal keys in the export and how much their headcounts differ."""
    feed = Store(spark, data_dir, work_dir).read(MEAL_FEED)
    return feed_quality.find_duplicate_meals(cleaning.parse_meal_lines(feed))


def unmatched_school_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List exported school names missing from the master, with the affected meals and amounts."""
    store = Store(spark, data_dir, work_dir)
    meal_feed, contract_feed, stored_schools = store.read_all(
        MEAL_FEED, CONTRACT_FEED, SCHOOLS
    )
    return feed_quality.find_unmatched_schools(
        cleaning.clean_meals(meal_feed),
        cleaning.clean_contracts(contract_feed),
        stored_schools,
    )


def recoverable_school_names(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find unmatched names that match a school after normalizing case, spaces and Unicode form."""
    unmatched = unmatched_school_names(spark, data_dir, work_dir)
    return feed_quality.suggest_school_matches(
        unmatched, Store(spark, data_dir, work_dir).read(SCHOOLS)
    )


def menus_without_recipe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the served menus that have no usable recipe and so do not contribute to the forecast."""
    feed, recipes = Store(spark, data_dir, work_dir).read_all(MEAL_FEED, RECIPES)
    return feed_quality.find_menus_without_recipes(cleaning.clean_meals(feed), recipes)


def supplier_name_variants(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find supplier name variants that a load would register as separate suppliers."""
    store = Store(spark, data_dir, work_dir)
    return feed_quality.find_supplier_name_variants(
        *store.read_all(CONTRACT_FEED, SUPPLIERS)
    )


def keyword_rule_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the title coverage of each category keyword.

    Counts the titles where it determines the category, conflicts with another keyword, or is
    shadowed by an earlier one.
    """
    return feed_quality.compute_keyword_coverage(
        Store(spark, data_dir, work_dir).read(CONTRACT_FEED)
    )


def suggest_contract_categories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on stored titles and suggest a category for new contracts that match no keyword."""
    store = Store(spark, data_dir, work_dir)
    feed, stored_contracts, categories = store.read_all(
        CONTRACT_FEED, CONTRACTS, CATEGORIES
    )
    return title_model.suggest_categories(
        cleaning.clean_contracts(feed), stored_contracts, categories
    )


def approx_feed_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile each export's string columns in a single scan, to catch bad data before loading."""
    feeds = Store(spark, data_dir, work_dir).read_by_table(MEAL_FEED, CONTRACT_FEED)
    return union_by_name(
        feed_quality.profile_columns(df, table) for table, df in feeds.items()
    )


def _write_line_outcomes(lines: DataFrame, reports: Reports) -> DataFrame:
    """Write each line with its outcome; dropped lines go to the ``dropped=true`` partition."""
    flagged_lines = lines.selectExpr("*", f"outcome != '{audits.INSERTED}' AS dropped")
    return reports.table("lines", flagged_lines, partition_by="dropped")
