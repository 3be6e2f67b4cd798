"""Dry-run audits that report the load outcome of each line in an export."""

from pyspark.sql import DataFrame

from larder.functions.sql import exprs, first_matching_label
from larder.operators.cleaning import (
    CONTRACT_DATES,
    CONTRACT_DEFECT_RULES,
    MEAL_DEFECT_RULES,
    clean_contracts,
    clean_meals,
    parse_contract_lines,
    parse_meal_lines,
)
from larder.operators.keyed import find_existing_rows, with_exists_flag
from larder.operators.loading import (
    UNRESOLVED_CONTRACT_CONDITIONS,
    find_contracts_with_same_terms,
    with_category,
    with_school,
    with_supplier,
)
from larder.operators.tally import aggregate_to_rows
from larder.schemas import CONTRACTS, MEAL_RECORDS
from larder.sources.scratch import materialize

INSERTED = "inserted"

# Reasons a cleaned line is not inserted, in order of precedence.
_MEAL_OUTCOME_RULES = {
    "unknown_school": "school_id IS NULL",
    "already_stored": "is_stored",
}
_CONTRACT_OUTCOME_RULES = {
    **UNRESOLVED_CONTRACT_CONDITIONS,
    "already_stored": "is_stored",
    "repeated_key": "is_first IS NULL",
}


def audit_meal_lines(
    feed: DataFrame, schools: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return every raw line of the meal export with its ``outcome``."""
    key = MEAL_RECORDS.key
    meals = materialize(
        with_school(clean_meals(feed), schools).selectExpr("line_no", *key)
    )
    matches = find_existing_rows(
        meals.filter("school_id IS NOT NULL"), existing, MEAL_RECORDS
    )
    outcomes = with_exists_flag(meals, matches, key, "is_stored").select(
        "line_no", first_matching_label(_MEAL_OUTCOME_RULES, INSERTED).alias("fate")
    )
    return _with_outcome(parse_meal_lines(_with_raw_columns(feed)), outcomes)


def audit_contract_lines(
    feed: DataFrame,
    schools: DataFrame,
    suppliers: DataFrame,
    categories: DataFrame,
    existing: DataFrame,
) -> DataFrame:
    """Return every raw line of the contract export with its ``outcome`` and cleaned ``amount``.

    Duplicates are detected by names rather than IDs, so suppliers need not be registered first.
    """
    dedup_key = [
        "school_name",
        "supplier_name",
        "category",
        *CONTRACT_DATES,
        "contract_amount",
    ]
    enriched = with_category(with_school(clean_contracts(feed), schools), categories)
    contracts = materialize(
        enriched.selectExpr("line_no", "school_id", "category_id", *dedup_key)
    )
    first_lines = contracts.groupBy(*dedup_key).agg(
        *exprs("min(line_no) AS line_no", "true AS is_first")
    )
    resolved = with_supplier(contracts, suppliers)
    outcomes = (
        with_exists_flag(
            resolved,
            find_contracts_with_same_terms(contracts, existing),
            CONTRACTS.key,
            "is_stored",
        )
        .join(first_lines.select("line_no", "is_first"), "line_no", "left")
        .select(
            "line_no",
            first_matching_label(_CONTRACT_OUTCOME_RULES, INSERTED).alias("fate"),
        )
    )
    lines = parse_contract_lines(_with_raw_columns(feed))
    return _with_outcome(lines, outcomes, "contract_amount AS amount")


def count_meal_outcomes(lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each outcome."""
    return aggregate_to_rows(
        lines,
        (
            (
                *_outcome_count_exprs(name),
                f"min(line_no) FILTER (WHERE outcome = '{name}') AS first_line_no",
            )
            for name in (
                *MEAL_DEFECT_RULES,
                "duplicate",
                *_MEAL_OUTCOME_RULES,
                INSERTED,
            )
        ),
    )


def count_contract_outcomes(lines: DataFrame) -> DataFrame:
    """Return the line count and total amount per outcome. The amount is null for invalid lines."""

    def amount_expr(name: str) -> str:
        total = f"coalesce(sum(amount) FILTER (WHERE outcome = '{name}'), 0)"
        return f"CAST({'NULL' if name in CONTRACT_DEFECT_RULES else total} AS decimal(38,2)) AS amount"

    outcomes = (*CONTRACT_DEFECT_RULES, "duplicate", *_CONTRACT_OUTCOME_RULES, INSERTED)
    return aggregate_to_rows(
        lines, ((*_outcome_count_exprs(name), amount_expr(name)) for name in outcomes)
    )


def _outcome_count_exprs(outcome: str) -> tuple[str, str]:
    return f"'{outcome}' AS outcome", f"count_if(outcome = '{outcome}') AS line_count"


def _with_raw_columns(feed: DataFrame) -> DataFrame:
    return feed.selectExpr("*", "struct(*) AS as_written")


def _with_outcome(
    lines: DataFrame, outcomes: DataFrame, *extra_exprs: str
) -> DataFrame:
    # Only cleaned lines appear in outcomes, so an unmatched valid line duplicates an earlier one.
    # Joining on the line number rather than the values avoids skew from heavily duplicated rows.
    return lines.join(outcomes, "line_no", "left").selectExpr(
        "as_written.*", *extra_exprs, "coalesce(defect, fate, 'duplicate') AS outcome"
    )
