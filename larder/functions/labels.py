"""Column expressions for food categories, school types and risk levels."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from larder.functions.sql import first_matching_label, sql_literal, sql_literal_list
from larder.settings import RiskThresholds
from larder.vocabulary import (
    AT_RISK,
    CAUTION,
    DEFAULT_CATEGORY,
    NORMAL,
    RISK_NOTES,
    RISK_STATUSES,
    SCHOOL_KINDS_BY_TYPE,
    TITLE_KEYWORDS,
)


def categorize_title(title_col: str, default: str | None = DEFAULT_CATEGORY) -> Column:
    """Return the category of the first ``TITLE_KEYWORDS`` entry that matches, or ``default``."""
    when_clauses = " ".join(
        f"WHEN contains({title_col}, {sql_literal(keyword)}) THEN {sql_literal(category)}"
        for keyword, category in TITLE_KEYWORDS.items()
    )
    return expr(f"CASE {when_clauses} ELSE {sql_literal(default)} END")


def keyword_bitmask(title_col: str) -> Column:
    """Return a bitmask of the keywords found in the title, or 0 if the title is null.

    Bit 0 corresponds to the first entry in ``TITLE_KEYWORDS``.
    """
    return expr(
        " + ".join(
            f"if(contains({title_col}, {sql_literal(keyword)}), {1 << bit}L, 0L)"
            for bit, keyword in enumerate(TITLE_KEYWORDS)
        )
    )


def school_type(kind_col: str) -> Column:
    """Map a school kind from the school register to its type, or null if it is out of scope."""
    return first_matching_label(
        {
            name: f"{kind_col} IN ({sql_literal_list(kinds)})"
            for name, kinds in SCHOOL_KINDS_BY_TYPE.items()
        }
    )


def risk_level(stock_col: str, demand_col: str, thresholds: RiskThresholds) -> Column:
    """Classify shortage risk by comparing non-negative stock with monthly demand.

    Both sides are scaled by integers to avoid rounding errors when stock is exactly at a
    threshold. Months with no demand are classified as ``NORMAL``.
    """

    def below_threshold_sql(threshold: float) -> str:
        ratio = Fraction(str(threshold))
        return f"{stock_col} * {ratio.denominator} < {demand_col} * {ratio.numerator}"

    return expr(
        f"""
        CASE WHEN {below_threshold_sql(thresholds.warning)} THEN {AT_RISK}
             WHEN {below_threshold_sql(thresholds.safe)} THEN {CAUTION} ELSE {NORMAL} END"""
    )


def demand_ratio(stock_col: str, demand_col: str) -> Column:
    """Return stock divided by monthly demand, or infinity if demand is null or not positive."""
    return expr(
        f"if({demand_col} > 0, double({stock_col}) / double({demand_col}), double('Infinity'))"
    )


def risk_note(level_col: str, thresholds: RiskThresholds) -> Column:
    """Return the description of a risk level, with thresholds formatted as percentages."""
    percentages = {"warning": 100 * thresholds.warning, "safe": 100 * thresholds.safe}
    return _text_for_level(
        level_col,
        {level: note.format(**percentages) for level, note in RISK_NOTES.items()},
    )


def risk_status(level_col: str) -> Column:
    """Return the one-word status label for a risk level. Unknown levels default to normal."""
    return _text_for_level(level_col, RISK_STATUSES)


def _text_for_level(level_col: str, text_by_level: Mapping[int, str]) -> Column:
    predicates = {
        text_by_level[level]: f"{level_col} = {level}" for level in (AT_RISK, CAUTION)
    }
    return first_matching_label(predicates, otherwise=text_by_level[NORMAL])
