"""Helpers for building column expressions from SQL strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, like ``selectExpr`` but for ``groupBy`` and ``agg``."""
    return [expr(expression) for expression in expressions]


def sql_literal(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal, or ``NULL`` if it is None."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(sql_literal(value) for value in values)


def first_matching_label(
    predicates: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the first label in ``predicates`` whose SQL predicate is true, or ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {sql_literal(label)}"
        for label, predicate in predicates.items()
    )
    return expr(f"CASE {when_clauses} ELSE {sql_literal(otherwise)} END")
