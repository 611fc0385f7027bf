"""Quoting, literals and combinators for SQL text."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

Scalar = str | int | float | bool | datetime.date | None


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """A Python value as a constant. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The parser would replace "${name}" with the value of a setting.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Constants separated by commas, as in an ``IN`` list or an array."""
    return ", ".join(map(literal, values))


def _join_terms(operator: str, terms: Iterable[str], neutral: str) -> str:
    return "(" + (f" {operator} ".join(f"({term})" for term in terms) or neutral) + ")"


def all_of(conditions: Iterable[str]) -> str:
    """True if every condition holds."""
    return _join_terms("AND", conditions, "true")


def sum_of(terms: Iterable[str]) -> str:
    """The terms added from left to right."""
    return _join_terms("+", terms, "0")


def count_true(conditions: Iterable[str]) -> str:
    """The number of conditions that are true in one row."""
    return sum_of(f"if({condition}, 1, 0)" for condition in conditions)


def all_not_null(columns: Iterable[str]) -> str:
    """True if none of the named columns is null."""
    return all_of(f"{quoted(column)} IS NOT NULL" for column in columns)


def case_when(branches: Iterable[tuple[str, str]]) -> str:
    """The value of the first (condition, value) pair that holds, or null."""
    return (
        "CASE "
        + " ".join(f"WHEN {test} THEN {value}" for test, value in branches)
        + " END"
    )
