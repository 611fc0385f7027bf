"""Data quality rules. Violations are counted and reported, but never fail a job."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from railtidy.functions.sql import Scalar, all_of, literal, literal_list, quoted, sum_of
from railtidy.operators.frames import aggregate, explode_rows


class ValidationRule(NamedTuple):
    """A named SQL predicate that is true for rows violating the rule. A null result passes."""

    name: str
    offends: str


def _in_range_expr(column: str, lo: Scalar, hi: Scalar) -> str:
    bounds = [
        (op, limit) for op, limit in ((">=", lo), ("<=", hi)) if limit is not None
    ]
    return all_of(f"{quoted(column)} {op} {literal(limit)}" for op, limit in bounds)


def check_range(
    name: str, column: str, lo: float | None = None, hi: float | None = None
) -> ValidationRule:
    """Require values to be within the given bounds, inclusive. Nulls pass."""
    return ValidationRule(name, f"NOT {_in_range_expr(column, lo, hi)}")


def check_hierarchy(name: str, larger: str, smaller: str) -> ValidationRule:
    """Require ``smaller`` to be at most ``larger`` when both are non-null."""
    return ValidationRule(name, f"{quoted(smaller)} > {quoted(larger)}")


def check_row_sum(name: str, columns: Iterable[str], limit: float) -> ValidationRule:
    """Require the columns to sum to at most ``limit``, treating nulls as zero."""
    return ValidationRule(
        name,
        f"{sum_of(f'coalesce({quoted(c)}, 0)' for c in columns)} > {literal(limit)}",
    )


def check_date_range(
    name: str, column: str, lo: datetime.date, hi: datetime.date
) -> ValidationRule:
    """Require dates to be non-null and within the bounds, inclusive."""
    return ValidationRule(
        name, f"NOT coalesce({_in_range_expr(column, lo, hi)}, false)"
    )


def check_domain(name: str, column: str, allowed: Iterable[Scalar]) -> ValidationRule:
    """Require values to be in ``allowed``. Nulls pass."""
    return ValidationRule(name, f"{quoted(column)} NOT IN ({literal_list(allowed)})")


def check_no_empty_rows(name: str, columns: Iterable[str]) -> ValidationRule:
    """Require at least one of the columns to be non-null."""
    return ValidationRule(
        name, all_of(f"{quoted(column)} IS NULL" for column in columns)
    )


def validate(
    df: DataFrame, rules: Sequence[ValidationRule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_name``, ``n_rows``, ``violations`` and ``passed`` (0 or 1) per group and rule.

    All rules are evaluated in a single aggregation, so this also works on a stream. Every rule
    passes on empty input.
    """
    violation_counts = {
        f"_rule_{i}": f"count_if({rule.offends})" for i, rule in enumerate(rules)
    }
    results = (
        {
            "rule_name": literal(rule.name),
            "violations": count_column,
            "passed": f"int({count_column} = 0)",
        }
        for rule, count_column in zip(rules, violation_counts)
    )
    return explode_rows(
        aggregate(df, by, {"n_rows": "count(*)", **violation_counts}),
        results,
        [*by, "n_rows"],
    )


def summarize_validation(results: DataFrame) -> DataFrame:
    """Summarise the output of :func:`validate` as one row with ``n_passed`` and ``n_rules``."""
    return aggregate(
        results, [], {"n_passed": "count_if(passed = 1)", "n_rules": "count(*)"}
    )


def offended_rules(rules: Iterable[ValidationRule]) -> str:
    """Build a SQL expression for the array of rule names that a row violates."""
    name_exprs = ", ".join(
        f"if({rule.offends}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return f"array_compact(array({name_exprs}))"
