"""Derive missing means from other columns in the same row.

If only a subset of the items contributes to a total (e.g. only late trains add delay), then
``overall_mean * n_total = subset_mean * n_subset``, so either mean can be derived from the other.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from railtidy.functions.numbers import safe_divide
from railtidy.functions.sql import quoted
from railtidy.operators.frames import assign, aggregate_per_column, project


class MeanIdentity(NamedTuple):
    """Names of the four columns in ``overall_mean * n_total = subset_mean * n_subset``."""

    subset_mean: str
    overall_mean: str
    n_subset: str
    n_total: str


def filled_flag(column: str) -> str:
    """Return the name of the flag column that marks rows where ``column`` was imputed."""
    return f"{column}_filled"


class _RecoveryFormula(NamedTuple):
    """SQL expression (``value``) that derives ``column``, and its precondition (``possible``)."""

    column: str
    possible: str
    value: str


def _build_subset_formula(identity: MeanIdentity) -> _RecoveryFormula:
    _, overall_mean, n_subset, n_total = map(quoted, identity)
    precondition = f"{overall_mean} IS NOT NULL AND {n_subset} > 0"
    return _RecoveryFormula(
        identity.subset_mean,
        precondition,
        safe_divide(f"{overall_mean} * {n_total}", n_subset),
    )


def _build_overall_formula(identity: MeanIdentity) -> _RecoveryFormula:
    subset_mean, _, n_subset, n_total = map(quoted, identity)
    precondition = f"{subset_mean} IS NOT NULL AND {n_subset} IS NOT NULL"
    return _RecoveryFormula(
        identity.overall_mean,
        precondition,
        safe_divide(f"{subset_mean} * {n_subset}", n_total),
    )


def _build_formulas(identities: Iterable[MeanIdentity]) -> list[_RecoveryFormula]:
    return [
        build(identity)
        for identity in identities
        for build in (_build_subset_formula, _build_overall_formula)
    ]


def _apply_formulas(df: DataFrame, formulas: Iterable[_RecoveryFormula]) -> DataFrame:
    fill_exprs = {}
    for column, precondition, value in formulas:
        should_fill = f"coalesce({quoted(column)} IS NULL AND {precondition}, false)"
        fill_exprs[column] = f"if({should_fill}, {value}, {quoted(column)})"
        fill_exprs[filled_flag(column)] = should_fill
    return assign(df, fill_exprs)


def recover_subset_mean(df: DataFrame, identity: MeanIdentity) -> DataFrame:
    """Fill null subset means where the overall mean is known and the subset is not empty."""
    return _apply_formulas(df, [_build_subset_formula(identity)])


def recover_overall_mean(df: DataFrame, identity: MeanIdentity) -> DataFrame:
    """Fill null overall means where the subset mean and size are known."""
    return _apply_formulas(df, [_build_overall_formula(identity)])


def recover_means(df: DataFrame, identities: Iterable[MeanIdentity]) -> DataFrame:
    """Fill both means of every identity in a single projection and add flag columns.

    A flag is true wherever the formula applied, even if a null or zero total left the result null.
    """
    return _apply_formulas(df, _build_formulas(identities))


def compute_recovery_errors(
    df: DataFrame, identities: Iterable[MeanIdentity]
) -> DataFrame:
    """Validate each formula on known means, returning ``n_checked``, ``bias`` and absolute errors."""
    error_exprs = {
        column: f"if({precondition}, {value} - {quoted(column)}, NULL)"
        for column, precondition, value in _build_formulas(identities)
    }
    return aggregate_per_column(
        project(df, [], error_exprs),
        list(error_exprs),
        lambda column: {
            "n_checked": f"count({quoted(column)})",
            "bias": f"avg({quoted(column)})",
            "mean_abs_error": f"avg(abs({quoted(column)}))",
            "max_abs_error": f"max(abs({quoted(column)}))",
        },
    )
