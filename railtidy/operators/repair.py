"""Replace invalid values with the median of the valid values in their group.

Each rule adds an audit column (``trace``) holding the replaced value, or null. These columns provide
the repair counts and the cell-level audit log, and allow repairs to be undone when medians change.

The input table is never sorted, and its valid rows are never shuffled. Medians are computed from a
narrow projection of the columns the rules read. Each task processes many groups at once and, for
each rule, sorts only the groups that contain a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from railtidy.functions.sql import all_not_null, count_true, literal, quoted
from railtidy.operators import group_tasks
from railtidy.operators.frames import (
    aggregate,
    explode_rows,
    assign,
    project,
    unpivot_columns,
    union_all,
)
from railtidy.operators.groups import GroupSizeSplit
from railtidy.operators.lookup import Lookup
from railtidy.operators.quantiles import exact_quantiles
from railtidy.session import run_concurrently
from railtidy.sources.scratch import checkpoint, stage

NEGATIVE = "negative"
EXCEEDING = "exceeding"
HIERARCHY = "hierarchy"

# Maximum row count of a group whose medians are computed in a single task.
WINDOW_ROWS = 150_000


@dataclass(frozen=True)
class RepairRule:
    """Requires ``column`` to be at most the ``bound`` column, or non-negative if there is no bound."""

    name: str
    column: str
    bound: str | None = None

    @property
    def valid(self) -> str:
        """SQL predicate: true if valid, false if invalid, and null if the value or bound is null."""
        comparison = f"<= {quoted(self.bound)}" if self.bound else ">= 0"
        return f"({quoted(self.column)} {comparison})"

    @property
    def donor(self) -> str:
        return f"if({self.valid}, double({quoted(self.column)}), NULL)"

    @property
    def trace(self) -> str:
        return f"{self.column}_before_{self.name}"


def build_non_negative_rules(
    columns: Iterable[str], name: str = NEGATIVE
) -> list[RepairRule]:
    """Build rules requiring each column to be non-negative."""
    return [RepairRule(name, column) for column in columns]


def build_upper_bound_rules(
    columns: Iterable[str], bound: str, name: str = EXCEEDING
) -> list[RepairRule]:
    """Build rules requiring each column to be at most ``bound`` in the same row."""
    return [RepairRule(name, column, bound) for column in columns]


def build_hierarchy_rules(
    hierarchy: Iterable[str], name: str = HIERARCHY
) -> list[RepairRule]:
    """Build rules requiring each column to be at most the preceding, already repaired, column."""
    return [
        RepairRule(name, smaller, larger) for larger, smaller in pairwise(hierarchy)
    ]


def _batch_independent_rules(rules: Iterable[RepairRule]) -> list[list[RepairRule]]:
    """Split rules into consecutive batches in which no rule reads a column an earlier one writes."""
    batches: list[list[RepairRule]] = []
    for rule in rules:
        if not batches or any(
            prior.column in (rule.column, rule.bound) for prior in batches[-1]
        ):
            batches.append([])
        batches[-1].append(rule)
    return batches


def _replace_invalid_values(
    df: DataFrame, medians: Mapping[RepairRule, str]
) -> DataFrame:
    updates = {}
    for rule, median in medians.items():
        updates[rule.column] = f"if(NOT {rule.valid}, {median}, {quoted(rule.column)})"
        updates[rule.trace] = f"if(NOT {rule.valid}, {quoted(rule.column)}, NULL)"
    return assign(df, updates)


def _repair_with_join(
    df: DataFrame, rules: Sequence[RepairRule], by: Sequence[str]
) -> DataFrame:
    """Repair groups of any size by joining the medians back instead of repartitioning by group."""
    for batch in _batch_independent_rules(rules):
        valid_value_exprs = {rule.column: rule.donor for rule in batch}
        unpivoted_df = unpivot_columns(
            project(df, by, valid_value_exprs), list(valid_value_exprs), keep=by
        )
        medians_df = exact_quantiles(
            unpivoted_df, "value", [*by, "column_name"], {"median": 0.5}
        )
        median_cols = {rule: f"_median_{index}" for index, rule in enumerate(batch)}
        pivot_aggs = {
            name: f"max(median) FILTER (WHERE column_name = {literal(rule.column)})"
            for rule, name in median_cols.items()
        }
        joined_df = Lookup.of(aggregate(medians_df, by, pivot_aggs)).join_to(df, by)
        df = _replace_invalid_values(joined_df, median_cols).drop(*median_cols.values())
    return df


def _has_violation_expr(rules: Iterable[RepairRule]) -> str:
    """Return a SQL predicate for rows that violate any rule. Repairs never change other rows."""
    return f"{count_true(f'NOT {rule.valid}' for rule in rules)} > 0"


def _compute_replacements(
    df: DataFrame, replacement_cols: Mapping[RepairRule, str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with a violation, with each rule's value in ``replacement_cols``."""
    rules = list(replacement_cols)
    input_cols = dict.fromkeys(
        [*by, *(c for rule in rules for c in (rule.column, rule.bound) if c)]
    )
    input_df = stage(project(df.filter(all_not_null(by)), input_cols), "repair-inputs")
    groups = GroupSizeSplit.of(input_df, by, WINDOW_ROWS)
    rule_specs = {
        name: (rule.column, rule.bound) for rule, name in replacement_cols.items()
    }
    small_groups_df = groups.map_small(
        partial(group_tasks.replacements, by=by, rules=rule_specs),
        project(input_df, by, dict.fromkeys(rule_specs, "double(NULL)")).schema,
    )
    if not groups.any_large:
        return small_groups_df
    replacement_aggs = {
        name: f"max(if({quoted(rule.trace)} IS NULL, NULL, {original_value_expr(rule.column, rules[n:])}))"
        for n, (rule, name) in enumerate(replacement_cols.items(), start=1)
    }

    def compute_large_group_replacements() -> DataFrame:
        repaired_df = _repair_with_join(stage(groups.large, "hot-groups"), rules, by)
        return aggregate(
            repaired_df.filter(f"{repair_count_expr(rules)} > 0"), by, replacement_aggs
        )

    jobs = [compute_large_group_replacements, partial(checkpoint, small_groups_df)]
    return union_all(run_concurrently(df.sparkSession, jobs))


def repair(df: DataFrame, rules: Sequence[RepairRule], by: Sequence[str]) -> DataFrame:
    """Apply the rules in order, each to the previous result, and append their audit columns.

    Medians are exact. An invalid value becomes null if its group has no valid values or has a null
    key. A replacement is kept even if it also violates the rule. The table is scanned twice, or
    three times if the replacements are too large to broadcast.
    """
    replacement_cols = {
        rule: f"_replacement_{index}" for index, rule in enumerate(rules)
    }
    replacements = Lookup.of(_compute_replacements(df, replacement_cols, by))

    def apply_replacements(target_df: DataFrame) -> DataFrame:
        target_df = replacements.join_to(target_df, by)
        for batch in _batch_independent_rules(rules):
            target_df = _replace_invalid_values(
                target_df, {rule: replacement_cols[rule] for rule in batch}
            )
        return project(target_df, [*df.columns, *(rule.trace for rule in rules)])

    if replacements.fits_broadcast:
        return apply_replacements(df)
    repaired_df = apply_replacements(
        stage(df.filter(_has_violation_expr(rules)), "offenders")
    )
    valid_df = df.filter(f"NOT ({_has_violation_expr(rules)})")
    return repaired_df.unionByName(valid_df, allowMissingColumns=True)


def repair_negative(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace negative values with the group median of the non-negative values."""
    return repair(df, build_non_negative_rules(columns), by)


def repair_exceeding(
    df: DataFrame, columns: Sequence[str], bound: str, by: Sequence[str]
) -> DataFrame:
    """Replace values above their row's ``bound`` with the group median of the in-bound values."""
    return repair(df, build_upper_bound_rules(columns, bound), by)


def repair_hierarchy(
    df: DataFrame, hierarchy: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Repair columns that must be non-increasing, in a single left-to-right pass over the pairs."""
    return repair(df, build_hierarchy_rules(hierarchy), by)


def repair_count_expr(rules: Iterable[RepairRule]) -> str:
    """Return a SQL expression counting the replacements these rules made in a repaired row."""
    return count_true(f"{quoted(rule.trace)} IS NOT NULL" for rule in rules)


def original_value_expr(column: str, rules: Sequence[RepairRule]) -> str:
    """Return a SQL expression for the value of ``column`` before these rules were applied."""
    audit_cols = [quoted(rule.trace) for rule in rules if rule.column == column]
    return f"coalesce({', '.join([*audit_cols, quoted(column)])})"


def undo_repairs(repaired_df: DataFrame, rules: Sequence[RepairRule]) -> DataFrame:
    """Restore the original values and drop the audit columns."""
    original_exprs = {
        rule.column: original_value_expr(rule.column, rules) for rule in rules
    }
    return assign(repaired_df, original_exprs).drop(*(rule.trace for rule in rules))


def list_repaired_cells(
    repaired_df: DataFrame, rules: Sequence[RepairRule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per repaired cell and rule, with the values before and after that rule."""
    audit_entries = (
        {
            "column_name": literal(rule.column),
            "repair_name": literal(rule.name),
            "old_value": quoted(rule.trace),
            "new_value": original_value_expr(rule.column, rules[index + 1 :]),
        }
        for index, rule in enumerate(rules)
    )
    changed_df = repaired_df.filter(f"{repair_count_expr(rules)} > 0")
    return explode_rows(changed_df, audit_entries, keep).filter("old_value IS NOT NULL")


def approximate_negative_repairs(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    keep: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Return one row per negative cell with an approximate median as its replacement.

    Medians have a relative rank error of at most 1/accuracy. They are computed in a single pass
    with a mergeable sketch, and only for groups that contain a negative value.
    """
    group_keys = [*by, "column_name"]
    unpivoted_df = unpivot_columns(df, columns, keep=[*keep, *by])
    negative_df = unpivoted_df.filter("value < 0")
    affected_groups = Lookup.of(project(negative_df, group_keys).distinct())
    medians_df = aggregate(
        affected_groups.join_to(unpivoted_df.filter("value >= 0"), group_keys, "semi"),
        group_keys,
        {
            "n_donors": "count(*)",
            "median": f"percentile_approx(value, 0.5, {accuracy})",
        },
    )
    return project(
        Lookup.of(medians_df).join_to(negative_df, group_keys),
        [*keep, "column_name"],
        {
            "old_value": "value",
            "n_donors": "coalesce(n_donors, 0)",
            "new_value": "median",
        },
    )
