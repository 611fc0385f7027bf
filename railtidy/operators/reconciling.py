"""Merge conflicting records into one row per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, quoted
from railtidy.operators import group_tasks
from railtidy.operators.frames import aggregate, assign, project, unpivot_columns
from railtidy.operators.groups import GroupSizeSplit
from railtidy.operators.quantiles import exact_quantiles
from railtidy.sources.scratch import stage

# Maximum row count of a group whose values are sorted in a single task.
GATHERED_ROWS = 50_000


def _reconcile_from_counts(
    df: DataFrame, by: Sequence[str], labels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Reconcile groups of any size using value counts."""
    column_keys = [*by, "column_name"]
    stats_df = aggregate(df, by, {"n_rows": "count(*)"})
    if labels:
        counts_df = aggregate(
            unpivot_columns(df, labels, by).dropna(),
            [*column_keys, "value"],
            {"n": "count(*)"},
        )
        modes_df = aggregate(
            counts_df, column_keys, {"mode": "min(struct(-n, value)).value"}
        )
        stats_df = stats_df.unionByName(modes_df, allowMissingColumns=True)
    if measures:
        medians_df = exact_quantiles(
            unpivot_columns(df, measures, by), "value", column_keys, {"median": 0.5}
        )
        stats_df = stats_df.unionByName(medians_df, allowMissingColumns=True)
    pivot_aggs = {
        column: f"max({statistic}) FILTER (WHERE column_name = {literal(column)})"
        for statistic, columns in (("mode", labels), ("median", measures))
        for column in columns
    }
    return aggregate(stats_df, by, {"n_rows": "max(n_rows)", **pivot_aggs})


def reconcile(
    df: DataFrame, by: Sequence[str], labels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return ``by``, ``n_rows``, the mode of each label and the exact median of each measure.

    Nulls are ignored, and tied modes resolve to the smallest string. ``df`` is scanned more than
    once, ``by`` must not contain nulls, and measures must be finite or null.
    """
    input_df = project(
        df, [*by, *labels], {c: f"double({quoted(c)})" for c in measures}
    )
    groups = GroupSizeSplit.of(input_df, by, GATHERED_ROWS)
    small_groups_df = groups.map_small(
        partial(group_tasks.reconciled, by=by, labels=labels, measures=measures),
        project(
            assign(input_df, {"n_rows": "0L"}), [*by, "n_rows", *labels, *measures]
        ).schema,
    )
    if not groups.any_large:
        return small_groups_df
    return small_groups_df.unionByName(
        _reconcile_from_counts(
            stage(groups.large, "large-groups"), by, labels, measures
        )
    )
