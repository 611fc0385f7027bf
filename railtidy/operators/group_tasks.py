"""Executor-side functions that process one bounded partition of complete groups.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run(
    work: Callable[[pa.Table], pa.Table],
    columns: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rename the partition's columns to ``columns`` and apply ``work``, unless it is empty."""
    if batches := [batch for batch in batches if batch.num_rows]:
        yield from work(
            pa.Table.from_batches(batches).rename_columns(columns)
        ).to_batches()


def _factorize_keys(rows: pa.Table, by: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct keys and each row's index into them."""
    group_ids = np.zeros(len(rows), np.int64)
    for column in by:
        values = rows[column].unique()
        combined_codes = (
            group_ids * len(values) + pc.index_in(rows[column], values).to_numpy()
        )
        _, first_indices, group_ids = np.unique(
            combined_codes, return_index=True, return_inverse=True
        )
    return rows.select(by).take(first_indices), group_ids


def _to_values_and_mask(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return writable copies of the column's values and its not-null mask."""
    return column.to_numpy().astype(np.float64), column.is_valid().to_numpy().copy()


def _compute_group_medians(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's exact median and a mask of the non-empty groups."""
    counts = np.bincount(group_ids, minlength=n_groups)
    medians = np.zeros(n_groups)
    # A single value is its own median, so only groups with multiple values are sorted.
    medians[group_ids] = values
    has_multiple = counts > 1
    values, group_ids, sizes = (
        values[has_multiple[group_ids]],
        group_ids[has_multiple[group_ids]],
        counts[has_multiple],
    )
    order = np.argsort(values)
    ranks = np.sort(group_ids[order] << 32 | np.arange(len(order))) & 0xFFFFFFFF
    starts = sizes.cumsum() - sizes
    lower, upper = (values[order[ranks[starts + (sizes - n) // 2]]] for n in (1, 0))
    medians[has_multiple] = np.where(lower == upper, lower, lower / 2 + upper / 2)
    return medians, counts > 0


def replacements(
    rows: pa.Table, by: Sequence[str], rules: Mapping[str, tuple[str, str | None]]
) -> pa.Table:
    """Return the groups that violate a rule, with one column of replacement medians per rule.

    A rule pairs a column with its upper bound column; without a bound, the column must be
    non-negative. Rules apply in order, each to the output of the previous ones. As in Spark, NaN is
    greater than any number.
    """
    result, group_ids = _factorize_keys(rows, by)
    arrays = {
        column: _to_values_and_mask(rows[column])
        for column in set().union(*rules.values())
        if column
    }
    has_any_violation = np.zeros(len(result), bool)
    for name, (column, bound) in rules.items():
        values, not_null = arrays[column]
        if bound:
            limits, has_limit = arrays[bound]
            applicable = not_null & has_limit
            valid = (values <= limits) | np.isnan(limits)
        else:
            applicable, valid = not_null, ~(values < 0)
        violations = np.flatnonzero(applicable & ~valid)
        has_violation = np.bincount(group_ids[violations], minlength=len(result)) > 0
        donor_mask = applicable & valid & has_violation[group_ids]
        medians, has_median = _compute_group_medians(
            values[donor_mask], group_ids[donor_mask], len(result)
        )
        values[violations], not_null[violations] = (
            medians[group_ids[violations]],
            has_median[group_ids[violations]],
        )
        result = result.append_column(name, pa.array(medians, mask=~has_median))
        has_any_violation |= has_violation
    return result.filter(has_any_violation)


def _compute_group_modes(
    labels: pa.ChunkedArray, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Return each group's most frequent label, breaking ties by the smallest."""
    unique_labels = labels.drop_null().unique().sort()
    codes = pc.index_in(labels.drop_null(), unique_labels).to_numpy()
    pairs, counts = np.unique_counts(
        group_ids[labels.is_valid().to_numpy()] << 32 | codes
    )
    ranked = pairs[np.lexsort((pairs, -counts))]
    labelled_groups, mode_indices = np.unique(ranked >> 32, return_index=True)
    modes = np.full(n_groups, -1)
    modes[labelled_groups] = ranked[mode_indices] & 0xFFFFFFFF
    return unique_labels.take(pa.array(modes, mask=modes < 0))


def reconciled(
    rows: pa.Table, by: Sequence[str], labels: Sequence[str], measures: Sequence[str]
) -> pa.Table:
    """Return ``by``, ``n_rows``, each label's mode and each measure's median per group."""
    result, group_ids = _factorize_keys(rows, by)
    result = result.append_column(
        "n_rows", pa.array(np.bincount(group_ids), pa.int64())
    )
    for column in labels:
        result = result.append_column(
            column, _compute_group_modes(rows[column], group_ids, len(result))
        )
    for column in measures:
        values, not_null = _to_values_and_mask(rows[column])
        medians, has_median = _compute_group_medians(
            values[not_null], group_ids[not_null], len(result)
        )
        result = result.append_column(column, pa.array(medians, mask=~has_median))
    return result
