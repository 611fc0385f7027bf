"""Pearson correlations over pairwise-complete observations.

Rows are grouped by null pattern, so each row is aggregated once and each column's moments are
reused across its pairs. Each pair then merges the partial aggregates in which both of its columns
are non-null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, combinations_with_replacement

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal_list, quoted, sum_of
from railtidy.operators.frames import (
    aggregate,
    explode_rows,
    assign,
    project,
    union_all,
)

# Maximum columns read per scan, which limits each pair to 65,536 partial aggregates to merge.
COLUMNS_PER_SCAN = 16

_MOMENTS = {"mean": "avg", "var": "var_pop", "min": "min", "max": "max"}


def _batch_column_pairs(
    pairs: Iterable[tuple[str, str]],
) -> list[dict[int, tuple[str, str]]]:
    """Assign each pair, keyed by its index, to the first batch that can fit its columns."""
    batches: list[dict[int, tuple[str, str]]] = []
    for pair_id, pair in enumerate(pairs):
        candidates = (
            b for b in batches if len(set(chain(pair, *b.values()))) <= COLUMNS_PER_SCAN
        )
        batch = next(candidates, None)
        if batch is None:
            batches.append(batch := {})
        batch[pair_id] = pair
    return batches


def _compute_pair_moments(
    df: DataFrame, pairs: dict[int, tuple[str, str]]
) -> DataFrame:
    """Compute moments per pair ``id`` and null pattern, where both columns are non-null."""
    column_index = {
        column: n for n, column in enumerate(dict.fromkeys(chain(*pairs.values())))
    }
    cast_exprs = {
        f"v{n}": f"nanvl(double({quoted(column)}), NULL)"
        for column, n in column_index.items()
    }
    values = project(df, [], cast_exprs)
    null_mask = sum_of(
        [f"if(v{n} IS NULL, {1 << n}, 0)" for n in column_index.values()]
    )
    measures = {
        f"{name}{n}": f"{moment}(v{n})"
        for n in column_index.values()
        for name, moment in _MOMENTS.items()
    }
    rows = []
    for pair_id, pair in pairs.items():
        x, y = map(column_index.get, pair)
        covariance = f"var{x}" if x == y else f"covar{x}_{y}"
        measures.setdefault(covariance, f"covar_pop(v{x}, v{y})")
        pair_moments = {
            f"{name}_{side}": f"{name}{n}"
            for side, n in zip("xy", (x, y))
            for name in _MOMENTS
        }
        rows.append({"id": f"{pair_id}L", "covar": covariance, **pair_moments})
    moments = aggregate(
        assign(values, {"gaps": null_mask}), ["gaps"], {"n": "count(*)", **measures}
    )
    return explode_rows(moments, rows, ["n"]).filter(
        "mean_x IS NOT NULL AND mean_y IS NOT NULL"
    )


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``n_pairs``, ``mean_a`` and ``r`` for each column pair.

    ``r`` is null if either column is constant on the rows where both are non-null. This is checked
    with min and max, because rounding error can give a constant column a tiny non-zero variance.
    """
    window = "OVER (PARTITION BY id)"
    offsets = {
        f"d{s}": f"mean_{s} - sum(n * mean_{s}) {window} / sum(n) {window}"
        for s in "xy"
    }
    moments_df = assign(
        union_all(
            _compute_pair_moments(df, batch) for batch in _batch_column_pairs(pairs)
        ),
        offsets,
    )
    all_pairs_df = moments_df.unionByName(
        df.sparkSession.range(len(pairs)), allowMissingColumns=True
    )
    denominator = " * ".join(f"sqrt(sum(n * (var_{s} + d{s} * d{s})))" for s in "xy")
    r = f"try_divide(sum(n * (covar + dx * dy)), {denominator})"
    both_non_constant = " AND ".join(f"min(min_{s}) < max(max_{s})" for s in "xy")
    measures = {
        "n_pairs": "coalesce(sum(n), 0)",
        "mean_a": "sum(n * mean_x) / sum(n)",
        "r": f"if({both_non_constant}, {r} / greatest(abs({r}), 1), NULL)",
    }
    name_exprs = {
        column: f"array({literal_list(side)})[int(id)]"
        for column, side in zip(("col_a", "col_b"), zip(*pairs))
    }
    summary = aggregate(all_pairs_df, ["id"], measures)
    return project(summary, [], name_exprs | {name: name for name in measures})


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``r`` and ``n_pairs`` per ordered pair of existing columns."""
    existing_columns = [column for column in columns if column in df.columns]
    upper_triangle = pairwise_correlations(
        df, list(combinations_with_replacement(existing_columns, 2))
    )
    symmetric_rows = [
        {"a": "col_a", "b": "col_b", "wanted": "true"},
        {"a": "col_b", "b": "col_a", "wanted": "col_a != col_b"},
    ]
    cells = explode_rows(upper_triangle, symmetric_rows, ["r", "n_pairs"]).filter(
        "wanted"
    )
    return cells.selectExpr(
        "a AS col_a", "b AS col_b", "if(a = b, sign(r), r) AS r", "n_pairs"
    )
