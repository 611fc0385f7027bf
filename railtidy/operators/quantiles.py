"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module uses
iterative histogram refinement instead. Values are counted into ordered ranges (spans), cumulative
counts identify the spans containing the target ranks, and only those are subdivided until each has
a single distinct value. Every pass is a scan with map-side aggregation, so only counts are shuffled.
Two passes handle tens of millions of rows per group; each extra pass handles thousands of times more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, quoted
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.sources.scratch import checkpoint

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

# Spans up to this row count are split by distinct value; larger ones into equal-width sub-buckets.
SORTABLE_ROWS = 100_000
_NUM_SUB_BUCKETS = 4096


def _coarse_bucket_expr(value: str) -> str:
    """Return SQL that rounds a value to 8 significant bits (Veltkamp splitting), preserving order.

    This gives 128 buckets per power of two, so no initial pass is needed to find the data's range.
    """
    clamped = f"greatest(least({value}, 1e290D), -1e290D)"
    scaled = f"({clamped} * {literal(2.0**45 + 1)})"
    return f"{scaled} - ({scaled} - {clamped})"


def _quantile_position_expr(probability: float, total: str = "_total") -> str:
    return f"(({total} - 1) * {literal(float(probability))})"


def _contains_rank_expr(rank: str) -> str:
    return f"({rank} >= _below AND {rank} < _below + _n)"


def _count_spans(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(
        values_df, by, {"_n": "count(*)", "_lo": "min(_value)", "_hi": "max(_value)"}
    )


def _select_target_spans(
    spans_df: DataFrame,
    by: Sequence[str],
    parent_keys: Sequence[str],
    probabilities: Iterable[float],
) -> DataFrame:
    """Compute cumulative counts within each parent span and keep spans containing a target rank.

    On the first pass the parent is the whole group, so ``parent_keys`` equals ``by``.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, parent_keys))}" if parent_keys else ""
    )
    is_refinement = "_total" in spans_df.columns
    offset = (
        f"sum(_n) OVER ({partition_clause} ORDER BY _lo ROWS UNBOUNDED PRECEDING) - _n"
    )
    ranked_df = project(
        spans_df,
        [*by, "_bucket", "_lo", "_hi", "_n"],
        {
            "_below": f"_below + {offset}" if is_refinement else offset,
            "_total": (
                "_total" if is_refinement else f"sum(_n) OVER ({partition_clause})"
            ),
        },
    )
    ranks = [
        f"{round_fn}({_quantile_position_expr(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return ranked_df.filter(" OR ".join(map(_contains_rank_expr, ranks)))


def _interpolation_expr(probability: float) -> str:
    lower, upper = (
        f"max(_lo) FILTER (WHERE {_contains_rank_expr(f'{round_fn}({_quantile_position_expr(probability)})')})"
        for round_fn in ("floor", "ceil")
    )
    weight = f"({_quantile_position_expr(probability, 'max(_total)')} % 1)"
    return f"{lower} + ({upper} - {lower}) * {weight}"


def _bucketize(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    value = f"double({quoted(column)})"
    non_null_df = df.dropna(subset=[quoted(name) for name in (*by, column)])
    return project(
        non_null_df, by, {"_value": value, "_bucket": _coarse_bucket_expr(value)}
    )


def _refine_quantiles(
    buckets_df: DataFrame,
    join_values: Callable[[Lookup], DataFrame],
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Refine bucket counts into quantiles. ``join_values`` joins spans to their bucket's values."""
    parent_keys = [*by, "_bucket", "_below", "_total"]
    spans_df = _select_target_spans(buckets_df, by, by, probabilities.values())

    is_final_pass = False
    while not is_final_pass:
        target_spans = Lookup.of(spans_df, {"widest": "max(if(_lo < _hi, _n, NULL))"})
        spans_df = target_spans.frame.filter("_lo = _hi")
        if target_spans.summary.widest is None:
            break
        is_final_pass = target_spans.summary.widest <= SORTABLE_ROWS
        sub_bucket = (
            "_value"
            if is_final_pass
            else f"floor((_value - _lo) / (_hi - _lo) * {_NUM_SUB_BUCKETS})"
        )
        in_span_df = join_values(target_spans).filter(
            "_lo < _hi AND _value >= _lo AND _value <= _hi"
        )
        sub_spans_df = _count_spans(
            assign(in_span_df, {"_part": sub_bucket}), [*parent_keys, "_part"]
        )
        spans_df = spans_df.unionByName(
            _select_target_spans(sub_spans_df, by, parent_keys, probabilities.values())
        )

    quantile_exprs = {name: _interpolation_expr(p) for name, p in probabilities.items()}
    return aggregate(
        spans_df, by, {"n_values": "max(_total)", **quantile_exprs}
    ).filter("n_values > 0")


def exact_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return ``by``, ``n_values`` and one column per probability for each non-empty group.

    Quantile p is linearly interpolated at position (n - 1) * p of the sorted values.
    Values must be finite or null. Rows with a null value or a null key are excluded.
    """
    values_df = _bucketize(df, column, by)
    bucket_keys = [*by, "_bucket"]

    def join_values(target_spans: Lookup) -> DataFrame:
        return target_spans.join_to(values_df, bucket_keys, "inner")

    return _refine_quantiles(
        _count_spans(values_df, bucket_keys), join_values, by, probabilities
    )


def _pooled_quantiles_by_sorting(
    arrays_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles for small pools by merging and sorting their groups' ``_values`` arrays."""

    def quantile_expr(probability: float) -> str:
        position = _quantile_position_expr(probability, "size(_values)")
        lower, upper = (
            f"_values[int({round_fn}({position}))]" for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    pools_df = aggregate(
        arrays_df, ["pool"], {"_values": "sort_array(flatten(collect_list(_values)))"}
    )
    quantile_exprs = {name: quantile_expr(p) for name, p in probabilities.items()}
    return project(
        pools_df, ["pool"], {"n_values": "bigint(size(_values))", **quantile_exprs}
    )


def _pooled_quantiles_by_counting(
    values_df: DataFrame,
    group: str,
    membership_df: DataFrame,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles for pools of any size. ``membership_df`` maps each ``pool`` to its groups.

    Groups that belong to the same set of pools are aggregated together as one block.
    """
    pool_sets_df = checkpoint(
        aggregate(membership_df, [group], {"_pools": "sort_array(collect_list(pool))"})
    )
    block_id = {"_block": "monotonically_increasing_id()"}
    blocks_df = checkpoint(assign(pool_sets_df.select("_pools").distinct(), block_id))
    group_to_block = Lookup.of(
        pool_sets_df.join(hint_shuffle_join(blocks_df), "_pools").drop("_pools")
    )
    block_to_pools = Lookup.of(
        blocks_df.selectExpr("_block", "explode(_pools) AS pool")
    )

    values_df = group_to_block.join_to(values_df, [group], "inner").drop(group)
    block_keys = ["_block", "_bucket"]
    pool_keys = ["pool", "_bucket"]
    block_counts_df = block_to_pools.join_to(
        checkpoint(_count_spans(values_df, block_keys)), ["_block"], "inner"
    )
    buckets_df = aggregate(
        block_counts_df,
        pool_keys,
        {"_n": "sum(_n)", "_lo": "min(_lo)", "_hi": "max(_hi)"},
    )

    def join_values(target_spans: Lookup) -> DataFrame:
        block_spans_df = target_spans.join_to(
            project(block_counts_df, ["_block", *pool_keys]), pool_keys, "inner"
        )
        return Lookup.of(block_spans_df.filter("_lo < _hi")).join_to(
            values_df, block_keys, "inner"
        )

    return _refine_quantiles(buckets_df, join_values, ["pool"], probabilities)


def pooled_quantiles(
    df: DataFrame,
    column: str,
    group: str,
    pools_expr: str,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute :func:`exact_quantiles` for each ``pool`` of groups, such as the cells of a cube.

    ``pools_expr`` is a SQL expression for the array of distinct pools that ``group`` belongs to.
    Input rows are not replicated per pool. Pools with at most ``SORTABLE_ROWS`` values merge and
    sort one array per group. Larger pools use bucket counts, and are joined only to the rows in
    buckets that contain one of their quantiles.
    """

    def explode_pools(groups_df: DataFrame) -> DataFrame:
        return assign(groups_df, {"pool": f"explode({pools_expr})"}).filter(
            "pool IS NOT NULL"
        )

    def find_oversized(counts_df: DataFrame) -> Lookup:
        return Lookup.of(counts_df.filter(f"_n > {SORTABLE_ROWS}").drop("_n"))

    values_df = _bucketize(df, column, [group])
    sizes_df = checkpoint(aggregate(values_df, [group], {"_n": "count(*)"}))
    large_pools = find_oversized(
        aggregate(explode_pools(sizes_df), ["pool"], {"_n": "sum(_n)"})
    )
    small_groups_df = (
        values_df
        if large_pools.is_empty
        else find_oversized(sizes_df).join_to(values_df, [group], "anti")
    )
    arrays_df = explode_pools(
        aggregate(small_groups_df, [group], {"_values": "collect_list(_value)"})
    )
    if large_pools.is_empty:
        return _pooled_quantiles_by_sorting(arrays_df, probabilities)
    small_pools_df = _pooled_quantiles_by_sorting(
        large_pools.join_to(arrays_df, ["pool"], "anti"), probabilities
    )
    membership_df = large_pools.join_to(explode_pools(sizes_df), ["pool"], "semi")
    return small_pools_df.unionByName(
        _pooled_quantiles_by_counting(values_df, group, membership_df, probabilities)
    )
