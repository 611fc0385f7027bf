"""Skew-safe ranking, deduplication and lag that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtidy.functions.sql import quoted
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.sources.scratch import checkpoint, stage

ROWS_PER_RANGE = 200_000


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``. Each task emits only its local top k."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` values.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    order_desc = ", ".join(f"{quoted(column)} DESC" for column in order_by)
    row_num = f"row_number() OVER (PARTITION BY {_format_column_list(key)} ORDER BY {order_desc})"
    return assign(df, {"_age": row_num}).filter("_age = 1").drop("_age")


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the previous value of ``column`` in the group (null for the first row).

    A skew-safe ``lag``: rows are range-partitioned, and only the last value of each partition is
    carried over to the next. ``by`` and ``column`` must not contain nulls.
    """
    ranged_df = df.repartitionByRange(*map(quoted, [*by, *order_by]))
    ranged_df = checkpoint(assign(ranged_df, {"_range": "spark_partition_id()"}))
    range_keys = [*by, "_range"]
    last_values_df = aggregate(
        ranged_df,
        range_keys,
        {"last": f"max_by({quoted(column)}, struct({_format_column_list(order_by)}))"},
    )
    boundary_lag = (
        f"lag(last) OVER (PARTITION BY {_format_column_list(by)} ORDER BY _range)"
    )
    local_lag = f"lag({quoted(column)}) OVER (PARTITION BY {_format_column_list(range_keys)} ORDER BY {_format_column_list(order_by)})"
    joined_df = ranged_df.join(
        hint_shuffle_join(
            project(last_values_df, range_keys, {"_handed_on": boundary_lag})
        ),
        range_keys,
    )
    return project(
        joined_df, df.columns, {output_col: f"coalesce({local_lag}, _handed_on)"}
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within the group, ordered by ``position_col``.

    A skew-safe ``row_number``: positions, which must be unique integers, are bucketed into ranges.
    Each range is numbered independently, then offset by the row count of the preceding ranges.
    """
    ranged_df = assign(df, {"_stretch": f"{quoted(position_col)} DIV {ROWS_PER_RANGE}"})
    range_keys = [*by, "_stretch"]
    offset = (
        f"sum(n) OVER (PARTITION BY {_format_column_list(by)} ORDER BY _stretch) - n"
    )
    offsets_df = project(
        aggregate(ranged_df, range_keys, {"n": "count(*)"}),
        range_keys,
        {"_earlier": offset},
    )
    local_row_num = f"row_number() OVER (PARTITION BY {_format_column_list(range_keys)} ORDER BY {quoted(position_col)})"
    joined_df = Lookup.of(offsets_df).join_to(ranged_df, range_keys, "inner")
    return project(joined_df, df.columns, {output_col: f"_earlier + {local_row_num}"})


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 0-based row index within the group, and the group's ``size``.

    A skew-safe ``row_number`` for any ``order_by``, with nulls first. Rows are range-partitioned
    evenly, even across ties, and each partition is offset by the row count of the preceding ones.
    ``df`` is scanned twice, and ``by`` must not contain nulls.
    """
    sort_keys = [*map(quoted, [*by, *order_by]), "_tie"]
    ranged_df = assign(df, {"_tie": "spark_partition_id()"}).repartitionByRange(
        *sort_keys
    )
    id_exprs = {
        "_range": "spark_partition_id()",
        "_id": "monotonically_increasing_id()",
    }
    ranged_df = stage(
        project(ranged_df.sortWithinPartitions(*sort_keys), df.columns, id_exprs),
        "ranges",
    )
    range_keys = [*by, "_range"]
    partition_clause = f"PARTITION BY {_format_column_list(by)}" if by else ""
    offsets_df = project(
        aggregate(ranged_df, range_keys, {"_n": "count(*)", "_first": "min(_id)"}),
        range_keys,
        {
            "_shift": f"sum(_n) OVER ({partition_clause} ORDER BY _range) - _n - _first",
            "size": f"sum(_n) OVER ({partition_clause})",
        },
    )
    joined_df = Lookup.of(offsets_df).join_to(ranged_df, range_keys, "inner")
    return project(joined_df, df.columns, {"position": "_id + _shift", "size": "size"})
