"""DataFrame reshaping helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtidy.functions.sql import literal, quoted


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    named_exprs = ((quoted(name), sql) for name, sql in expressions.items())
    return [sql if sql == name else f"{sql} AS {name}" for name, sql in named_exprs]


def project(
    df: DataFrame, columns: Iterable[str], expressions: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` and append the columns computed by ``expressions``."""
    return df.selectExpr(*map(quoted, columns), *_alias_expressions(expressions or {}))


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, evaluating all expressions on the input."""
    if not expressions.keys() & set(df.columns):
        return df.selectExpr("*", *_alias_expressions(expressions))
    return df.selectExpr(
        *_alias_expressions(
            {column: quoted(column) for column in df.columns} | expressions
        )
    )


def assign_without_pushdown(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Append an expensive column that is evaluated only once, at this point in the plan.

    Predicate pushdown moves a filter on an ordinary column towards the scan, even through an
    aggregate, and duplicates the column's expression. It cannot do this with a generator's output.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")


def add_projection_barrier(df: DataFrame) -> DataFrame:
    """Stop the optimizer collapsing later projections into earlier steps. Rows are unchanged.

    A projection evaluates a common subexpression once. If it is collapsed into an aggregate, such
    as a deduplication, every occurrence is evaluated separately.
    """
    return assign_without_pushdown(df, "_fence", "0").drop("_fence")


def aggregate(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per group. With an empty ``by``, return one row even for empty input."""
    if not by:
        return df.selectExpr(*_alias_expressions(measures))
    return df.groupBy(*map(quoted, by)).agg(*map(F.expr, _alias_expressions(measures)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` in one scan, returning ``keep``, ``column_name`` and ``value``."""
    selected_df = project(df, [*keep, *columns])
    return selected_df.unpivot(
        [quoted(column) for column in keep], None, "column_name", "value"
    )


def explode_rows(
    df: DataFrame, rows: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per mapping of output column to expression."""
    structs = ", ".join(f"struct({', '.join(_alias_expressions(row))})" for row in rows)
    return df.selectExpr(*map(quoted, keep), f"inline(array({structs}))")


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], measures: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Return one row per column with ``column_name`` and its ``measures``, in one aggregation."""
    agg_exprs, rows = {}, []
    for index, column in enumerate(columns):
        column_measures = measures(column)
        agg_exprs |= {f"{name}_{index}": sql for name, sql in column_measures.items()}
        rows.append(
            {"column_name": literal(column)}
            | {name: f"{name}_{index}" for name in column_measures}
        )
    return explode_rows(aggregate(df, [], agg_exprs), rows)


def create_literal_df(
    spark: SparkSession, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local relation, which the optimizer can evaluate without running a job."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    return aggregate(
        unioned_df, [], {c: f"max({quoted(c)})" for c in unioned_df.columns}
    )
