"""Skew-aware joins between a large table and a derived table of unknown size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from railtidy.functions.sql import quoted, sum_of
from railtidy.operators.frames import aggregate, assign, project
from railtidy.sources.scratch import checkpoint, checkpoint_and_measure

BROADCAST_BYTES = 64 * 1024 * 1024

# Join keys with more rows than this are considered hot and are salted across multiple tasks.
ROWS_PER_SALT = 200_000

# Caps the broadcast list of hot keys (12 bytes per key). Keys beyond the cap are joined without
# salting, and each accounts for at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 1_000_000


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an underestimated size cannot trigger a broadcast."""
    return df.hint("merge")


def _bytes_of(value: str, kind: DataType) -> str:
    """Return a SQL expression for the size of a value in bytes, in Spark's row format."""
    if isinstance(kind, StructType):
        field_sizes = (_bytes_of(f"{value}.{quoted(f.name)}", f.dataType) for f in kind)
        return sum_of(["16", *field_sizes])
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, (ArrayType, MapType)):
        raise TypeError(f"Cannot measure the {kind.simpleString()} column {value}")
    return "8"


def _fingerprint(on: Sequence[str]) -> dict[str, str]:
    return {"_fingerprint": f"xxhash64({', '.join(map(quoted, on))})"}


def _find_hot_keys(fact_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each hot join key, including null keys."""
    salt_agg = {"_salts": f"int(ceil(count(*) / {ROWS_PER_SALT}))"}
    salts_df = aggregate(
        project(fact_df, [], _fingerprint(on)), ["_fingerprint"], salt_agg
    )
    return checkpoint(
        salts_df.filter("_salts > 1").orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    )


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot: DataFrame,
) -> DataFrame:
    """Join with salted hot keys, replicating the matching lookup rows for every salt."""

    def add_salt(df: DataFrame, template: str) -> DataFrame:
        tagged_df = assign(df, _fingerprint(on)).join(
            F.broadcast(hot), "_fingerprint", "left"
        )
        return project(
            tagged_df, df.columns, {"_salt": template.format(n="coalesce(_salts, 1)")}
        )

    # Salt by partition ID rather than a random number so that task retries are deterministic.
    salted_df = add_salt(fact_df, "spark_partition_id() % {n}")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, {n} - 1))")
    return salted_df.join(hint_shuffle_join(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table that uses a broadcast join if small enough, else a salted join.

    ``summary`` holds ``n_rows``, ``n_bytes`` and any extra aggregates passed to :meth:`of`.
    """

    frame: DataFrame
    summary: Row
    max_bytes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        extra_aggs: Mapping[str, str] | None = None,
        max_bytes: int | None = None,
    ) -> Lookup:
        """Checkpoint ``df`` and measure its size. ``max_bytes`` lowers the broadcast threshold."""
        row_bytes = sum_of(
            ["8L", *(_bytes_of(quoted(f.name), f.dataType) for f in df.schema)]
        )
        size_aggs = {"n_rows": "count(*)", "n_bytes": f"coalesce(sum({row_bytes}), 0)"}
        frame, summary = checkpoint_and_measure(df, {**size_aggs, **(extra_aggs or {})})
        return cls(frame, summary, min(max_bytes or BROADCAST_BYTES, BROADCAST_BYTES))

    @property
    def is_empty(self) -> bool:
        return self.summary.n_rows == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.summary.n_bytes <= self.max_bytes

    def reduced_to(self, condition: str, columns: Sequence[str]) -> Lookup:
        """Filter and project the table, remeasuring only if it was too large to broadcast."""
        subset_df = project(self.frame.filter(condition), columns)
        if self.fits_broadcast:
            return replace(self, frame=subset_df)
        return Lookup.of(subset_df, max_bytes=self.max_bytes)

    def join_to(
        self, fact_df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``fact_df`` to this table (inner, left, semi or anti), avoiding hot-key skew."""
        if self.fits_broadcast:
            return fact_df.join(F.broadcast(self.frame), list(on), how)
        return _salted_join(fact_df, self.frame, on, how, _find_hot_keys(fact_df, on))

    def translate(self, fact_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Look up each key of ``columns`` in this (key, value) table and add its mapped column."""
        joined_df = fact_df
        for key, output_col in columns.items():
            lookup_df = self.frame.toDF(key, output_col)
            if self.fits_broadcast:
                joined_df = joined_df.join(F.broadcast(lookup_df), key, "left")
            else:
                joined_df = _salted_join(
                    joined_df, lookup_df, [key], "left", _find_hot_keys(fact_df, [key])
                )
        return joined_df
