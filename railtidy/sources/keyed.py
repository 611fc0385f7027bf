"""Crash-safe upserts on plain Parquet, with write cost that scales with the batch, not the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtidy.functions.sql import quoted
from railtidy.operators.frames import assign, project, union_all
from railtidy.operators.lookup import Lookup
from railtidy.operators.ordering import latest_per_key
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.tables import create_empty_df

# Tiered compaction factor: this many deltas at one level are merged into one at the next level.
MERGE_EVERY = 8


def _span(version: int) -> int:
    """Return the number of upserts a version's directory covers, up to and including its own."""
    return (
        MERGE_EVERY * _span(version // MERGE_EVERY) if version % MERGE_EVERY == 0 else 1
    )


def _get_covering_versions(first: int, last: int) -> list[int]:
    """Return the minimal list of versions that cover upserts ``first`` through ``last``."""
    return (
        [*_get_covering_versions(first, last - _span(last)), last]
        if first <= last
        else []
    )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table in append-only directories ``<path>/v0``, ``v1``, etc.

    ``v0`` holds the base rows. Each later version is a delta with one row per ``key``, which
    replaces all earlier rows with that key. If ``order`` is set, the row with the highest ``order``
    values is kept instead, regardless of when it was written. A version is visible only once it has
    a commit marker in ``<path>/_commits``, so an interrupted upsert has no effect. Deltas that have
    been compacted into a later version are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    order: Sequence[str] = ()

    def _n_versions(self) -> int:
        return HadoopPath(self.spark, f"{self.path}/_commits").count_entries()

    def exists(self) -> bool:
        return self._n_versions() > 0

    def _load(self, version: int) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/v{version}")
        return assign(rows, {"_version": str(version)})

    def _newest(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        return latest_per_key(
            union_all(version_dfs), self.key, [*self.order, "_version"]
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been committed."""
        n_versions = self._n_versions()
        if not n_versions:
            return create_empty_df(self.spark, self.schema)
        rows, *deltas = map(self._load, [0, *_get_covering_versions(1, n_versions - 1)])
        if deltas and self.order:
            rows = self._newest([rows, *deltas])
        elif deltas:
            changed_keys = Lookup.of(project(union_all(deltas), self.key))
            unchanged_rows = project(
                changed_keys.join_to(rows, self.key, "anti"), rows.columns
            )
            rows = unchanged_rows.union(
                self._newest(deltas) if len(deltas) > 1 else deltas[0]
            )
        return rows.drop("_version")

    def upsert(self, rows: DataFrame) -> None:
        """Commit the rows as the next version in a single write. Repeating an upsert is idempotent.

        Except in the initial load, keys must be unique and non-null.
        """
        version = self._n_versions()
        columns = StructType.fromDDL(self.schema).fieldNames()
        rows = project(rows, columns, {"_version": str(version)})
        if version and _span(version) > 1:
            versions_to_compact = _get_covering_versions(
                version - _span(version) + 1, version - 1
            )
            rows = self._newest([*map(self._load, versions_to_compact), rows])
        # Sort by key to enable data skipping when readers filter on the key.
        sorted_rows = rows.drop("_version").sortWithinPartitions(*map(quoted, self.key))
        sorted_rows.write.parquet(f"{self.path}/v{version}", mode="overwrite")
        HadoopPath(self.spark, f"{self.path}/_commits/{version}").write_text("")
