"""Partition rows by group key and detect skewed groups that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from railtidy.functions.sql import quoted
from railtidy.operators import group_tasks
from railtidy.operators.frames import aggregate, assign
from railtidy.operators.lookup import Lookup

# Target rows per task. Tasks get fewer rows if cores would otherwise be idle.
ROWS_PER_TASK = 200_000
_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class GroupSizeSplit:
    """A DataFrame split into small and large groups by a row count threshold.

    Groups are counted by key hash. A collision can only misclassify a small group as large.
    """

    hashed: DataFrame
    by: Sequence[str]
    sizes: Lookup

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], max_rows: int) -> GroupSizeSplit:
        """Compute group sizes in one scan of the key columns."""
        hashed = assign(df, {"_group": f"xxhash64({', '.join(map(quoted, by))})"})
        counts = aggregate(hashed, ["_group"], {"_n": "count(*)"})
        # Sum the small groups under a null key, which never matches in a join.
        rekeyed_counts = assign(
            counts, {"_group": f"if(_n > {max_rows}, _group, NULL)"}
        )
        totals = {
            "n_large_groups": "count(_group)",
            "n_small_rows": "coalesce(sum(if(_group IS NULL, _n, 0)), 0)",
        }
        return cls(
            hashed,
            by,
            Lookup.of(aggregate(rekeyed_counts, ["_group"], {"_n": "sum(_n)"}), totals),
        )

    @property
    def any_large(self) -> bool:
        return self.sizes.summary.n_large_groups > 0

    @property
    def large(self) -> DataFrame:
        """The rows of the large groups."""
        return self.sizes.join_to(self.hashed, ["_group"], "semi").drop("_group")

    def map_small(
        self, func: Callable[[pa.Table], pa.Table], output_schema: StructType
    ) -> DataFrame:
        """Apply ``func`` to each partition of small groups. Partitions grow in number, not size."""
        small_df = self.hashed
        n_rows = self.sizes.summary.n_small_rows
        if self.any_large:
            small_df = self.sizes.join_to(small_df, ["_group"], "anti")
        n_cores = small_df.sparkSession.sparkContext.defaultParallelism
        min_tasks = min(n_cores, n_rows // _MIN_ROWS_PER_TASK + 1)
        n_tasks = max(math.ceil(n_rows / ROWS_PER_TASK), min_tasks)
        partitioned_df = small_df.drop("_group").repartition(
            n_tasks, *map(quoted, self.by)
        )
        # Use positional names, because mapInArrow cannot handle column names containing a dot.
        renamed_df = partitioned_df.toDF(
            *(f"_{index}" for index in range(len(partitioned_df.columns)))
        )
        return renamed_df.mapInArrow(
            partial(group_tasks.run, func, partitioned_df.columns), output_schema
        )
