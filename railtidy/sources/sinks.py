"""Output sinks for the cleaned dataset, its audit report and completion markers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtidy.sources.filesystem import HadoopPath

# Standard CSV: quotes are escaped by doubling and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is null and "" is an empty string. The reader only distinguishes them if nullValue
# is set to some other string, which must not occur in the data.
_NULL_SENTINEL = "\0no value\0"


def write_cleaned(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite ``path`` with CSV part files, renaming columns according to ``headers``."""
    renamed_df = df.toDF(*(headers.get(c, c) for c in df.columns)) if headers else df
    renamed_df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_audit_report(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a single CSV file, sorting by and then dropping ``position``.

    One partition is enough: report size scales with the audited table's columns, not its rows.
    """
    sorted_df = report.repartition(1).sortWithinPartitions("position").drop("position")
    sorted_df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def read_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read back a dataset or report. Without a schema, columns are strings named by the header."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
        **_CSV_OPTIONS,
    )


def mark_finished(spark: SparkSession, path: str) -> None:
    """Write a marker file indicating that the output at ``path`` is complete.

    Spark's ``_SUCCESS`` marker is not used because clusters can disable it.
    """
    HadoopPath(spark, f"{path}/_FINISHED").write_text("")


def is_finished(spark: SparkSession, path: str) -> bool:
    return HadoopPath(spark, f"{path}/_FINISHED").exists()
