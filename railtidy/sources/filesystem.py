"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which expects ``s3`` instead of ``s3a`` or ``s3n``."""
    return re.sub("^s3[an]:", "s3:", hadoop_uri)


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The absolute path as a percent-encoded URI with a PyArrow-compatible scheme."""
        return to_arrow_uri(
            self._system.makeQualified(self._path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def count_entries(self) -> int:
        """Return the number of entries in this directory, or 0 if it does not exist."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the input and output paths are equal or one contains the other."""
    input_prefix, output_prefix = (
        HadoopPath(spark, path).qualified.rstrip("/") + "/"
        for path in (input_path, output_path)
    )
    if input_prefix.startswith(output_prefix) or output_prefix.startswith(input_prefix):
        raise ValueError(f"The input {input_path} and the output {output_path} overlap")
