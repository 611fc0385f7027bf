"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railtidy.sources.filesystem import HadoopPath

logger = logging.getLogger(__name__)


def _get_default_scratch_dir(spark: SparkSession) -> str:
    """Return a Hadoop temp directory on the default file system, which executors must share."""
    hadoop_tmp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    folder = HadoopPath(spark, f"{hadoop_tmp_dir}/railtidy").qualified
    if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or one on the default file system."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or active_dir
        or _get_default_scratch_dir(spark)
    )
    if not active_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/railtidy-{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if set; otherwise log and return a new path in the shared directory."""
    if output_dir:
        return output_dir
    folder = make_scratch_path(spark, label)
    logger.warning("No output folder was given; the outputs will stay in %s", folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Row]:
    """Checkpoint a DataFrame and compute integer or boolean aggregates in the same job.

    The metrics are read from the completed query execution. An ``Observation`` would block on a
    listener event, which a busy driver may drop.
    """
    observed_df = df.observe(
        "measures", *(F.expr(sql).alias(name) for name, sql in measures.items())
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, Row(**json.loads(metrics.json()))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that will not be reused and clean up its upstream shuffle files.

    Spark would otherwise keep them until the driver runs garbage collection.
    """
    checkpointed_df = checkpoint(df)
    rdd = df._jdf.queryExecution().toRdd()
    # Force dependency resolution, since cleanup only visits dependencies that are already resolved.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(True)
    return checkpointed_df


def store(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite ``path`` with the DataFrame as Parquet and read it back."""
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning.

    The staging directory is created here and deleted when the application exits.
    """
    path = make_scratch_path(df.sparkSession, label)
    staged_df = store(df, path, compression)
    HadoopPath(df.sparkSession, path).remove_at_exit()
    return staged_df
