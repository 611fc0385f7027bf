"""Clean a directory of export files and publish the dataset, audit report and chart tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railtidy.functions.sql import literal
from railtidy.operators.frames import project, union_all
from railtidy.plans.audit import CLEANING_REPORT, publish_report, compute_run_metrics
from railtidy.plans.cleaning import CLEANED_DATASET, start_cleaning, drop_trace_columns
from railtidy.plans.exploration import CHARTS, write_charts
from railtidy.plans.salvage import quarantine_rejected_lines
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.delimited import CsvLayout, filter_valid_records
from railtidy.sources.exports import (
    EXPORT_LAYOUT,
    land_archived_exports,
    read_exports,
    scan_exports,
)
from railtidy.sources.filesystem import HadoopPath, require_disjoint_paths
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.sinks import (
    is_finished,
    mark_finished,
    read_output,
    write_cleaned,
)

OUTPUTS = (CLEANED_DATASET, CLEANING_REPORT, *CHARTS)

_RUN_STATE = "run_state"


@dataclass(frozen=True)
class FolderCleaningRun:
    """A job that cleans all export files in ``input_dir`` as one table, writing to ``output_dir``.

    An unparseable date fails the run before any output is modified. Lines with malformed quoting
    do not fail the run and are quarantined in ``rejected_lines``.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    settings: Settings = DEFAULTS
    layout: CsvLayout = EXPORT_LAYOUT

    def __post_init__(self) -> None:
        require_disjoint_paths(self.spark, self.input_dir, self.output_dir)

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def _cleaned(
        self, materialize: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned records, persisted by ``materialize``, and the run metrics."""
        scanned_df = stage(
            scan_exports(self.spark, self.input_dir, self.layout), "records"
        )
        raw_df = project(filter_valid_records(scanned_df), self.layout.headers)
        run = start_cleaning(raw_df, self.settings)
        quarantine_rejected_lines(scanned_df, self.output_dir)
        traced_df = materialize(run.traced)
        return drop_trace_columns(traced_df), compute_run_metrics(
            raw_df, run, traced_df
        )

    def clean(self) -> DataFrame:
        """Overwrite ``cleaned_dataset`` and ``cleaning_report``, and return the cleaned rows."""
        clean_df, metrics_df = self._cleaned(partial(stage, label="traced"))
        write_tasks = [
            partial(
                write_cleaned,
                clean_df,
                self._path(CLEANED_DATASET),
                self.layout.headers,
            ),
            partial(publish_report, metrics_df, clean_df, self._path(CLEANING_REPORT)),
        ]
        run_concurrently(self.spark, write_tasks)
        return clean_df

    def _identity(self) -> HadoopPath:
        """Return the path of a marker file whose name fingerprints the settings and input records."""
        records_df = read_exports(self.spark, self.input_dir, self.layout).drop(
            "file_id"
        )
        (input_digest,) = records_df.selectExpr(
            "sum(xxhash64(to_json(struct(*)))::DECIMAL(28))"
        ).first()
        marker_name = f"_RUN_{self.settings.digest}_{input_digest}"
        return HadoopPath(self.spark, self._path(f"{_RUN_STATE}/{marker_name}"))

    def _cleaned_once(self) -> tuple[DataFrame, DataFrame]:
        """Read the cleaned records and metrics from the checkpoint, creating it on the first run."""
        state_dir = self._path(_RUN_STATE)
        run_marker = self._identity()
        if not is_finished(self.spark, state_dir):
            _, metrics_df = self._cleaned(partial(store, path=f"{state_dir}/traced"))
            store(metrics_df, f"{state_dir}/figures")
            run_marker.write_text("")
            mark_finished(self.spark, state_dir)
        elif not run_marker.exists():
            raise ValueError(
                f"{state_dir} belongs to a run with other records or other settings"
            )
        read_parquet = self.spark.read.parquet
        return drop_trace_columns(read_parquet(f"{state_dir}/traced")), read_parquet(
            f"{state_dir}/figures"
        )

    def deliver(self, outputs: Collection[str] = OUTPUTS) -> None:
        """Write the cleaned dataset, then its report, then the nine chart tables.

        The job can be interrupted at any point and resumed. Cleaning runs once and is checkpointed
        in ``run_state``, so all outputs describe the same run. Any output without a completion
        marker is rewritten. New input requires a new output directory.
        """
        clean_df, metrics_df = self._cleaned_once()
        pending_outputs = [
            name for name in outputs if not is_finished(self.spark, self._path(name))
        ]
        if CLEANED_DATASET in pending_outputs:
            write_cleaned(clean_df, self._path(CLEANED_DATASET), self.layout.headers)
            mark_finished(self.spark, self._path(CLEANED_DATASET))
        if CLEANING_REPORT in pending_outputs:
            publish_report(metrics_df, clean_df, self._path(CLEANING_REPORT))
            mark_finished(self.spark, self._path(CLEANING_REPORT))
        write_charts(
            clean_df,
            self.output_dir,
            [name for name in pending_outputs if name in CHARTS],
        )

    def read(self, name: str) -> DataFrame:
        """Read a completed output of :meth:`deliver`."""
        path = self._path(name)
        if not is_finished(self.spark, path):
            raise FileNotFoundError(f"{path} is missing or unfinished")
        return (
            self.spark.read.parquet(path)
            if name in CHARTS
            else read_output(self.spark, path)
        )

    def count_outputs(self) -> DataFrame:
        """Read each output back and return its ``output_name`` and ``n_rows``."""
        output_dfs = run_concurrently(
            self.spark, [partial(self.read, name) for name in OUTPUTS]
        )
        return union_all(
            df.selectExpr(f"{literal(name)} AS output_name", "count(*) AS n_rows")
            for name, df in zip(OUTPUTS, output_dfs)
        )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived export files as ``file_id`` followed by 26 string columns."""
    return read_exports(spark, land_archived_exports(spark, data_dir))


def clean_export_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the archived export files, and write the dataset and its audit report."""
    output_dir = resolve_output_dir(spark, output_dir, "delivery")
    return FolderCleaningRun(
        spark, land_archived_exports(spark, data_dir), output_dir, settings
    ).clean()


def clean_audit_explore(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all eleven outputs for the archived export files and return their row counts.

    The run stops after writing the cleaned dataset, then resumes to write the remaining outputs.
    """
    output_dir = resolve_output_dir(spark, output_dir, "delivery")
    run = FolderCleaningRun(
        spark, land_archived_exports(spark, data_dir), output_dir, settings
    )
    run.deliver([CLEANED_DATASET])
    run.deliver()
    return run.count_outputs()
