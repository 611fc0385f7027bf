"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last return documents with their input columns, regardless of column names.
Every stage processes the full text, treats null text as empty, evaluates rows with a null or
duplicate id on their own content, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtidy.llm.decontamination import drop_contaminated
from railtidy.llm.jaccard_join import drop_near_duplicates
from railtidy.llm.quality_classifier import drop_low_quality
from railtidy.llm.queries import (
    SECRET_VOCABULARY,
    SITE_COLUMNS,
    list_document_pieces,
    pack_documents,
    vocabulary_path,
)
from railtidy.llm.secrets import redact_secrets
from railtidy.llm.sequence_files import write_sequences
from railtidy.sources.scratch import resolve_output_dir, stage
from railtidy.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely low quality than high quality. Ties are kept."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), **SITE_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No documents are dropped."""
    return redact_secrets(docs, vocabulary_path(SECRET_VOCABULARY))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all tokens into 1,024-token sequences and write them to ``<output_dir>/sequences``.

    Returns one row per document segment, read back from the written output.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'corpus')}/sequences"
    return list_document_pieces(write_sequences(pack_documents(docs), path))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Sequences are written to ``output_dir``, or by default to a new directory whose path is logged.
    """
    *filter_stages, (final_name, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in filter_stages:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return stage(final_stage_fn(spark, docs, sf_dir, output_dir), final_name)
