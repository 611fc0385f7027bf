"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Vocabularies are loaded from the directory in the ``TOKENIZER_DIR``
environment variable. Most jobs return metrics and checksums rather than full texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railtidy.llm.decontamination import contamination_report
from railtidy.llm.jaccard_join import JaccardJoin
from railtidy.llm.packing import SequenceLimits, pack_conversations, pack_examples
from railtidy.llm.page_differencing import extract_main_text
from railtidy.llm.quality_classifier import QualityModel, classify_quality
from railtidy.llm.quality_rules import apply_quality_rules
from railtidy.llm.repeated_passages import remove_repeated_passages
from railtidy.llm.secrets import find_secrets
from railtidy.llm.sequence_files import write_sequences
from railtidy.llm.suffix_tree_model import score_with_suffix_tree
from railtidy.llm.token_files import read_token_files, write_token_files
from railtidy.llm.toxicity import fit_toxicity, score_toxicity
from railtidy.llm.urls import extract_host, extract_path_prefix
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import make_scratch_path, resolve_output_dir
from railtidy.sources.tables import read_table

SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
CHAT_LIMITS = SequenceLimits(tokens=4096, segments=6, loss_tokens=3200)

# Documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(n_folds: int) -> str:
    """Return a SQL predicate selecting one of ``n_folds`` by id hash. Null ids are never held out."""
    return f"coalesce(crc32(string(doc_id)) % {n_folds} = 2, false)"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the pattern matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_table(spark, data_dir, "documents")
    detections = find_secrets(docs, vocabulary_path(SECRET_VOCABULARY))
    counts = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("assign", "access", "hex")
    ]
    pattern_spans = format_spans("filter(spans, s -> s.kind != 'random')")
    return detections.selectExpr(
        "doc_id",
        *counts,
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and source, and flag whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, **SITE_COLUMNS)


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's quality from its main text and the host and path prefix of its URL.

    Pages have no labels, so the classifier is trained on the documents.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    articles = extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id AS doc_id",
        "text",
        f"{extract_host('url')} AS host",
        f"{extract_path_prefix('url')} AS path",
    )
    predictions = QualityModel.fit(docs, labels).classify(articles, "host", "path")
    return predictions.withColumnRenamed("doc_id", "page_id")


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter(f"NOT {_held_out(4)}"))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_held_out(4)} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "bigint(size(passages)) AS n_passages",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def risk_controlled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and keep flag, bounding false rejections per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels, stratum="lang")


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset and checksum.

    Without ``output_dir``, the files are deleted when the application exits.
    """
    token_dir = output_dir or make_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, vocabulary_path("word_bpe_49k.json"), token_dir, end_id=1)
    if not output_dir:
        HadoopPath(spark, token_dir).remove_at_exit()
    stored = read_token_files(spark, token_dir)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token pretraining sequences, splitting them to minimize padding."""
    limits = SequenceLimits(tokens=1024, segments=128, loss_tokens=1024)
    return pack_examples(
        docs, vocabulary_path(PACKING_VOCABULARY), 0, limits, max_padding=8
    )


def list_document_pieces(sequences: DataFrame) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return each piece's position and checksum."""
    return list_document_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    )


def conversation_packing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack the conversations for instruction tuning into ``<output_dir>/sequences``.

    Only assistant turns contribute to the loss. Returns the token, segment and loss token counts of
    each stored sequence.
    """
    conversations = read_table(spark, data_dir, "conversations")
    packed = pack_conversations(
        conversations, vocabulary_path(PACKING_VOCABULARY), 0, CHAT_LIMITS
    )
    stored = write_sequences(
        packed, f"{resolve_output_dir(spark, output_dir, 'chat')}/sequences"
    )
    return stored.selectExpr(
        "sequence_id",
        "n_tokens",
        "bigint(size(pieces)) AS n_segments",
        "aggregate(pieces.n_loss, 0L, (total, n) -> total + n) AS n_loss",
        "crc32(ids) AS ids_crc32",
        "array_join(pieces.conv_id, ',') AS conv_ids",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 85% Jaccard similarity of 4-word shingles."""
    join = JaccardJoin.of(read_table(spark, data_dir, "documents"), width=4, percent=85)
    return join.classes().select("doc_id", "n_shingles", "component_id")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out one in seven documents from training."""
    return score_with_suffix_tree(
        read_table(spark, data_dir, "documents"), _held_out(7)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, with repeated or marked boilerplate removed."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")
