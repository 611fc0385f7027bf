"""Classify document quality using text features and site-level priors.

A classifier maps the text to a likelihood ratio of good versus bad. This updates a prior: the
fraction of good documents under the same host and path. That fraction is estimated with a
hierarchical beta-binomial model that shrinks each path towards its host and each host towards the
corpus, with more shrinkage for smaller groups. The variance between sites, which determines the
strength of each prior, is estimated from the corpus by the method of moments.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, quoted, sum_of
from railtidy.llm.corpus import (
    fingerprint,
    has_both_classes,
    filter_by_keys,
    build_lookup,
    map_batches,
    sample_labels,
    select_texts,
)
from railtidy.llm.logistic import fit_logistic
from railtidy.operators.frames import aggregate, assign
from railtidy.sources.scratch import checkpoint, stage

MAX_EXAMPLES = 100_000

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            n
            for n, members in enumerate(_CHARACTER_CLASSES.values())
            if chr(byte) in members
        ),
        255,
    )
    for byte in range(256)
)
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "brevity",
    "log_word_length",
    "repeated_words",
    "repeated_lines",
    "compressed",
)

# Priors are clipped this far from 0 and 1, so strong text evidence can always override them.
_MIN_SHARE = 0.01

# Prior strength, as a pseudo-count of documents, when there is no variance between sites.
_MAX_PRIOR_STRENGTH = 1e6

_PREDICTION_COLUMNS = ("kept", "score", "text_score", "prior")


def _extract_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    """Compute the ``FEATURES`` of a text. Square roots and logs spread out small values."""
    size = max(len(text), 1)
    classes = text.translate(_BYTE_TO_CLASS)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    return [
        *(math.sqrt(classes.count(n) / size) for n in range(len(_CHARACTER_CLASSES))),
        math.log(n_words),
        n_words**-0.5,
        math.log(size / n_words),
        (len(words) - len(set(words))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        min(len(compressor.compress(text)) / size, 1),
    ]


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(1)
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        features = np.array(
            [_extract_features(text, compressor) for text in texts], np.float32
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *features.T], [*passthrough.column_names, *FEATURES]
        )


def _logit(probability: str) -> str:
    clipped = f"least(greatest({probability}, {_MIN_SHARE}D), {1 - _MIN_SHARE}D)"
    return f"ln({clipped} / (1 - {clipped}))"


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _mean_and_std(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features.mean(axis=0), np.maximum(features.std(axis=0), 0.01)


def _featurize_texts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``FEATURES`` columns."""
    schema = [
        texts.drop("text").schema.toDDL(),
        *(f"{name} FLOAT" for name in FEATURES),
    ]
    return map_batches(texts, _featurize_batches, ", ".join(schema))


def _fit_classifier(labelled: DataFrame, max_examples: int) -> str:
    """Fit a logistic regression and return a SQL expression for the log-odds that a text is good.

    The standardized distance from the mean of the good examples is added as a feature, which helps
    detect kinds of low-quality text that are missing from the training data.
    """
    training = labelled.select("doc_id", *FEATURES, "label")
    examples = training.orderBy(*training.columns).limit(max_examples).toArrow()
    labels = examples["label"].to_numpy()
    if not has_both_classes(labels, "quality"):
        return literal(math.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    features = np.column_stack([examples[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    good_mean, good_std = _mean_and_std(features[labels == 1])
    features = np.column_stack(
        [features, np.log1p((((features - good_mean) / good_std) ** 2).sum(axis=1))]
    )
    squared_z_scores = (
        f"pow(({name} - {literal(mean)}) / {literal(std)}, 2)"
        for name, mean, std in zip(FEATURES, good_mean.tolist(), good_std.tolist())
    )
    feature_exprs = [*FEATURES, f"log1p({sum_of(squared_z_scores)})"]

    feature_mean, feature_std = _mean_and_std(features)
    weights, intercept = fit_logistic(
        (features - feature_mean) / feature_std, labels, ridge=1.0
    )
    coefs = weights / feature_std
    terms = (
        f"{literal(coef)} * {expr}" for coef, expr in zip(coefs.tolist(), feature_exprs)
    )
    return sum_of([literal(intercept - float(coefs @ feature_mean)), *terms])


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior pseudo-count for one level of the hierarchy by the method of moments.

    ``groups`` has total (``n``) and ``good`` document counts for each group and for its parent.
    Variance around the parent rate in excess of binomial sampling variance is attributed to real
    differences between groups.
    """
    parent_rate = "(parent_good / parent_n)"
    sampling_variance = f"{parent_rate} * (1 - {parent_rate}) * (1 - n / parent_n)"
    excess, max_excess = groups.selectExpr(
        f"sum(n * pow(good / n - {parent_rate}, 2) - {sampling_variance})",
        f"sum((n - 1) * {sampling_variance})",
    ).first()
    if not max_excess or excess <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(max(max_excess / excess - 1, 1.0), _MAX_PRIOR_STRENGTH)


def add_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``prior`` and ``score`` to rows with ``host``, ``path`` and the text's ``log_odds``.

    Each document contributes its probability of being good as a soft count. Estimates are
    leave-one-out to avoid double counting: a host's posterior uses only its other paths, and a
    path's posterior uses only its other documents.
    """
    scored = assign(scored, {"text_score": _sigmoid("log_odds")})
    path_stats = checkpoint(
        aggregate(
            scored, ["host", "path"], {"n": "count(*)", "good": "sum(text_score)"}
        )
    )
    n_total, good_total = path_stats.selectExpr(
        "coalesce(sum(n), 1)", "coalesce(sum(good), 0D)"
    ).first()
    corpus_rate = literal(good_total / n_total)

    host_aggs = {"parent_n": "sum(n)", "parent_good": "sum(good)"}
    host_lookup = build_lookup(
        aggregate(path_stats.filter("host IS NOT NULL"), ["host"], host_aggs)
    )
    path_stats = host_lookup.join_to(path_stats, ["host"], "inner")
    corpus_totals = {"parent_n": f"{n_total}L", "parent_good": literal(good_total)}
    host_weight = literal(
        _estimate_prior_strength(
            assign(host_lookup.frame.toDF("host", "n", "good"), corpus_totals)
        )
    )
    path_weight = literal(_estimate_prior_strength(path_stats))

    host_rate = f"({host_weight} * {corpus_rate} + parent_good - good) / ({host_weight} + parent_n - n)"
    posteriors = path_stats.selectExpr(
        "host",
        "path",
        f"{path_weight} * {host_rate} + good AS good",
        f"{path_weight} + n AS n",
    )
    joined = build_lookup(posteriors).join_to(scored, ["host", "path"])
    with_prior = assign(
        joined, {"prior": f"coalesce((good - text_score) / (n - 1), {corpus_rate})"}
    )
    score = _sigmoid(f"log_odds + ({_logit('prior')} - {_logit(corpus_rate)})")
    return assign(with_prior, {"score": score}).drop("good", "n")


def _featurize_with_site(docs: DataFrame, host: str, path: str) -> DataFrame:
    texts = select_texts(
        docs,
        fingerprint=fingerprint("text", host, path),
        host=f"string({quoted(host)})",
        path=f"coalesce(string({quoted(path)}), '')",
    )
    return stage(_featurize_texts(texts), "quality-features")


def _score_documents(features: DataFrame, log_odds: str, threshold: float) -> DataFrame:
    scored = add_site_priors(assign(features, {"log_odds": log_odds}).drop(*FEATURES))
    return assign(scored, {"kept": f"round(score, 9) >= {literal(threshold)}"})


def _classify(
    docs: DataFrame,
    labels: DataFrame,
    host: str,
    path: str,
    threshold: float,
    max_examples: int,
) -> DataFrame:
    features = _featurize_with_site(docs, host, path)
    labelled = features.join(
        sample_labels(features, labels, "quality", max_examples), "doc_id"
    )
    return _score_documents(
        features, _fit_classifier(labelled, max_examples), threshold
    )


class QualityModel(NamedTuple):
    """A text classifier that is trained on one corpus and can score another, unlabelled one."""

    log_odds: str

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityModel:
        """Fit the same text classifier as :func:`classify_quality`."""
        sampled_labels = sample_labels(docs, labels, "quality", max_examples)
        return cls(
            _fit_classifier(
                _featurize_texts(select_texts(docs).join(sampled_labels, "doc_id")),
                max_examples,
            )
        )

    def classify(
        self, docs: DataFrame, host: str, path: str, threshold: float = 0.5
    ) -> DataFrame:
        """Return the columns of :func:`classify_quality` plus ``host`` and ``path``.

        Site priors are estimated from ``docs``, not from the training corpus.
        """
        predictions = _score_documents(
            _featurize_with_site(docs, host, path), self.log_odds, threshold
        )
        return predictions.select("doc_id", "host", "path", *_PREDICTION_COLUMNS)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str,
    path: str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``score`` and its components, ``text_score`` and site ``prior``.

    ``host`` and ``path`` name the columns that identify a document's site. The classifier is
    trained on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``quality`` 0 or 1),
    while site statistics use all documents. A document is kept if its probability of being good is
    at least ``threshold``.

    Returns one row per input row, including duplicate rows and null ids; empty input gives empty
    output. Null text is treated as empty. A document with no host gets the corpus prior, and a null
    path is treated as the host's root. If a class is missing from the labels, this is logged and
    every text gets the smoothed fraction of good labels, or 0.5 if there are no labels. Texts are
    never truncated, and extra columns are ignored regardless of their names.
    """
    predictions = _classify(docs, labels, host, path, threshold, max_examples)
    return predictions.select("doc_id", *_PREDICTION_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str,
    path: str,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`classify_quality` keeps, preserving all columns."""
    rejected = _classify(docs, labels, host, path, threshold, max_examples).filter(
        "NOT kept"
    )
    return filter_by_keys(docs, rejected, "anti", "text", host, path)
