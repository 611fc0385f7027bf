"""Detect toxic passages as maximal scoring segments.

Each word is scored by its log-odds in toxic versus clean documents, using a Dirichlet prior that
shrinks rare words towards their stem and rare stems towards zero (Monroe et al., 2008). A constant
penalty is subtracted so that ordinary text scores negatively. All maximal segments are found in
linear time (Ruzzo and Tompa, ISMB 1999). The maximum score of a clean text follows a Gumbel
distribution whose location depends on text length (Karlin and Altschul, 1990). This gives each
passage a p-value, and the combined evidence is calibrated into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtidy.functions.sql import literal
from railtidy.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    factorize_sorted,
    find_row_indices,
    run_start_mask,
    to_struct_list_array,
)
from railtidy.llm.corpus import (
    BATCH_BYTES,
    has_both_classes,
    build_lookup,
    map_batches,
    rebatch_by_bytes,
    sample_labels,
    select_texts,
)
from railtidy.llm.hashing import KeyTable, sliding_uint64, mix64
from railtidy.llm.logistic import fit_logistic
from railtidy.llm.shards import Shards
from railtidy.llm.words import TokenSpans, bare_words, hash_shingles
from railtidy.operators.frames import aggregate, assign
from railtidy.operators.lookup import Lookup
from railtidy.operators.ordering import latest_per_key
from railtidy.sources.scratch import checkpoint, stage

MAX_EXAMPLES = 50_000

# Prior strength for each term, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 10.0

# Penalty subtracted from every word's score.
DRIFT = 1.0

# Cap on the absolute log-odds of a single word.
MAX_LOG_ODDS = 8.0

# Prefix lengths used as stems, so that unseen inflections of a toxic word still match.
_STEM_BYTES = (4, 5, 7)

# MinHash sketch length. Two texts are near-duplicates if most of their sketch values match.
_SKETCH_SIZE = 12

_SEGMENTS_FIELDS = (
    "n_words BIGINT, segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal scoring segment.

    ``positive_scores`` holds each positive score's index and the cumulative sum before and after it.
    """
    # Each entry links to the nearest earlier segment with a lower starting sum, so the search can
    # skip the segments in between.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in positive_scores:
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _iter_term_hashes(words: TokenSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes for each stem length, then for whole words."""
    prefixes = sliding_uint64(words.data)[words.starts]
    for length in _STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= length)
        yield word_idx, mix64(prefixes[word_idx] << (64 - 8 * length))
    yield np.arange(len(words.starts)), words.hashes()


def _distinct_terms(shard: pa.RecordBatch) -> np.ndarray:
    token_batches = (
        bare_words(batch["text"]) for batch in rebatch_by_bytes([shard], BATCH_BYTES)
    )
    return factorize_sorted(
        np.concatenate(
            [
                hashes
                for words in token_batches
                for _, hashes in _iter_term_hashes(words)
            ]
        )
    )[0]


@dataclass(frozen=True)
class _TermStats:
    """Toxic and clean document frequencies (``counts``) for a set of terms.

    ``toxic_share`` is the fraction of all term occurrences found in toxic documents. The base prior
    is split in that proportion, so a word that matches no term has log-odds of zero.
    """

    terms: KeyTable
    counts: np.ndarray
    toxic_share: float

    def word_scores(
        self, words: TokenSpans, doc_labels: np.ndarray | None
    ) -> np.ndarray:
        """Score each word by its longest matching term, using leave-one-out counts if labelled.

        A term's prior is the posterior of the other words with the same stem.
        """
        levels = [
            (word_idx, *self.terms.find(hashes))
            for word_idx, hashes in _iter_term_hashes(words)
        ]
        matched_idx = np.sort(
            np.concatenate([word_idx[found] for word_idx, found, _ in levels])
        )
        matched_idx = matched_idx[run_start_mask(matched_idx)]
        class_shares = np.array([self.toxic_share, 1 - self.toxic_share])
        observed_counts = np.zeros((len(matched_idx), 2))
        priors = observed_counts + PRIOR_DOCUMENTS * class_shares
        for word_idx, found, term_idx in levels:
            positions = np.searchsorted(matched_idx, word_idx[found])
            counts = self.counts[term_idx]
            if doc_labels is not None:
                word_labels = doc_labels[
                    find_row_indices(word_idx[found], words.bounds)
                ]
                counts -= np.stack([word_labels, 1 - word_labels], axis=1)
            backoff_counts = priors[positions] + np.maximum(
                observed_counts[positions] - counts, 0
            )
            priors[positions] = (
                PRIOR_DOCUMENTS
                * backoff_counts
                / backoff_counts.sum(axis=1, keepdims=True)
            )
            observed_counts[positions] = counts
        toxic, clean = ((priors + observed_counts) / class_shares).T
        scores = np.full(len(words.starts), -DRIFT)
        scores[matched_idx] += np.clip(
            np.log(toxic / clean), -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        return scores

    def segment(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace ``text`` with ``n_words`` and ``segments``, whose offsets are in code points."""
        words = bare_words(batch["text"])
        doc_labels = (
            batch["label"].to_numpy() if "label" in batch.column_names else None
        )
        scores = self.word_scores(words, doc_labels)
        all_segments, segment_counts = [], []
        for doc_start, doc_end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            doc_scores = scores[doc_start:doc_end]
            positive_idx = np.flatnonzero(doc_scores > 0)
            cum_scores = doc_scores.cumsum()[positive_idx]
            positive_scores = zip(
                (doc_start + positive_idx).tolist(),
                (cum_scores - doc_scores[positive_idx]).tolist(),
                cum_scores.tolist(),
            )
            segments = find_maximal_segments(positive_scores)
            all_segments += segments
            segment_counts.append(len(segments))
        first_idx, last_idx, segment_scores = np.array(all_segments).reshape(-1, 3).T
        first_idx = first_idx.astype(np.int64)
        last_idx = last_idx.astype(np.int64)
        doc_byte_offsets = np.repeat(words.text_bounds[:-1], segment_counts)
        byte_offsets = np.stack(
            [
                doc_byte_offsets,
                words.starts[first_idx],
                (words.starts + words.lengths)[last_idx],
            ]
        )
        continuation_idx = np.flatnonzero(words.data & 0xC0 == 0x80)
        doc_offset, start, end = byte_offsets - np.searchsorted(
            continuation_idx, byte_offsets
        )
        spans = to_struct_list_array(
            lengths_to_bounds(segment_counts),
            start=start - doc_offset,
            end=end - doc_offset,
            score=segment_scores,
        )
        result = batch.drop_columns("text").append_column(
            "n_words", np.diff(words.bounds)
        )
        return result.append_column("segments", spans)


@dataclass(frozen=True)
class Lexicon:
    """Lookup table from each ``term`` to its ``toxic`` and ``clean`` document frequencies."""

    table: Lookup
    toxic_share: float

    def segment(self, texts_df: DataFrame, columns: str) -> DataFrame:
        """Replace each ``text`` with ``n_words`` and its maximal ``segments``.

        ``columns`` is the DDL schema of the pass-through columns, which come first. A small lexicon
        is sent to every task. For a large one, each shard looks up only the terms it contains.
        """
        toxic_share = self.toxic_share
        schema = f"{columns}, {_SEGMENTS_FIELDS}"
        if self.table.fits_broadcast:
            hashes, *counts = (
                column.to_numpy() for column in self.table.frame.toArrow().columns
            )
            term_stats = _TermStats(
                KeyTable(hashes.view(np.uint64)), np.stack(counts, axis=1), toxic_share
            )
            return map_batches(
                texts_df, lambda batches: map(term_stats.segment, batches), schema
            )

        def segment_shard(
            shard: pa.RecordBatch, lookup_rows: np.ndarray
        ) -> pa.RecordBatch:
            counts = np.stack([lookup_rows["toxic"], lookup_rows["clean"]], axis=1)
            in_lexicon = counts.any(axis=1)
            shard_stats = _TermStats(
                KeyTable(_distinct_terms(shard)[in_lexicon]),
                counts[in_lexicon],
                toxic_share,
            )
            return pa.concat_batches(
                map(shard_stats.segment, rebatch_by_bytes([shard], BATCH_BYTES))
            )

        lookup_df = self.table.frame.withColumnRenamed("term", "key")
        return (
            Shards.of(texts_df)
            .look_up(_distinct_terms, lookup_df)
            .map(segment_shard, schema)
        )


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of segment scores in clean text.

    ``rate`` is the number of segments per word, and ``decay`` is the exponential decay rate of
    their score distribution.
    """

    rate: float
    decay: float

    def surprise(self, score: str) -> str:
        """Return SQL for the negative log E-value of ``score`` in ``n_words`` clean words."""
        return f"({literal(self.decay)} * {score} - ln({literal(self.rate)} * n_words))"

    @property
    def evidence(self) -> str:
        """SQL expression for ``log1p`` of the summed negative log p-values of ``segments``."""
        neg_log_e_value = self.surprise("s.score")
        neg_log_p_value = f"if({neg_log_e_value} > 30, {neg_log_e_value}, -ln(-expm1(-exp(-{neg_log_e_value}))))"
        return (
            f"log1p(aggregate(segments, 0D, (total, s) -> total + {neg_log_p_value}))"
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a linear calibration from evidence to log-odds."""

    lexicon: Lexicon
    chance: Gumbel
    slope: float
    intercept: float


def _add_minhash_sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Append a MinHash ``sketch`` of each text. Near-duplicates share most sketch values."""
    hashes, bounds = hash_shingles(bare_words(batch["text"]), 5)
    sketches = np.zeros((len(batch), _SKETCH_SIZE), np.uint64)
    has_shingles = np.diff(bounds) > 0
    for min_hashes in sketches.T:
        min_hashes[has_shingles], hashes = np.minimum.reduceat(
            hashes, bounds[:-1][has_shingles]
        ), mix64(hashes)
    sketch_column = to_list_array(
        sketches.ravel().view(np.int64), _SKETCH_SIZE * np.arange(len(bounds))
    )
    return batch.append_column("sketch", sketch_column)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each term with its next shorter ``stem`` and its toxic and clean document counts."""
    words = bare_words(batch["text"])
    parent_hashes = np.zeros(len(words.starts), np.uint64)
    levels = []
    for word_idx, hashes in _iter_term_hashes(words):
        levels.append((word_idx, hashes, parent_hashes[word_idx]))
        parent_hashes[word_idx] = hashes
    word_idx, hashes, stem_hashes = map(np.concatenate, zip(*levels))
    terms, term_idx = factorize_sorted(hashes)
    stems = np.empty_like(terms)
    stems[term_idx] = stem_hashes
    occurrence_rows = np.repeat(np.arange(len(batch)), np.diff(words.bounds))[word_idx]
    term_row_keys = np.sort(term_idx * len(batch) + occurrence_rows)
    term_idx, row_idx = np.divmod(
        term_row_keys[run_start_mask(term_row_keys)], len(batch)
    )
    toxic_counts = np.bincount(
        term_idx[batch["label"].to_numpy()[row_idx] == 1], minlength=len(terms)
    )
    clean_counts = np.bincount(term_idx, minlength=len(terms)) - toxic_counts
    columns = [terms.view(np.int64), stems.view(np.int64), toxic_counts, clean_counts]
    return pa.record_batch(columns, ["term", "stem", "toxic", "clean"])


def select_training_texts(
    docs_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, so that near-duplicates do not inflate term counts.

    Texts are bucketed by label and first MinHash value, then compared with the bucket's consensus
    sketch (the most frequent value at each position). Those that match it in most positions form
    a cluster, from which one text is kept. Sharing a phrase is not enough to be a duplicate.
    """
    sketched_df = map_batches(
        select_texts(docs_df).join(
            sample_labels(docs_df, labels, "toxic", max_examples), "doc_id"
        ),
        lambda batches: map(_add_minhash_sketch, batches),
        "doc_id BIGINT, text STRING, label INT, sketch ARRAY<BIGINT>",
    )
    deduplicated_df = latest_per_key(
        sketched_df, ["sketch", "label"], ["doc_id", "text"]
    )
    key_exprs = {
        "name": "xxhash64(sketch, label)",
        "group": "xxhash64(sketch[0], label)",
    }
    texts_df = stage(assign(deduplicated_df, key_exprs), "toxicity-examples")

    minhashes_df = texts_df.selectExpr(
        "name", "group", "posexplode(sketch) AS (place, least)"
    )
    hash_counts_df = aggregate(
        minhashes_df, ["group", "place", "least"], {"n": "count(*)"}
    ).filter("n > 1")
    consensus_df = aggregate(
        hash_counts_df, ["group", "place"], {"least": "max(struct(n, least)).least"}
    )
    matches_df = build_lookup(consensus_df).join_to(
        minhashes_df, ["group", "place", "least"], "semi"
    )
    members_df = aggregate(matches_df, ["group", "name"], {"n": "count(*)"})
    members_df = checkpoint(members_df.filter(f"2 * n > {_SKETCH_SIZE}"))
    representatives_df = aggregate(
        members_df, ["group"], {"name": "max(struct(n, name)).name"}
    )
    duplicates = build_lookup(
        members_df.select("name").exceptAll(representatives_df.select("name"))
    )
    return duplicates.join_to(texts_df, ["name"], "anti").select("text", "label")


def _learn_lexicon(examples_df: DataFrame) -> Lexicon:
    """Build a lexicon of toxic terms, plus their extensions that recur in clean documents."""
    schema = "term BIGINT, stem BIGINT, toxic BIGINT, clean BIGINT"
    partial_counts_df = map_batches(
        examples_df, lambda batches: map(_count_terms, batches), schema, 4 << 20
    )
    sum_exprs = {"toxic": "sum(toxic)", "clean": "sum(clean)"}
    counts_df = stage(
        aggregate(partial_counts_df, ["term", "stem"], sum_exprs), "toxicity-terms"
    )
    toxic_share = (
        counts_df.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 0.5
    )
    prior = literal(PRIOR_DOCUMENTS)
    log_odds = F.expr(
        f"ln((toxic / {literal(toxic_share)} + {prior}) / (clean / {literal(1 - toxic_share)} + {prior}))"
    )
    toxic_terms_df = counts_df.filter((F.col("toxic") > 1) & (log_odds > DRIFT / 2))
    extensions_df = build_lookup(toxic_terms_df.selectExpr("term AS stem")).join_to(
        counts_df, ["stem"], "semi"
    )
    lexicon_df = toxic_terms_df.unionByName(extensions_df.filter("clean > 1")).select(
        "term", "toxic", "clean"
    )
    return Lexicon(build_lookup(lexicon_df.distinct()), toxic_share)


def fit_toxicity(
    docs_df: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents from ``labels`` (``doc_id``, ``toxic``).

    The lexicon includes every term indicative of toxicity, and the model is calibrated on
    leave-one-out scores of the training examples. Null labels, conflicting labels and labels with
    no matching document are ignored. If a class is missing, this is logged and the model scores
    every text with the smoothed fraction of toxic labels, which is 0.1 when there are no labels.
    """
    examples_df = select_training_texts(docs_df, labels, max_examples)
    lexicon = _learn_lexicon(examples_df)
    segmented_df = stage(
        lexicon.segment(examples_df, "label INT"), "toxicity-calibration"
    )
    stat_exprs = (
        "n_words",
        "size(segments)",
        "aggregate(segments.score, 0D, (a, b) -> a + b)",
    )
    smoothed_sums = (f"1 + coalesce(sum({expr}), 0)" for expr in stat_exprs)
    n_words, n_segments, total_score = (
        segmented_df.filter("label = 0").selectExpr(*smoothed_sums).first()
    )
    null_dist = Gumbel(n_segments / n_words, n_segments / total_score)

    calibration_table = (
        segmented_df.selectExpr(null_dist.evidence, "label")
        .limit(max_examples)
        .toArrow()
    )
    evidence, is_toxic = (column.to_numpy() for column in calibration_table.columns)
    if has_both_classes(is_toxic, "toxic"):
        (slope,), intercept = fit_logistic(evidence[:, None], is_toxic, ridge=0.1)
        if slope > 0:
            return ToxicityModel(lexicon, null_dist, float(slope), intercept)
    prior_odds = (is_toxic.sum() + 0.1) / ((1 - is_toxic).sum() + 0.9)
    return ToxicityModel(lexicon, null_dist, 0.0, math.log(prior_odds))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the toxicity probability) and the significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``p_value``:
    the probability that a clean text of the same length has a passage scoring at least as high.
    Scores depend only on the text.

    The output has one row per input row, including duplicate rows and null ids, and is empty for
    empty input. A null or empty text gets no passages and the minimum score. Segments are merged
    only if that improves the score. Texts are never truncated, and extra columns are ignored
    regardless of their names.
    """
    null_dist = model.chance
    segmented_df = model.lexicon.segment(select_texts(docs_df), "doc_id BIGINT")
    log_odds = (
        f"{literal(model.slope)} * {null_dist.evidence} + {literal(model.intercept)}"
    )
    p_value = f"-expm1(-exp(-{null_dist.surprise('s.score')}))"
    passage = f"struct(s.start AS start, s.end AS end, s.score AS score, {p_value} AS p_value)"
    is_significant = f"p -> p.p_value <= {literal(significance)}"
    output_exprs = {
        "score": f"1 / (1 + exp(-({log_odds})))",
        "passages": f"filter(transform(segments, s -> {passage}), {is_significant})",
    }
    return assign(segmented_df, output_exprs).select("doc_id", *output_exprs)
