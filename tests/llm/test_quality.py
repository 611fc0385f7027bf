from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from urllib.parse import urlsplit

import pytest

from railtidy.llm import queries
from railtidy.llm.quality_classifier import add_site_priors, classify_quality
from railtidy.llm.quality_rules import (
    apply_quality_rules,
    binomial_tail,
    certify_slack,
    compute_text_metrics,
    propose_cutoffs,
)
from railtidy.sources.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, frame, read_rows, collect_rows


def test_classifier_on_held_out_labels(spark, tables):
    docs_df, labels_df = (
        read_table(spark, tables, name) for name in ("documents", "labels")
    )
    classified_df = classify_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0"), "source", "lang"
    )
    holdout_rows = collect_rows(
        classified_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").select(
            "quality", "kept"
        )
    )
    confusion_matrix = Counter(holdout_rows)
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_site_priors_shrink_sparse_sites_and_decide_borderline_documents(spark):
    site_counts = {
        ("good", "a"): (57, 3),
        ("good", "b"): (56, 4),
        ("good", "spam"): (6, 24),
        ("good", "new"): (0, 0),
        ("bad", "a"): (3, 57),
        ("bad", "b"): (5, 55),
        ("bad", "new"): (0, 0),
        ("tiny", "a"): (0, 1),
        ("unseen", "a"): (0, 0),
        (None, "a"): (0, 0),
    }
    rows = [
        (*site, log_odds)
        for site, (n_good, n_bad) in site_counts.items()
        for log_odds in [9.0] * n_good + [-9.0] * n_bad + [0.0]
    ]
    log_odds_df = frame(spark, "host STRING, path STRING, log_odds DOUBLE", rows)
    scored_rows = add_site_priors(log_odds_df).collect()
    borderline = {
        (row.host, row.path): row.score for row in scored_rows if row.log_odds == 0
    }
    assert borderline["unseen", "a"] == borderline[None, "a"] == pytest.approx(0.5)
    assert (
        borderline["bad", "a"]
        < borderline["bad", "new"]
        < borderline["tiny", "a"]
        < 0.5
    )
    assert (
        borderline["good", "spam"]
        < 0.5
        < borderline["good", "new"]
        < borderline["good", "a"]
    )
    assert all(
        (row.score > 0.5) == (row.log_odds > 0) for row in scored_rows if row.log_odds
    )


def test_classifier_handles_edge_cases_and_missing_labels(spark, caplog):
    good_rows = [
        (n, generate_text(n, 20 + 9 * n), "en", f"site{n % 3}") for n in range(30)
    ]
    bad_rows = [(n, "", None, "site0") for n in range(30, 40)]
    docs_df = make_documents_df(spark, [*good_rows, *bad_rows, *EDGE_CASE_ROWS])
    invalid_labels = [(None, 1), (904, None)]
    labels_df = make_labels_df(
        spark, "quality", [(n, int(n < 30)) for n in range(40)] + invalid_labels
    )
    classified_df = classify_quality(docs_df, labels_df, "source", "lang")
    prediction_counts = Counter(collect_rows(classified_df.select("doc_id", "kept")))
    assert prediction_counts.total() == docs_df.count()
    assert prediction_counts[906, True] == 3 and prediction_counts[None, True] == 2
    assert (
        prediction_counts[900, False]
        == prediction_counts[901, False]
        == prediction_counts[None, False]
        == 1
    )
    unlabelled_df = classify_quality(docs_df, labels_df.limit(0), "source", "lang")
    assert set(collect_rows(unlabelled_df.select("kept", "text_score"))) == {
        (True, 0.5)
    }
    assert "lack quality labels" in caplog.text
    assert (
        classify_quality(
            make_documents_df(spark, []), labels_df, "source", "lang"
        ).collect()
        == []
    )
    unmatched_labels_df = make_labels_df(
        spark, "quality", [(-n, n % 2) for n in range(1, 3000)]
    )
    capped_result_df = classify_quality(
        docs_df, labels_df.union(unmatched_labels_df), "source", "lang", max_examples=40
    )
    assert_same_rows(capped_result_df, classified_df)


def reference_prior_strength(groups_by_parent):
    """Estimate prior strength by the method of moments from each parent's (total, good) group counts."""
    excess_variance = max_excess_variance = 0
    for groups in groups_by_parent:
        total, good_total = map(sum, zip(*groups))
        for n, n_good in groups:
            sampling_variance = (
                good_total / total * (1 - good_total / total) * (1 - n / total)
            )
            excess_variance += (
                n * (n_good / n - good_total / total) ** 2 - sampling_variance
            )
            max_excess_variance += (n - 1) * sampling_variance
    return (
        min(max(max_excess_variance / excess_variance - 1, 1), 1e6)
        if max_excess_variance and excess_variance > 0
        else 1e6
    )


def reference_posteriors(rows):
    """Yield the leave-one-out prior and the posterior score for each (host, path, text score) row."""

    def clipped_odds(probability):
        return min(max(probability, 0.01), 0.99) / (
            1 - min(max(probability, 0.01), 0.99)
        )

    def smoothed_mean(scores, parent_mean, strength):
        return (sum(scores) + strength * parent_mean) / (len(scores) + strength)

    site_scores = defaultdict(lambda: defaultdict(list))
    global_mean = sum(r[2] for r in rows) / len(rows)
    for host, path, score in filter(lambda row: row[0], rows):
        site_scores[host][path].append(score)
    stats_by_host = [
        [(len(scores), sum(scores)) for scores in paths.values()]
        for paths in site_scores.values()
    ]
    host_strength = reference_prior_strength(
        [[tuple(map(sum, zip(*paths))) for paths in stats_by_host]]
    )
    path_strength = reference_prior_strength(stats_by_host)
    for i, (host, path, score) in enumerate(rows):
        same_host_rows = [row for row in rows[:i] + rows[i + 1 :] if row[0] == host]
        prior = smoothed_mean(
            [s for _, p, s in same_host_rows if p != path], global_mean, host_strength
        )
        prior = smoothed_mean(
            [s for _, p, s in same_host_rows if p == path], prior, path_strength
        )
        yield prior, score * clipped_odds(prior) / (
            score * clipped_odds(prior) + (1 - score) * clipped_odds(global_mean)
        )


def assert_posteriors_match_reference(scored_rows):
    expected = reference_posteriors(
        [(row.host, row.path, row.text_score) for row in scored_rows]
    )
    assert [(row.prior, row.score) for row in scored_rows] == list(
        map(pytest.approx, expected)
    )


def test_posteriors_match_reference_hierarchical_model(spark):
    rng = random.Random(2)
    sites = [(rng.randrange(7), rng.randrange(4)) for _ in range(400)] + [(9, 0)]
    rows = [
        (f"h{host}", f"/{path}", rng.gauss(2 * host - 4 * path, 6))
        for host, path in sites
    ]
    log_odds_df = frame(spark, "host STRING, path STRING, log_odds DOUBLE", rows)
    scored_rows = add_site_priors(log_odds_df).collect()
    assert_posteriors_match_reference(scored_rows)
    assert sum((row.score > 0.5) != (row.log_odds > 0) for row in scored_rows) > 10


def test_page_quality_groups_by_url_host_and_first_path_segment(spark, tables):
    urls = {
        row["page_id"]: urlsplit(row["url"])
        for row in read_rows(tables, "pages").to_pylist()
    }
    scored_rows = queries.page_quality(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in scored_rows],
        [
            (page_id, url.hostname, f"/{url.path.split('/')[1]}")
            for page_id, url in urls.items()
        ],
    )
    assert_posteriors_match_reference(scored_rows)
    assert (
        0.7 * len(scored_rows) < sum(row.kept for row in scored_rows) < len(scored_rows)
    )


def test_site_aware_quality_query_agrees_with_labels(spark, tiny_tables):
    kept_by_id = dict(
        collect_rows(
            queries.site_aware_quality(spark, tiny_tables).select("doc_id", "kept")
        )
    )
    labels = read_rows(tiny_tables, "labels").to_pylist()
    assert len(kept_by_id) == len(read_rows(tiny_tables, "documents"))
    assert sum(kept_by_id[row["doc_id"]] != row["quality"] for row in labels) <= 2


def reference_base_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_rule_counts_match_reference(spark, tiny_tables):
    result_df = queries.risk_controlled_rules(spark, tiny_tables)
    docs = read_rows(tiny_tables, "documents").to_pylist()
    assert_same_rows(
        result_df.drop("kept"),
        [(d["doc_id"], *reference_base_counts(d["text"])) for d in docs],
    )


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    def generate_noisy_text(seed):
        return generate_text(seed, 30).replace(" ", "$$$ ")

    large_stratum = [
        (1000 + n, (generate_text(n, 30), generate_noisy_text(n))[n % 6 == 0], None)
        for n in range(240)
    ]
    small_stratum = [
        (2000, generate_text(1, 30), "xx"),
        (2001, generate_noisy_text(2), "xx"),
        (2002, generate_text(3, 30), "xx"),
    ]
    repetitive_rows = [(1, "a " * 12), (2, "a b c d e f\n\n \na b c d e f\n \nx")]
    repetitive_rows.append((3, "a b c d e " * 2 + generate_text(3, 40)))
    rows = [
        *large_stratum,
        *small_stratum,
        *repetitive_rows,
        *((*row, "xx") for row in EDGE_CASE_ROWS),
    ]
    labels_df = make_labels_df(
        spark,
        "quality",
        [(n, int("$" not in text)) for n, text, _ in large_stratum + small_stratum],
    )
    result_df = apply_quality_rules(make_documents_df(spark, rows), labels_df, "lang")
    rejected_ids = {doc_id for doc_id, text, _ in large_stratum if "$" in text}
    expected = [
        (
            doc_id,
            *reference_base_counts(text),
            not reference_base_counts(text)[-1] and doc_id not in rejected_ids,
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(result_df, expected)
    assert (
        apply_quality_rules(
            make_documents_df(spark, []), labels_df.limit(0), "lang"
        ).collect()
        == []
    )


def exact_binomial_cdf(k, n, rate=Fraction(1, 20)):
    return float(
        sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    )


def reference_measures(text):
    n_words, n_chars, n_symbols, n_dup_lines, *_ = reference_base_counts(text)
    return {
        "symbols": n_symbols / n_chars,
        "capitals": sum(map(str.isupper, text)) / n_chars,
        "punctuation": sum(char in string.punctuation for char in text) / n_chars,
        "word_length": n_chars / n_words,
        "duplicate_lines": n_dup_lines
        / sum(bool(split_on_whitespace(line)) for line in text.split("\n")),
    }


def brute_force_cutoffs(examples):
    """Search for cutoffs in every gap between the grid steps of the (metrics, label) examples."""
    for rule in examples[0][0]:
        steps = [
            (math.ceil(8 * math.log2(m[rule])), label)
            for m, label in examples
            if m[rule]
        ]
        best_gain, best_midpoint = 0, 0
        for upper_step in {step for step, _ in steps}:
            lower_step = max(
                (step for step, _ in steps if step < upper_step), default=upper_step - 1
            )
            gain = sum(
                -20 if label else 1 for step, label in steps if step >= upper_step
            )
            best_gain, best_midpoint = max(
                (best_gain, best_midpoint), (gain, (upper_step - 1 + lower_step) / 2)
            )
        if best_gain > 0:
            yield rule, 2 ** (best_midpoint / 8)


def test_cutoffs_and_kept_documents_match_reference(spark, tables):
    labels_df = read_table(spark, tables, "labels")
    labels_df = labels_df.selectExpr(
        "doc_id", "quality AS label", "pmod(xxhash64(doc_id), 3) = 0 AS tunes"
    )
    docs = {d["doc_id"]: d for d in read_rows(tables, "documents").to_pylist()}
    texts = {doc_id: doc["text"] for doc_id, doc in docs.items()}
    candidate_metrics = {
        n: reference_measures(text)
        for n, text in texts.items()
        if not reference_base_counts(text)[-1]
    }
    labelled_rows = [
        row for row in collect_rows(labels_df) if row[0] in candidate_metrics
    ]
    cutoffs = dict(
        brute_force_cutoffs(
            [
                (candidate_metrics[n], label)
                for n, label, is_tuning in labelled_rows
                if is_tuning
            ]
        )
    )
    metrics_df = compute_text_metrics(
        read_table(spark, tables, "documents"), "lang"
    ).join(labels_df, "doc_id")
    assert (
        propose_cutoffs(metrics_df.filter("tunes AND NOT base_failed"), 20) == cutoffs
    )

    def passes_cutoffs(doc_id, slack):
        return all(
            candidate_metrics[doc_id][rule] <= cutoffs[rule] * 2 ** (slack / 8)
            for rule in cutoffs
        )

    holdouts = defaultdict(list)
    slack_by_lang = defaultdict(lambda: math.inf)
    for doc_id in (
        doc_id for doc_id, label, is_tuning in labelled_rows if label and not is_tuning
    ):
        holdouts[docs[doc_id]["lang"]].append(doc_id)
    for (lang, good_ids), slack in product(holdouts.items(), range(48, -1, -1)):
        if exact_binomial_cdf(
            sum(not passes_cutoffs(n, slack) for n in good_ids), len(good_ids)
        ) <= 0.05 / len(holdouts):
            slack_by_lang[lang] = slack
    expected_ids = {
        doc_id
        for doc_id in candidate_metrics
        if passes_cutoffs(doc_id, slack_by_lang[docs[doc_id]["lang"]])
    }
    result_df = queries.risk_controlled_rules(spark, tables)
    assert (
        {row.doc_id for row in result_df.collect() if row.kept}
        == expected_ids
        < candidate_metrics.keys()
    )


def test_metric_equal_to_cutoff_passes(spark):
    def make_text_with_capitals(count):
        letters = "".join(random.Random(1).choices(string.ascii_lowercase, k=64))
        return " ".join(re.findall("....", letters[:count].upper() + letters[count:]))

    # The ratios 8/64 and 33/64 map to grid steps -24 and -7, so the cutoff is step -16 (0.25).
    rows = [(n, make_text_with_capitals(8 if n % 6 else 33)) for n in range(240)]
    labels_df = make_labels_df(
        spark, "quality", [(n, int(n % 6 > 0)) for n in range(240)]
    )
    docs_df = make_documents_df(
        spark,
        [*rows, (-16, make_text_with_capitals(16)), (-17, make_text_with_capitals(17))],
    )
    result_df = apply_quality_rules(docs_df, labels_df, "lang").filter("doc_id < 0")
    assert_same_rows(result_df.select("doc_id", "kept"), [(-16, True), (-17, False)])


def test_binomial_tails_are_exact(spark):
    cases = [(0, 1), (0, 59), (1, 100), (7, 200), (140, 3000), (20, 20)]
    tails_df = frame(spark, "k BIGINT, n BIGINT", cases).selectExpr(
        binomial_tail("k", "n", 0.05)
    )
    assert [tail for (tail,) in tails_df.collect()] == pytest.approx(
        [exact_binomial_cdf(*c) for c in cases]
    )


def test_binomial_tails_are_accurate_for_large_holdouts(spark):
    # With p = 0.5 and odd n, the CDF at n // 2 is exactly 0.5 by symmetry.
    median_cases = [(n // 2, n) for n in (301, 1001, 1_000_000_001)]
    cases_df = frame(spark, "k BIGINT, n BIGINT", [*median_cases, (1900, 4000)])
    expected_lower_tail = sum(math.comb(4000, k) for k in range(1901)) / 2**4000
    actual = [
        tail for (tail,) in cases_df.selectExpr(binomial_tail("k", "n", 0.5)).collect()
    ]
    assert actual[:2] + actual[3:] == pytest.approx(
        [0.5, 0.5, expected_lower_tail], rel=1e-9
    )
    assert actual[2] == pytest.approx(0.5, rel=1e-5)


def test_certifies_minimum_slack_under_bonferroni_correction(spark):
    required_slack = {
        "loose": [0] * 190 + [3] * 7 + [9] * 3,
        "clean": [0] * 80,
        "too few": [0] * 79,
    }
    rows = [
        (stratum, slack)
        for stratum in required_slack
        for slack in required_slack[stratum]
    ]
    holdout_df = frame(spark, "stratum STRING, needs BIGINT", rows)
    assert exact_binomial_cdf(0, 80) < 0.05 / 3 < exact_binomial_cdf(0, 79) < 0.05
    assert_same_rows(
        certify_slack(holdout_df, 0.05, 0.95),
        [
            ("loose", 3, exact_binomial_cdf(3, 200)),
            ("clean", 0, exact_binomial_cdf(0, 80)),
        ],
    )
    capped_slack_df = certify_slack(holdout_df, 0.05, 0.95, max_slack=2)
    assert_same_rows(capped_slack_df, [("clean", 0, exact_binomial_cdf(0, 80))])
