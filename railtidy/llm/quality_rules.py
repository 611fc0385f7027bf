"""Rule-based quality filtering with a bounded false rejection rate, in pure Spark SQL.

Implements "Learn then Test" (Angelopoulos et al., 2021). A third of the labelled documents are used
to tune a cutoff for each rule, and the rest form a holdout set. In each stratum, progressively
relaxed cutoffs are tested against the null hypothesis that they reject too many good documents.
The p-values are exact binomial tail probabilities. The steps are nested, so fixed-sequence testing
needs no correction across them, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, quoted
from railtidy.llm.corpus import clean_labels, build_lookup, select_texts
from railtidy.operators.frames import aggregate, explode_rows, assign, project
from railtidy.operators.lookup import hint_shuffle_join
from railtidy.sources.scratch import checkpoint, stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# SQL expression for each rule's metric. Higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "punctuation": "n_punctuation / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
}

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NOT_BLANK = r"r'[^ \x09-\x0D]'"

# Normalizes whitespace so that each word is preceded by exactly one space.
_NORMALIZED_TEXT_EXPR = (
    r"rtrim(regexp_replace(' ' || text, r'[ \x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
)

# Metrics and slack are quantized to a log-scale grid with this many steps per doubling.
_STEPS_PER_DOUBLING = 8
MAX_SLACK = 6 * _STEPS_PER_DOUBLING


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_repeated_words() -> str:
    """Return SQL that counts the words of ``spaced`` covered by a repeated n-gram.

    Sorting the n-grams makes duplicates adjacent.
    """
    ngram_pattern = f"(?:[^ ]++ ){{{WINDOW_WORDS - 1}}}[^ ]++"
    ngrams = f"regexp_extract_all(spaced, ' (?=({ngram_pattern}))', 1)"
    sorted_ngrams = (
        "sort_array(transform(windows, (w, i) -> named_struct('w', w, 'i', i)))"
    )
    duplicates = "filter(ordered, (o, k) -> o.w = get(ordered, k - 1).w OR o.w = get(ordered, k + 1).w)"
    gaps = f"transform(places, (place, k) -> least(get(places, k + 1) - place, {WINDOW_WORDS}))"
    n_covered = _let(
        "places",
        f"sort_array({duplicates}.i)",
        f"aggregate({gaps}, 0L, (a, b) -> a + b)",
    )
    all_unique = "size(array_distinct(windows)) = size(windows)"
    return _let(
        "windows",
        ngrams,
        f"if({all_unique}, 0L, {_let('ordered', sorted_ngrams, n_covered)})",
    )


def compute_text_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``."""
    counts = {
        "n_words": "octet_length(spaced) - octet_length(letters)",
        "word_chars": "length(letters)",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_punctuation": r"regexp_count(text, r'\p{Punct}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
    }
    row = f"struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in counts.items())})"
    row = _let(
        "lines", rf"filter(split(text, '\n'), line -> line RLIKE {_NOT_BLANK})", row
    )
    row = _let(
        "spaced", _NORMALIZED_TEXT_EXPR, _let("letters", "replace(spaced, ' ')", row)
    )
    # Wrap the stratum in a struct to make it a null-safe join key.
    texts = select_texts(docs, stratum=f"struct(string({quoted(stratum)}) AS name)")
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    metrics = texts.selectExpr("doc_id", "stratum", f"inline(array({row}))")
    return assign(metrics, {"base_failed": base_failed})


def _grid_step(value: str) -> str:
    """Return SQL for the first grid step at or above ``value``, or null if it is 0."""
    return f"ceil({_STEPS_PER_DOUBLING} * log2({value}))"


def propose_cutoffs(tuning: DataFrame, rejection_cost: float) -> dict[str, float]:
    """Return the best cutoff for each rule with positive gain, given metrics with a ``label``.

    Each bad document above the cutoff adds 1 to the gain, and each good one subtracts
    ``rejection_cost``. The cutoff is the midpoint of the gap between accepted and rejected values.
    """
    steps = (
        {"rule": literal(rule), "step": _grid_step(sql)} for rule, sql in RULES.items()
    )
    gains = {"gain": f"sum(if(label = 0, 1, -{literal(float(rejection_cost))}))"}
    rule_steps = explode_rows(tuning, steps, keep=["label"]).filter("step IS NOT NULL")
    window = "OVER (PARTITION BY rule ORDER BY step DESC)"
    candidates = aggregate(rule_steps, ["rule", "step"], gains).selectExpr(
        "rule",
        f"sum(gain) {window} AS gain",
        f"(step - 1 + coalesce(lead(step) {window}, step - 1)) / 2 AS middle",
    )
    best = aggregate(
        candidates.filter("gain > 0"), ["rule"], {"best": "max(struct(gain, middle))"}
    )
    return {
        rule: 2 ** (best.middle / _STEPS_PER_DOUBLING) for rule, best in best.collect()
    }


def _log_factorial(n: str) -> str:
    """Return SQL for ln(n!). Above 20, three terms of Stirling's series are accurate to 1e-12."""
    series = f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    stirling = f"({n} + 0.5D) * ln({n}) - {n} + ln(2 * pi()) / 2 + {series}"
    return f"if({n} <= 20, ln(factorial(int({n}))), {stirling})"


def binomial_tail(k: str, n: str, rate: float) -> str:
    """Return SQL for the exact probability of at most ``k`` successes in ``n`` trials.

    Terms are summed in log space. Those more than twelve standard deviations below both ``k`` and
    the mean are negligible at double precision, so a lower tail needs only O(sqrt(n)) memory.
    """
    mean = f"{n} * {literal(rate)}"
    lower_bound = f"greatest(floor(least({k}, {mean}) - 12 * sqrt({mean})), 0)"
    log_choose = " - ".join(map(_log_factorial, (n, "lowest", f"({n} - lowest)")))
    first_term = f"{log_choose} + lowest * ln({literal(rate)}) + ({n} - lowest) * log1p(-{literal(rate)})"
    term = f"(s.term + ln(({n} - i + 1) / i) + ln({literal(rate / (1 - rate))}))"
    total = f"greatest(s.total, {term}) + log1p(exp(-abs(s.total - {term})))"
    tail = (
        f"aggregate(slice(sequence(lowest, {k}), 2, int({k} - lowest)), "
        f"named_struct('term', {first_term}, 'total', {first_term}), "
        f"(s, i) -> named_struct('term', {term}, 'total', {total}), s -> exp(s.total))"
    )
    return _let("lowest", lower_bound, tail)


def certify_slack(
    holdout: DataFrame,
    max_false_rejection: float,
    confidence: float,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Return the smallest ``slack`` that passes the test in each ``stratum``, with its ``p_value``.

    ``holdout`` has one row per good document, where ``needs`` is the slack it requires to be kept.
    Strata in which no slack up to ``max_slack`` passes the test are omitted.
    """
    clipped = assign(holdout, {"needs": f"least(needs, {max_slack + 1})"})
    histogram = checkpoint(aggregate(clipped, ["stratum", "needs"], {"n": "count(*)"}))
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    candidates = aggregate(
        histogram.selectExpr("*", f"explode(sequence(0, {max_slack})) AS slack"),
        ["stratum", "slack"],
        {"n": "sum(n)", "rejected": "sum(if(needs > slack, n, 0))"},
    ).filter(f"rejected < n * {literal(max_false_rejection)}")
    tested = assign(
        candidates, {"p_value": binomial_tail("rejected", "n", max_false_rejection)}
    )
    significant = tested.filter(f"p_value <= {literal(alpha)}")
    return aggregate(
        significant, ["stratum"], {"slack": "min(slack)", "p_value": "max(p_value)"}
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rejection_cost: float = 20.0,
    max_slack: int = MAX_SLACK,
) -> DataFrame:
    """Apply the rules and return ``doc_id``, the ``BASE_COUNTS``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than ten words, or if over 20% of its words are
    in repeated 5-grams. Other documents are kept unless they exceed a cutoff for their ``stratum``.
    With probability ``confidence``, the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously. A stratum with too few good
    ``labels`` (``doc_id``, ``quality`` 0 or 1) to certify this gets no cutoffs; about 100 are
    needed. The guarantee assumes that labelled documents are sampled independently. Cutoffs are
    relaxed by at most ``max_slack`` steps, doubling every eight steps; a stratum that needs more
    gets no cutoffs.

    Returns one row per input row, including duplicate rows and null ids; empty input gives empty
    output. Null or empty text has no words and fails the base rules. Null is treated as its own
    stratum, and a metric equal to its cutoff passes. Texts are never truncated, and extra columns
    are ignored regardless of their names.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
        )
    metrics = stage(compute_text_metrics(docs, stratum), "rule-measures")
    labelled = metrics.filter("NOT base_failed").join(
        hint_shuffle_join(clean_labels(labels, "quality")), "doc_id"
    )
    is_tuning = "pmod(xxhash64(doc_id), 3) = 0"
    cutoffs = propose_cutoffs(labelled.filter(is_tuning), rejection_cost)
    excess_steps = (
        _grid_step(f"{RULES[rule]} / {literal(cutoff)}")
        for rule, cutoff in cutoffs.items()
    )
    required_slack = f"array_max(array({', '.join(['0L', *excess_steps])}))"
    holdout = labelled.filter(f"label = 1 AND NOT {is_tuning}")
    stratum_slack = certify_slack(
        project(holdout, ["stratum"], {"needs": required_slack}),
        max_false_rejection,
        confidence,
        max_slack,
    )
    is_kept = f"NOT base_failed AND coalesce({required_slack} <= slack, true)"
    joined = build_lookup(stratum_slack).join_to(metrics, ["stratum"])
    return project(joined, ["doc_id", *BASE_COUNTS, "base_failed"], {"kept": is_kept})
