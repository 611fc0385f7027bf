"""Small sample corpora. All texts, labels and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "kept",
        "key",
        "whole",
        "fingerprint",
        "_fingerprint",
        "_salt",
        "shard",
    ),
    *(
        "block",
        "row",
        "words",
        "n_words",
        "held_out",
        "spans",
        "prompt",
        "host",
        "stratum",
        "ids",
    ),
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo di pu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    words = ("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zig"], ["zag"]])
    return " ".join(words)


# Nulls, blanks, non-ASCII text, a very long text and word, duplicate rows and IDs, and extreme IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "Été à\u00a0Zürich\u2003— 中文 文本 😀 \x00 İstanbul ẞ <|endoftext|> it's"),
    (904, generate_text(904, 30_000)),
    (905, "z" * 5_000),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 40)),
    (None, generate_text(906, 40)),
    (None, generate_text(908, 40)),
    (None, None),
    (-(2**63), "first"),
    (2**63 - 2, "last"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of null-padded (doc_id, text, lang, source) plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    docs_df = frame(spark, DOCUMENT_SCHEMA, rows_with_length).coalesce(2)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def make_labels_df(
    spark: SparkSession, column: str, rows: Iterable[tuple]
) -> DataFrame:
    return frame(spark, f"doc_id BIGINT, {column} INT", rows).selectExpr(
        "*", "'extra' AS text"
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return split_on_whitespace((text or "").encode().lower().decode())
