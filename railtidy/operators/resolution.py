"""Entity resolution for names: match keys, similar pairs, clustering and canonical names.

The input table is scanned twice, once to count its spellings and once to rewrite them. All steps
in between operate on distinct spellings, so a very frequent name does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from railtidy.functions.sql import literal, literal_list, quoted
from railtidy.functions.text import KeyRules, match_key, normalize_label
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    project,
    unpivot_columns,
)
from railtidy.operators.graph import connected_components
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.operators.similarity import find_linking_pairs
from railtidy.sources.scratch import checkpoint

# Heuristic for label columns: short values, few digits, and low cardinality but not constant.
LABEL_CRITERIA = (
    "avg_len < 50 AND digit_ratio < 0.05 AND unique_ratio < 0.1 AND n_distinct >= 5"
)

_NON_DIGIT_PATTERN = r"\P{Nd}+"


def count_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``spelling`` and ``n_cells`` for each value, including null."""
    if not columns:
        placeholder_exprs = {
            "column_name": "''",
            "spelling": "string(NULL)",
            "n_cells": "0L",
        }
        return project(df.limit(0), [], placeholder_exprs)
    counts = aggregate(
        unpivot_columns(df, columns), ["column_name", "value"], {"n_cells": "count(*)"}
    )
    return counts.withColumnRenamed("value", "spelling")


def _find_candidate_label_columns(df: DataFrame, keywords: Sequence[str]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType)
        and any(keyword in field.name.lower() for keyword in keywords)
    ]


def _profile_columns(spellings: DataFrame) -> DataFrame:
    char_count = "sum(length(spelling) * n_cells)"
    digit_count = f"sum(length(regexp_replace(spelling, {literal(_NON_DIGIT_PATTERN)}, '')) * n_cells)"
    agg_exprs = {
        "avg_len": f"try_divide({char_count}, sum(n_cells) FILTER (WHERE spelling IS NOT NULL))",
        "digit_ratio": f"{digit_count} / greatest({char_count}, 1)",
        "unique_ratio": "count(spelling) / sum(n_cells)",
        "n_distinct": "count(spelling)",
    }
    profile = aggregate(spellings, ["column_name"], agg_exprs).filter("n_distinct > 0")
    return assign(profile, {"selected": LABEL_CRITERIA})


def detect_label_columns(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Profile non-empty string columns whose name contains a keyword and flag the label columns."""
    return _profile_columns(
        count_spellings(df, _find_candidate_label_columns(df, keywords))
    )


def build_match_keys(spellings: DataFrame, rules: KeyRules) -> DataFrame:
    """Return each distinct ``spelling`` with its ``match_key``, which is null for placeholders."""
    distinct = spellings.filter("spelling IS NOT NULL").select("spelling").distinct()
    return assign_without_pushdown(distinct, "match_key", match_key("spelling", rules))


def build_vocabulary(spellings: DataFrame, rules: KeyRules) -> DataFrame:
    """Return each ``match_key`` with ``freq``, its total cell count across all columns."""
    keyed = assign_without_pushdown(
        spellings, "match_key", match_key("spelling", rules)
    )
    return aggregate(
        keyed.filter("match_key IS NOT NULL"), ["match_key"], {"freq": "sum(n_cells)"}
    )


def cluster_keys(vocabulary: DataFrame, threshold: int) -> DataFrame:
    """Add ``component``, the ID of each key's connected component in the similarity graph."""
    vocabulary = checkpoint(vocabulary)
    pairs = find_linking_pairs(vocabulary, threshold)
    return checkpoint(connected_components(vocabulary, pairs, "match_key"))


def select_canonical_keys(members: DataFrame) -> DataFrame:
    """Add each cluster's ``n_keys`` and ``canonical``, its most frequent key (smallest on ties)."""
    agg_exprs = {
        "cluster": "min(match_key)",
        "canonical": "min(struct(-freq, match_key)).match_key",
        "n_keys": "count(*)",
    }
    # The component ID is its smallest key. Joining on that aggregate instead of the grouping column
    # gives the join its own shuffle, so adaptive query execution can split a skewed cluster.
    canonical_keys = aggregate(members, ["component"], agg_exprs).selectExpr(
        "cluster AS component", "canonical", "n_keys"
    )
    return members.join(hint_shuffle_join(canonical_keys), "component")


def build_canonical_mapping(
    spellings: DataFrame, members: DataFrame, rules: KeyRules
) -> DataFrame:
    """Map each distinct ``spelling`` to its ``canonical`` name, which is null for placeholders."""
    canonical_keys = hint_shuffle_join(select_canonical_keys(members))
    joined = build_match_keys(spellings, rules).join(
        canonical_keys, "match_key", "left"
    )
    return joined.select("spelling", "canonical")


def canonicalize_labels(
    df: DataFrame, columns: Sequence[str], mapping: Lookup
) -> DataFrame:
    """Apply one mapping from :func:`build_canonical_mapping` to the columns, keeping all rows."""
    temp_columns = {column: f"_canonical_{i}" for i, column in enumerate(columns)}
    select_exprs = {
        column: temp_columns.get(column, quoted(column)) for column in df.columns
    }
    return project(mapping.translate(df, temp_columns), [], select_exprs)


def list_merged_variants(mapping: DataFrame) -> DataFrame:
    """List the normalised spellings of each canonical name that has more than one.

    Placeholders form a separate group with a null ``canonical``.
    """
    variants = project(
        mapping,
        ["canonical"],
        {"variant": normalize_label("spelling"), "name": "coalesce(canonical, '')"},
    )
    variants = checkpoint(variants.distinct())
    variant_counts = aggregate(variants, ["name"], {"n_variants": "count(*)"}).filter(
        "n_variants > 1"
    )
    merged_variants = Lookup.of(variant_counts).join_to(variants, ["name"], "inner")
    return merged_variants.selectExpr(
        "variant", "canonical", "variant <=> canonical AS is_canonical", "n_variants"
    )


def cluster_stats(members: DataFrame) -> DataFrame:
    """Return one row of ``n_clusters``, ``n_merged_clusters`` (2+ keys) and ``n_merged_keys``."""
    return aggregate(
        aggregate(members, ["component"], {"n_keys": "count(*)"}),
        [],
        {
            "n_clusters": "count(*)",
            "n_merged_clusters": "count_if(n_keys > 1)",
            "n_merged_keys": "coalesce(sum(n_keys - 1), 0)",
        },
    )


@dataclass
class EntityResolution:
    """Entity resolution over a table's label columns. Each stage is computed on first use."""

    columns: Sequence[str]
    spellings: DataFrame
    rules: KeyRules
    threshold: int

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], rules: KeyRules, threshold: int
    ) -> EntityResolution:
        """Resolve the given columns. Use this for tables too small for automatic detection."""
        return cls(columns, checkpoint(count_spellings(df, columns)), rules, threshold)

    @classmethod
    def of_detected(
        cls, df: DataFrame, keywords: Sequence[str], rules: KeyRules, threshold: int
    ) -> EntityResolution:
        """Resolve the columns that :func:`detect_label_columns` selects."""
        candidates = _find_candidate_label_columns(df, keywords)
        spellings = checkpoint(count_spellings(df, candidates))
        profiles = _profile_columns(spellings).collect()
        selected = {profile.column_name for profile in profiles if profile.selected}
        columns = [column for column in candidates if column in selected]
        label_spellings = spellings.filter(
            f"column_name IN ({literal_list(columns)})" if columns else "false"
        )
        return cls(columns, label_spellings, rules, threshold)

    @cached_property
    def members(self) -> DataFrame:
        """Cluster membership: the ``match_key``, ``freq`` and ``component`` of each key."""
        return cluster_keys(
            build_vocabulary(self.spellings, self.rules), self.threshold
        )

    @cached_property
    def names(self) -> Lookup:
        """Lookup table from each ``spelling`` to its ``canonical`` name."""
        return Lookup.of(
            build_canonical_mapping(self.spellings, self.members, self.rules)
        )

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Replace the spellings in the resolved columns with their canonical names."""
        return canonicalize_labels(df, self.columns, self.names) if self.columns else df

    def rewrite_as_keys(self, df: DataFrame) -> DataFrame:
        """Replace the spellings with their match keys, without fuzzy matching."""
        keys = build_match_keys(self.spellings, self.rules).toDF(
            "spelling", "canonical"
        )
        return canonicalize_labels(df, self.columns, Lookup.of(keys))
