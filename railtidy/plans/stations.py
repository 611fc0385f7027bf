"""Entity resolution for station names, with reports for threshold tuning and merge review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.sql import literal_list
from railtidy.functions.text import similarity_score
from railtidy.operators import resolution, similarity
from railtidy.operators.frames import aggregate, assign, project, union_all
from railtidy.operators.graph import (
    connected_components,
    compute_hop_distances,
    compute_spanning_edges,
)
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.operators.profiling import value_counts
from railtidy.operators.resolution import EntityResolution
from railtidy.schema import STATION_KEYWORDS
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.scratch import checkpoint, resolve_output_dir, store
from railtidy.sources.tables import read_raw_reports, read_table

TIMETABLE_STATION_COLUMNS = ("gare_origine", "gare_destination", "via_station")
SWEEP_THRESHOLDS = (75, 80, 85, 90, 95)


def resolve_stations(df: DataFrame, settings: Settings = DEFAULTS) -> EntityResolution:
    """Detect the station columns of any DataFrame and resolve their spelling variants."""
    return EntityResolution.of_detected(
        df, STATION_KEYWORDS, settings.key_rules, settings.threshold
    )


def summarize_clusters(members: DataFrame, threshold: int, n_columns: int) -> DataFrame:
    """Return a one-row clustering summary that uses the audit report's metric names."""
    return resolution.cluster_stats(members).selectExpr(
        "n_clusters AS stationclusters_total",
        "n_merged_clusters AS stationclusters_with_merge",
        "n_merged_keys AS station_variants_merged",
        f"{threshold} AS station_fuzzy_threshold",
        f"{n_columns} AS station_columns_processed",
    )


def _read_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timetable_legs")


def _build_vocabulary(
    df: DataFrame, columns: Sequence[str], settings: Settings
) -> DataFrame:
    return resolution.build_vocabulary(
        resolution.count_spellings(df, columns), settings.key_rules
    )


def detect_station_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile timetable columns with station-like names and flag those whose values qualify."""
    return resolution.detect_label_columns(
        _read_timetable(spark, data_dir), STATION_KEYWORDS
    )


def station_match_keys(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each station spelling in the timetable with its normalized match key."""
    spellings = resolution.count_spellings(
        _read_timetable(spark, data_dir), TIMETABLE_STATION_COLUMNS
    )
    return resolution.build_match_keys(spellings, settings.key_rules)


def station_vocabulary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the frequency of each match key across the timetable's three station columns."""
    return _build_vocabulary(
        _read_timetable(spark, data_dir), TIMETABLE_STATION_COLUMNS, settings
    )


def similar_station_pairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all pairs of match keys whose similarity score meets the threshold."""
    vocabulary = checkpoint(station_vocabulary(spark, data_dir, settings=settings))
    return similarity.similarity_join(vocabulary, settings.threshold)


def approx_similar_station_pairs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find similar pairs in very large vocabularies. Scores are exact, but pairs may be missed."""
    vocabulary = checkpoint(station_vocabulary(spark, data_dir, settings=settings))
    return similarity.approximate_similarity_join(vocabulary, settings.threshold)


def station_clusters(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each match key with its cluster (connected component) and canonical name."""
    vocabulary = station_vocabulary(spark, data_dir, settings=settings)
    members = resolution.cluster_keys(vocabulary, settings.threshold)
    return resolution.select_canonical_keys(members).selectExpr(
        "match_key", "freq", "component AS cluster_key", "canonical", "n_keys"
    )


def station_cluster_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the timetable's station clusters and merged match keys."""
    vocabulary = station_vocabulary(spark, data_dir, settings=settings)
    members = resolution.cluster_keys(vocabulary, settings.threshold)
    return summarize_clusters(
        members, settings.threshold, len(TIMETABLE_STATION_COLUMNS)
    )


def station_merge_listing(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each canonical name with all the spelling variants merged into it."""
    stations = EntityResolution.of_columns(
        _read_timetable(spark, data_dir),
        TIMETABLE_STATION_COLUMNS,
        settings.key_rules,
        settings.threshold,
    )
    return resolution.list_merged_variants(stations.names.frame)


def station_variant_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the spelling variants of each merged station, as input for the merge chart."""
    merged_variants = station_merge_listing(spark, data_dir, settings=settings)
    return value_counts(merged_variants, "canonical").withColumnRenamed(
        "n_rows", "n_variants"
    )


def resolve_station_names(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replace the timetable's station names with their canonical names.

    Station columns are detected from the data. The merged variants are written to
    ``<output_dir>/station_merges`` for review.
    """
    timetable = _read_timetable(spark, data_dir)
    stations = resolve_stations(timetable, settings)
    output_dir = resolve_output_dir(spark, output_dir, "stations")
    store(
        resolution.list_merged_variants(stations.names.frame),
        f"{output_dir}/station_merges",
    )
    return project(stations.rewrite(timetable), ["leg_id", *TIMETABLE_STATION_COLUMNS])


def sweep_thresholds(vocabulary: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute the pair count, cluster count, largest cluster size and renamed cells per threshold.

    The similarity join runs once, at the lowest threshold, and each pair is stored once, in the
    band of the highest threshold it meets. Each band is reduced to its spanning edges, and only
    those are replicated to the lower thresholds. Node IDs are prefixed with the threshold so that
    all thresholds can be clustered in a single graph.
    """
    vocabulary = checkpoint(vocabulary)
    thresholds_array = f"array({literal_list(sorted(set(thresholds)))})"
    threshold_expr = f"explode({thresholds_array}) AS threshold"
    key_columns = ("key_a", "key_b")

    def build_node_id(key: str, threshold: str = "threshold") -> str:
        return f"concat(lpad({threshold}, 3), {key})"

    band_expr = {
        "band": f"array_max(filter({thresholds_array}, threshold -> threshold <= score))"
    }
    pairs = checkpoint(
        project(
            similarity.similarity_join(vocabulary, min(thresholds)),
            key_columns,
            band_expr,
        )
    )
    spanning_edges = compute_spanning_edges(
        project(pairs, [], {c: build_node_id(c, "band") for c in key_columns})
    )
    replicated_edges = spanning_edges.selectExpr("*", threshold_expr).filter(
        "threshold <= int(left(key_a, 3))"
    )
    edges = project(
        replicated_edges,
        [],
        {c: build_node_id(f"substring({c}, 4)") for c in key_columns},
    )
    nodes = assign(
        vocabulary.selectExpr("*", threshold_expr), {"node": build_node_id("match_key")}
    )
    clusters = aggregate(
        connected_components(nodes, edges, "node"),
        ["threshold", "component"],
        {"n_keys": "count(*)", "renamed": "sum(freq) - max(freq)"},
    )
    band_counts = aggregate(pairs, ["band"], {"n_pairs": "count(*)"}).selectExpr(
        "*", threshold_expr
    )
    zero_counts = ("0L AS n_keys", "0L AS renamed")
    partial_counts = union_all(
        [
            clusters.selectExpr("threshold", "0L AS n_pairs", "n_keys", "renamed"),
            band_counts.filter("threshold <= band").selectExpr(
                "threshold", "n_pairs", *zero_counts
            ),
            pairs.sparkSession.range(1).selectExpr(
                threshold_expr, "0L AS n_pairs", *zero_counts
            ),
        ]
    )
    agg_exprs = {
        "n_pairs": "sum(n_pairs)",
        "n_clusters": "count_if(n_keys > 0)",
        "largest_cluster": "max(n_keys)",
        "cells_renamed": "sum(renamed)",
    }
    return aggregate(partial_counts, ["threshold"], agg_exprs)


def station_threshold_sweep(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the timetable's station clusters across similarity thresholds."""
    vocabulary = station_vocabulary(spark, data_dir, settings=settings)
    return sweep_thresholds(vocabulary, SWEEP_THRESHOLDS)


def find_transitive_merges(vocabulary: DataFrame, threshold: int) -> DataFrame:
    """Find keys scoring below the threshold against their canonical name, and the ``hops`` to it."""
    vocabulary = checkpoint(vocabulary)
    pairs = checkpoint(similarity.similarity_join(vocabulary, threshold))
    members = checkpoint(connected_components(vocabulary, pairs, "match_key"))
    scored_keys = checkpoint(
        project(
            resolution.select_canonical_keys(members),
            ["match_key", "canonical", "freq"],
            {"score": similarity_score("match_key", "canonical")},
        )
    )
    transitive_keys = scored_keys.filter(f"score < {threshold}")
    affected_clusters = Lookup.of(transitive_keys.select("canonical").distinct())
    affected_keys = affected_clusters.join_to(scored_keys, ["canonical"], "semi")
    origins = hint_shuffle_join(
        affected_keys.selectExpr("match_key AS key_a", "canonical AS origin")
    )
    distances = compute_hop_distances(pairs.drop("score").join(origins, "key_a"))
    return hint_shuffle_join(transitive_keys).join(
        distances.withColumnRenamed("node", "match_key"), "match_key"
    )


def chained_merge_review(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the timetable keys that were only merged transitively and need manual review."""
    vocabulary = station_vocabulary(spark, data_dir, settings=settings)
    return find_transitive_merges(vocabulary, settings.threshold)


def find_closest_known_keys(
    known: DataFrame, incoming: DataFrame, threshold: int
) -> DataFrame:
    """Return each key that appears only in ``incoming``, with its best match in ``known``.

    Ties are broken by highest frequency, then by smallest key. Keys from the same vocabulary are
    never compared.
    """
    combined = known.selectExpr("match_key", "freq AS known", "NULL AS incoming").union(
        incoming.selectExpr("match_key", "NULL", "freq")
    )
    agg_exprs = {
        "is_new": "max(known) IS NULL",
        "freq": "coalesce(max(known), max(incoming))",
    }
    keys = checkpoint(aggregate(combined, ["match_key"], agg_exprs))
    matches = similarity.bipartite_similarity_join(
        keys, "is_new", threshold
    ).selectExpr(
        "stack(2, key_a, key_b, key_b, key_a) AS (match_key, best_key)", "score"
    )
    known_keys = keys.filter("NOT is_new").selectExpr("match_key AS best_key", "freq")
    best_matches = aggregate(
        matches.join(hint_shuffle_join(known_keys), "best_key"),
        ["match_key"],
        {
            "best_key": "min(struct(-score, -freq, best_key)).best_key",
            "score": "max(score)",
        },
    )
    new_keys = keys.filter("is_new").selectExpr("match_key", "freq AS n_cells")
    return new_keys.join(hint_shuffle_join(best_matches), "match_key", "left")


def match_new_spellings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match the feed's new station keys against the export's keys without reclustering."""
    feed = project(
        read_table(spark, data_dir, "route_month_feed"),
        ["delivery_id", *schema.ROUTE_COLUMNS],
    )
    return find_closest_known_keys(
        _build_vocabulary(
            read_raw_reports(spark, data_dir), schema.ROUTE_COLUMNS, settings
        ),
        _build_vocabulary(feed.distinct(), schema.ROUTE_COLUMNS, settings),
        settings.threshold,
    )
