"""Dashboard metrics for every combination of year, season, service and departure station."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.sql import all_not_null, literal
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import hint_shuffle_join
from railtidy.operators.quantiles import pooled_quantiles
from railtidy.plans.cleaning import start_cleaning
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.scratch import checkpoint, resolve_output_dir, stage, store
from railtidy.sources.tables import read_raw_reports

DIMENSIONS = ("year", "season", "service", "dep_station")

_DIMENSION_STRUCT = {"place": f"struct({', '.join(DIMENSIONS)})"}
_GROUPING_SETS = tuple(
    s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)
)

_MEANS = {
    "mean_delay": schema.ARRIVAL_DELAY,
    "cancellation_mean": "cancellation_rate",
    "punctuality_mean": "punctuality_rate",
}


def _cube_cell_expr(grouped_by: str, dimension_exprs: Mapping[str, str]) -> str:
    fields = (f"{dimension_exprs.get(d, 'NULL')} AS {d}" for d in DIMENSIONS)
    return f"struct({grouped_by} AS grouped_by, {', '.join(fields)})"


def _cube_cells_expr(
    struct_column: str, grouping_sets: Iterable[Sequence[str]] = _GROUPING_SETS
) -> str:
    """Build an array expression mapping a dimension struct to one cube cell per grouping set."""
    cells = (
        _cube_cell_expr(literal(",".join(s)), {d: f"{struct_column}.{d}" for d in s})
        for s in grouping_sets
    )
    return f"array({', '.join(cells)})"


def _aggregate_cube_totals(reports_df: DataFrame) -> DataFrame:
    """Compute counts and means per cube cell by rolling up finest-grain partial aggregates."""
    partial_aggs = {
        "n_reports": "count(*)",
        "n_severe": "count_if(delay_category = 'severe')",
    }
    rollup_aggs = {name: f"sum({name})" for name in partial_aggs}
    for name, column in _MEANS.items():
        partial_aggs |= {
            f"sum_{column}": f"sum({column})",
            f"n_{column}": f"count({column})",
        }
        rollup_aggs[name] = f"try_divide(sum(sum_{column}), sum(n_{column}))"
    partials_df = assign(
        aggregate(reports_df, DIMENSIONS, partial_aggs), _DIMENSION_STRUCT
    )
    return aggregate(
        assign(partials_df, {"pool": f"explode({_cube_cells_expr('place')})"}),
        ["pool"],
        rollup_aggs,
    )


def _count_routes(reports_df: DataFrame) -> DataFrame:
    """Count distinct routes (``n_routes``) for each cube cell that has at least one.

    Each route has exactly one departure station, so per-station distinct counts can be summed to
    get the cells that are not grouped by station.
    """
    valid_df = project(
        reports_df.filter(all_not_null(schema.ROUTE_COLUMNS)),
        [*DIMENSIONS, "arr_station"],
    )
    # Partition by route so that deduplicating routes within a cell needs no further shuffle.
    routes_df = assign(
        valid_df.distinct().repartition(*schema.ROUTE_COLUMNS), _DIMENSION_STRUCT
    )
    other_dimensions = [d for d in DIMENSIONS if d != "dep_station"]
    station_cells = _cube_cells_expr(
        "place", (subset for subset in _GROUPING_SETS if "dep_station" in subset)
    )
    route_cells_df = project(
        routes_df, schema.ROUTE_COLUMNS, {"cell": f"explode({station_cells})"}
    )
    route_cells_df = route_cells_df.select(
        *schema.ROUTE_COLUMNS,
        *(f"cell.{name}" for name in ("grouped_by", *other_dimensions)),
    )
    counts_df = aggregate(
        route_cells_df.distinct(), ["grouped_by", *DIMENSIONS], {"n": "count(*)"}
    )
    per_station_cell = _cube_cell_expr("grouped_by", {d: d for d in DIMENSIONS})
    rollup_cell = _cube_cell_expr(
        "regexp_replace(grouped_by, ',?dep_station', '')",
        {d: d for d in other_dimensions},
    )
    exploded_df = assign(
        counts_df, {"pool": f"explode(array({per_station_cell}, {rollup_cell}))"}
    )
    return aggregate(exploded_df, ["pool"], {"n_routes": "sum(n)"})


def build_dashboard_cube(reports_df: DataFrame) -> DataFrame:
    """Build the cube over ``DIMENSIONS``, one row per cell, from materialized cleaned reports.

    Reports are pre-aggregated at the finest grain, so only the partial aggregates are exploded
    across the 16 grouping sets.
    """

    def compute_medians() -> DataFrame:
        keyed_df = assign(reports_df, _DIMENSION_STRUCT)
        quantiles = {"median_delay": 0.5}
        return pooled_quantiles(
            keyed_df,
            schema.ARRIVAL_DELAY,
            "place",
            _cube_cells_expr("place"),
            quantiles,
        )

    def compute_totals() -> DataFrame:
        return checkpoint(
            _aggregate_cube_totals(reports_df).join(
                hint_shuffle_join(_count_routes(reports_df)), "pool", "left"
            )
        )

    medians_df, totals_df = run_concurrently(
        reports_df.sparkSession, [compute_medians, compute_totals]
    )
    return totals_df.join(hint_shuffle_join(medians_df), "pool", "left").selectExpr(
        "pool.*",
        *(
            "n_reports",
            "coalesce(n_routes, 0) AS n_routes",
            "mean_delay",
            "median_delay",
        ),
        *("cancellation_mean", "punctuality_mean", "n_severe"),
    )


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the export and overwrite ``<output_dir>/dashboard_summary`` with its metrics cube."""
    run = start_cleaning(read_raw_reports(spark, data_dir), settings)
    columns = [*DIMENSIONS, "arr_station", "delay_category", *_MEANS.values()]
    summary_df = build_dashboard_cube(stage(project(run.traced, columns), "dashboard"))
    return store(
        summary_df,
        f"{resolve_output_dir(spark, output_dir, 'dashboard')}/dashboard_summary",
    )
