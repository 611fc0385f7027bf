"""DuckDB SQL for the dashboard cube."""

from __future__ import annotations

from railtidy.plans.cleaning_sql import CLEANED_REPORTS
from railtidy.plans.dashboard import DIMENSIONS
from railtidy.plans.standardization_sql import expand_per_column

DASHBOARD_CUBE = f"""
    SELECT concat_ws(',', {expand_per_column("if(grouping(#) = 0, '#', NULL)", DIMENSIONS)}) AS grouped_by,
        {expand_per_column("#", DIMENSIONS)}, count(*) AS n_reports,
        count(DISTINCT (dep_station, arr_station))
            FILTER (dep_station IS NOT NULL AND arr_station IS NOT NULL) AS n_routes,
        avg(arr_all) AS mean_delay, median(arr_all) AS median_delay,
        avg(cancellation_rate) AS cancellation_mean, avg(punctuality_rate) AS punctuality_mean,
        count(*) FILTER (delay_category = 'severe') AS n_severe
    FROM ({CLEANED_REPORTS}) GROUP BY CUBE ({expand_per_column("#", DIMENSIONS)}) HAVING count(*) > 0"""
