"""Schemas, column groups and constants for the monthly rail punctuality reports."""

from __future__ import annotations

import datetime
import re

from railtidy.functions.text import KeyRules

# Maps each column name to its export file header, in file order.
EXPORT_HEADERS = {
    "report_date": "Date",
    "service": "Service",
    "dep_station": "Departure station",
    "arr_station": "Arrival station",
    "journey_time": "Average journey time",
    "scheduled": "Number of scheduled trains",
    "cancelled": "Number of cancelled trains",
    "n_dep": "Number of trains delayed at departure",
    "dep_late": "Average delay of late trains at departure",
    "dep_all": "Average delay of all trains at departure",
    "n_arr": "Number of trains delayed at arrival",
    "arr_late": "Average delay of late trains at arrival",
    "arr_all": "Average delay of all trains at arrival",
    "gt15": "Number of trains delayed > 15min",
    "gt30": "Number of trains delayed > 30min",
    "gt60": "Number of trains delayed > 60min",
    "pct_external": "Pct delay due to external causes",
    "pct_infrastructure": "Pct delay due to infrastructure",
    "pct_traffic": "Pct delay due to traffic management",
    "pct_rolling_stock": "Pct delay due to rolling stock",
    "pct_station": "Pct delay due to station management",
    "pct_passenger": "Pct delay due to passenger handling",
    "extra_measure": "Extra measure",
    "cancel_comments": "Cancellation comments",
    "dep_comments": "Departure delay comments",
    "arr_comments": "Arrival delay comments",
}

# Free-text columns are identified by their name suffix.
COMMENT_PATTERN = "comments$"


def is_comment_column(column: str) -> bool:
    return re.search(COMMENT_PATTERN, column) is not None


RAW_COLUMNS = tuple(EXPORT_HEADERS)
ROUTE_COLUMNS = ("dep_station", "arr_station")
LABEL_COLUMNS = ("service", *ROUTE_COLUMNS)
IDENTIFIER_COLUMNS = ("report_date", *LABEL_COLUMNS)
REQUIRED_COLUMNS = (*IDENTIFIER_COLUMNS, "scheduled")
MEASURE_COLUMNS = tuple(
    c for c in RAW_COLUMNS if c not in IDENTIFIER_COLUMNS and not is_comment_column(c)
)
REPORT_COLUMNS = (*IDENTIFIER_COLUMNS, *MEASURE_COLUMNS)

CAUSE_HEADER_PREFIX = "Pct delay due to "
CAUSE_PREFIX = "pct_"
CAUSE_COLUMNS = tuple(
    column for column in MEASURE_COLUMNS if column.startswith(CAUSE_PREFIX)
)
COUNTS_WITHIN_SCHEDULED = ("cancelled", "n_dep", "n_arr")
DELAY_HIERARCHY = ("gt15", "gt30", "gt60")
COUNT_COLUMNS = ("scheduled", *COUNTS_WITHIN_SCHEDULED, *DELAY_HIERARCHY)
DELAY_MEAN_COLUMNS = ("dep_late", "dep_all", "arr_late", "arr_all")
ARRIVAL_DELAY = "arr_all"

RATE_COLUMNS = ("cancellation_rate", "punctuality_rate")
FEATURE_COLUMNS = ("year", "month", "season", "delay_category", *RATE_COLUMNS)
CLEAN_COLUMNS = (*REPORT_COLUMNS, *FEATURE_COLUMNS)

# Delay categories by increasing severity, and inclusive upper bounds (minutes) for all but the last.
DELAY_CATEGORIES = ("early", "on_time", "slight", "moderate", "severe")
DELAY_CATEGORY_EDGES = (0, 5, 15, 30)

# English and French column name keywords that identify candidate station columns.
STATION_KEYWORDS = ("station", "departure", "arrival", "gare", "origine", "destination")

# Match key normalization rules: look-alike characters to replace, punctuation to remove,
# abbreviations to expand, and placeholder values to treat as null.
STATION_KEY_RULES = KeyRules(
    look_alikes={"1": "I", "3": "E", "4": "A", "5": "S", "8": "B", "@": "A"},
    ignored_characters="'`-",
    abbreviations={"ST ": "SAINT "},
    placeholders=("", "0", "NAN", "NONE", "NULL", "N/A", "NA"),
)

# Minimum similarity score for two match keys to be treated as the same station.
STATION_THRESHOLD = 80

# Train/test split: models are trained on months before this date and evaluated on the rest.
HOLDOUT_START = datetime.date(2025, 1, 1)

RAW_SCHEMA = ", ".join(f"{column} STRING" for column in RAW_COLUMNS)
REPORT_SCHEMA = ", ".join(
    [
        "report_date DATE",
        *(f"{c} STRING" for c in LABEL_COLUMNS),
        *(f"{c} DOUBLE" for c in MEASURE_COLUMNS),
    ]
)
CLEAN_SCHEMA = (
    f"{REPORT_SCHEMA}, year INT, month INT, season STRING, delay_category STRING, "
    "cancellation_rate DOUBLE, punctuality_rate DOUBLE"
)
FEED_SCHEMA = f"delivery_id BIGINT, received_at TIMESTAMP_NTZ, {RAW_SCHEMA}"
