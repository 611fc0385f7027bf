"""Audit ledgers: one row per metric, with its category, its value and the reason it is recorded.

A ledger has ``category``, ``position`` (within the category), ``metric``, ``value_text``,
``value_num``, ``decimals`` and ``reason``. Values stay unrounded until the ledger is formatted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, literal_list
from railtidy.operators.frames import explode_rows


class LedgerEntry(NamedTuple):
    """A metric whose ``value`` is a SQL expression over a DataFrame of summary statistics."""

    category: str
    metric: str
    value: str
    reason: str
    decimals: int = 0
    text: str = ""


def _build_entry_row(
    entry: LedgerEntry, position: str, metric: str, reason: str
) -> dict[str, str]:
    return {
        "category": literal(entry.category),
        "position": f"bigint({position})",
        "metric": metric,
        "value_text": literal(entry.text),
        "value_num": f"double({entry.value})",
        "decimals": str(entry.decimals),
        "reason": reason,
    }


def build_table_ledger(
    stats_df: DataFrame, entries: Iterable[LedgerEntry]
) -> DataFrame:
    """Build a ledger of table-level metrics from a single row of statistics."""
    return explode_rows(
        stats_df,
        (
            _build_entry_row(
                entry, str(index), literal(entry.metric), literal(entry.reason)
            )
            for index, entry in enumerate(entries)
        ),
    )


def build_item_ledger(
    stats_df: DataFrame,
    item_col: str,
    item_order: Sequence[str],
    entries: Sequence[LedgerEntry],
) -> DataFrame:
    """Build a ledger of per-column or per-rule metrics from one row of statistics per item.

    ``{}`` in a metric or reason is replaced with the value of ``item_col``. Items are positioned by
    ``item_order`` and come before any table-level entries of the same category.
    """

    def render_template(template: str) -> str:
        return f"replace({literal(template)}, '{{}}', {item_col})"

    negative_index = f"array_position(array({literal_list(item_order)}), {item_col}) - {len(item_order) + 1}"
    start_position = f"({negative_index}) * {len(entries)}"
    return explode_rows(
        stats_df,
        (
            _build_entry_row(
                entry,
                f"{start_position} + {index}",
                render_template(entry.metric),
                render_template(entry.reason),
            )
            for index, entry in enumerate(entries)
        ),
    )


def format_ledger(ledger: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return ``position``, ``metric``, ``value`` as rounded text, ``category`` and ``reason``."""
    formatted_value = "format_string(concat('%.', decimals, 'f'), value_num)"
    return ledger.selectExpr(
        f"struct(array_position(array({literal_list(categories)}), category), position) AS position",
        "metric",
        f"if(value_num IS NULL, nullif(value_text, ''), {formatted_value}) AS value",
        "category",
        "reason",
    )
