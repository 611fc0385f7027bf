"""SQL expressions for numeric parsing and arithmetic that return null instead of NaN or inf."""

from __future__ import annotations

from railtidy.functions.sql import case_when, literal

_DECIMAL = r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = literal(rf"(?U)\A\s*+({_DECIMAL})\s*+\z")
_UNSIGNED_NUMERIC = literal(r"\A[0-9.,]++\z")


def finite_or_null(number: str) -> str:
    """Replace NaN and positive or negative infinity with null.

    Infinity times zero is NaN, so one ``nanvl`` covers all three. Unlike a ``CASE``, this form
    lets Spark evaluate an expensive argument only once.
    """
    return f"nanvl(({number}) + ({number}) * 0, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null on division by zero or overflow."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def parse_number(text: str) -> str:
    """Parse text with a decimal point or comma as a finite double, or return null if invalid.

    A plain cast would also accept ``1d`` and ``0x1p3``. Most values contain only digits and a
    separator, so the cheaper regex is checked first as a fast path.
    """
    numeric_text = case_when(
        [
            (f"{text} RLIKE {_UNSIGNED_NUMERIC}", text),
            (
                f"{text} RLIKE {_PADDED_DECIMAL}",
                f"regexp_extract({text}, {_PADDED_DECIMAL}, 1)",
            ),
        ]
    )
    return finite_or_null(f"try_cast(replace({numeric_text}, ',', '.') AS DOUBLE)")
