"""SQL expression builders for extracting the host and path from a URL."""

from __future__ import annotations

from railtidy.functions.sql import literal

# Scheme and userinfo are optional. Unlike ``parse_url``, this also accepts URLs containing spaces.
_URL_PATTERN = literal(
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?+//)?+(?:[^/?#@]*+@)?+"
    r"(\[[^\]/]*+\]|[^/?#:]*+)[^/?#]*+([^?#]*+)([^#]*+)"
)


def extract_host(url: str) -> str:
    """Return SQL for the lowercase host without userinfo or port, or null if there is no host."""
    return f"nullif(lower(regexp_extract({url}, {_URL_PATTERN}, 1)), '')"


def extract_path(url: str) -> str:
    """Return SQL for the path and query string, without the fragment."""
    return f"concat(regexp_extract({url}, {_URL_PATTERN}, 2), regexp_extract({url}, {_URL_PATTERN}, 3))"


def extract_path_prefix(url: str, depth: int = 1) -> str:
    """Return SQL for the first ``depth`` directories, e.g. ``/news``; empty for top-level pages."""
    prefix_pattern = literal(f"^(?:/[^/]*+(?=/.)){{0,{depth}}}")
    return (
        f"regexp_extract(regexp_extract({url}, {_URL_PATTERN}, 2), {prefix_pattern}, 0)"
    )
