"""Extract the main text of web pages by removing lines shared with similar pages on the same site.

Pages with similar URLs use the same template. Each page is therefore paired with the nearest page
on its host, their lines are aligned by longest common subsequence (LCS), and shared lines are
removed.

Comparison alone cannot handle boilerplate that varies between pages, such as ads and comments, or
a paragraph that two articles legitimately share. HTML markup resolves these cases where available.

Each page is parsed once. Only line hashes are sorted and compared, in blocks of bounded size
regardless of host size, and identical pages are deduplicated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtidy.llm.arrays import lengths_to_bounds
from railtidy.llm.corpus import build_lookup, map_batches, sanitize_text
from railtidy.llm.html_lines import ARTICLE, FURNITURE, LINE_DTYPE, extract_lines
from railtidy.llm.urls import extract_host, extract_path
from railtidy.operators.frames import assign, project
from railtidy.operators.ordering import latest_per_key, with_position
from railtidy.sources.scratch import stage

BLOCK_PAGES = 500

# Number of pages on either side, in path order, that are candidates for comparison.
_NEIGHBOUR_RADIUS = 2

# Number of repeated lines whose position bitmasks (one bit per line) are cached per alignment.
_LINE_CACHE_SIZE = 256

_PARSED_SCHEMA = "page_id BIGINT, url STRING, lines ARRAY<STRING>, outline BINARY"


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the DP table is one
    integer with a zero bit wherever the length increases, so one addition advances a whole row.
    """
    unique_positions = {}
    for position, line in enumerate(right.tolist()):
        unique_positions[line] = None if line in unique_positions else position

    @lru_cache(_LINE_CACHE_SIZE)
    def get_match_mask(line: int) -> int:
        return int.from_bytes(np.packbits(right == line, bitorder="little"), "little")

    row = ones = (1 << len(right)) - 1
    for line in left.tolist():
        if line in unique_positions:
            position = unique_positions[line]
            matches = row & (
                get_match_mask(line) if position is None else 1 << position
            )
            row = ((row + matches) | (row ^ matches)) & ones
    packed = np.frombuffer(
        (row ^ ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_bounds(np.unpackbits(packed, count=len(right), bitorder="little"))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    differs = left[: len(right)] != right[: len(left)]
    return int(differs.argmax()) if differs.any() else len(differs)


def find_shared_lines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in ``left`` of an LCS with ``right``, in linear space (Hirschberg, 1975).

    Lines unique to one side and the common prefix and suffix are handled first. For two pages with
    the same template, this usually leaves nothing to align.
    """
    common = set(left.tolist()).intersection(right.tolist())
    if not common:
        return np.empty(0, np.int64)
    indices = np.flatnonzero([line in common for line in left.tolist()])
    left, right = left[indices], right[[line in common for line in right.tolist()]]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    stop, right = len(left) - suffix_len, right[prefix_len : len(right) - suffix_len]
    matches = [indices[:prefix_len], indices[stop:]]
    if prefix_len < stop and len(right):
        middle = (prefix_len + stop) // 2
        first_half = left[prefix_len:middle]
        second_half = left[middle:stop]
        reverse_lengths = _lcs_lengths(second_half[::-1], right[::-1])
        split = (_lcs_lengths(first_half, right) + reverse_lengths[::-1]).argmax()
        matches[1:1] = [
            indices[prefix_len + find_shared_lines(first_half, right[:split])],
            indices[middle + find_shared_lines(second_half, right[split:])],
        ]
    return np.concatenate(matches)


def _main_content_mask(lines: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the lines to keep.

    In a marked-up article, shared lines and links are kept if they occupy the same slot as the
    page's unique text. Otherwise they are dropped, as are slots with no unique text inside the
    smallest container around the headline that holds most of that text.
    """
    is_candidate = lines["zone"] != FURNITURE
    weights = lines["weight"] * is_candidate
    slots = lines["slot"]
    rings = lines["ring"]
    is_unique = (weights > 0) & ~is_shared
    if (lines["zone"] == ARTICLE).any():
        is_body_slot = np.bincount(slots, is_unique) > 0
        is_body_slot[np.bincount(slots, weights + is_candidate).argmax()] = True
        return is_candidate & is_body_slot[slots]
    cum_weights = np.bincount(rings, weights * is_unique * (rings > 0)).cumsum()
    if not is_unique[rings == 0].any() or not cum_weights[-1]:
        return is_unique
    is_near_headline = rings <= np.searchsorted(
        cum_weights, cum_weights[-1] / 2, "right"
    )
    return is_unique & np.isin(slots, slots[is_unique & is_near_headline])


class _PageBlock:
    """A block of consecutive pages, sorted by host and path."""

    def __init__(self, pages: pa.Table) -> None:
        self._pages = pages = pages.sort_by("position")
        self._hosts = pages["host"].to_pylist()
        self._paths = pages["path"].to_pylist()
        self._folders = [re.split("[/?&]", path) for path in self._paths]
        self._lines = [
            np.frombuffer(outline, LINE_DTYPE)
            for outline in pages["outline"].to_pylist()
        ]

    def _nearest(self, page: int) -> list[tuple[int, int]]:
        """Return same-host neighbours, nearest first, with their counts of shared path segments."""
        ranked = sorted(
            (
                -len(commonprefix([self._folders[page], self._folders[other]])),
                -len(commonprefix([self._paths[page], self._paths[other]])),
                abs(other - page),
                other,
            )
            for other in range(
                max(page - _NEIGHBOUR_RADIUS, 0),
                min(page + _NEIGHBOUR_RADIUS + 1, len(self._paths)),
            )
            if other != page and self._hosts[other] == self._hosts[page]
        )
        return [(other, -neg_segments) for neg_segments, *_, other in ranked]

    def _alignments(self, page: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the shared path segment count and shared-line mask for each neighbour.

        A neighbour that contains all of the page's text is a duplicate and is skipped.
        """
        lines = self._lines[page]
        is_text = (lines["zone"] != FURNITURE) & (lines["weight"] > 0)
        for other, n_segments in self._nearest(page):
            is_shared = np.zeros(len(lines), bool)
            is_shared[find_shared_lines(lines["hash"], self._lines[other]["hash"])] = (
                True
            )
            if not is_shared[is_text].all():
                yield n_segments, is_shared

    def _verdict(self, page: int) -> str:
        """Return a mask string over the lines not marked as boilerplate: 1 to keep, 0 to drop."""
        lines = self._lines[page]
        alignments = self._alignments(page)
        n_segments, is_shared = next(alignments, (0, np.zeros(len(lines), bool)))
        if is_shared.any():
            next_n_segments, next_is_shared = next(alignments, (n_segments, is_shared))
            is_shared &= next_is_shared | (next_n_segments < n_segments)
        keep_mask = _main_content_mask(lines, is_shared)[lines["zone"] != FURNITURE]
        return (keep_mask.view(np.uint8) + ord("0")).tobytes().decode()

    def verdicts(self) -> pa.Table:
        """Return the mask strings of the pages this block owns that have a line to drop."""
        owned_indices = np.flatnonzero(self._pages["is_own"].to_numpy())
        masks = [self._verdict(page) for page in owned_indices.tolist()]
        keys = self._pages.select(["host", "content"]).take(owned_indices)
        result = keys.append_column("verdict", pa.array(masks, pa.string()))
        return result.filter(pa.array(["0" in mask for mask in masks], pa.bool_()))


def _parse_pages(batch: pa.RecordBatch, use_markup: bool) -> pa.RecordBatch:
    """Replace ``html`` with an ``outline`` of all lines and the text of non-boilerplate lines."""
    texts, outlines = [], []
    for html in batch["html"].to_pylist():
        line_texts, lines = extract_lines(html, use_markup)
        texts.append(
            [
                text
                for text, zone in zip(line_texts, lines["zone"].tolist())
                if zone != FURNITURE
            ]
        )
        outlines.append(lines.tobytes())
    result = batch.drop_columns("html").append_column(
        "lines", pa.array(texts, pa.list_(pa.string()))
    )
    return result.append_column("outline", pa.array(outlines, pa.binary()))


def _compare_pages(parsed: DataFrame, block_pages: int) -> DataFrame:
    """Deduplicate pages and compare them in blocks that overlap to include boundary neighbours."""
    outlines = parsed.filter("length(outline) > 0").selectExpr(
        "host", "content", f"coalesce({extract_path('url')}, '') AS path", "outline"
    )
    deduplicated = latest_per_key(outlines, ["host", "content"], ["path"])
    indexed = with_position(deduplicated, [], ["host", "path", "content"])
    first, last = (
        f"(position {sign} {_NEIGHBOUR_RADIUS}) DIV {block_pages}" for sign in "-+"
    )
    blocks = assign(indexed, {"block": f"explode(sequence({first}, {last}))"})
    blocks = assign(blocks, {"is_own": f"block = position DIV {block_pages}"})
    return blocks.groupBy("block").applyInArrow(
        lambda pages: _PageBlock(pages).verdicts(),
        "host STRING, content BIGINT, verdict STRING",
    )


def extract_main_text(
    pages: DataFrame, use_markup: bool = True, block_pages: int = BLOCK_PAGES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each ``html``, one HTML block per line.

    A line is removed if it also appears on the page with the nearest path. If the second-nearest
    page shares as many path segments, the line must appear there too. Ties go to the earlier path.
    With ``use_markup``, elements marked as menus, ads, forms or comments are also removed, and the
    body text of an ``<article>`` is always kept. ``block_pages`` does not affect the result.

    Returns one row per input row, including duplicate rows and null ids; empty input gives empty
    output. Null or empty HTML gives an empty text, and pages are never truncated. A page that has
    no host, is the only page on its host or has only duplicates as neighbours is filtered by its
    markup alone. Extra columns are ignored regardless of their names.
    """
    url = "make_valid_utf8(string(url))"
    input_columns = {
        "page_id": "bigint(page_id)",
        "url": url,
        "html": sanitize_text("html"),
    }
    parsed = map_batches(
        project(pages, [], input_columns),
        lambda batches: (_parse_pages(b, use_markup) for b in batches),
        _PARSED_SCHEMA,
    )
    # No real host starts with a slash, so a page without a host groups only with its duplicates.
    content_hash = "xxhash64(outline)"
    key_columns = {
        "host": f"coalesce({extract_host('url')}, '/' || {content_hash})",
        "content": content_hash,
    }
    parsed = stage(assign(parsed, key_columns), "page-lines", compression="zstd")
    joined = build_lookup(_compare_pages(parsed, block_pages)).join_to(
        parsed, ["host", "content"]
    )
    masked_lines = "zip_with(lines, split(verdict, ''), (line, mark) -> if(mark = '1', line, NULL))"
    text = rf"array_join(if(verdict IS NULL, lines, {masked_lines}), '\n')"
    return project(joined, ["page_id", "url"], {"text": text})
