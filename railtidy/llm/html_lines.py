"""Extract the visible text lines of an HTML page, with per-line features from its markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import xxhash

# Per-line features: ``slot`` identifies the DOM path (containers and classes), ``weight`` counts
# non-link characters, and ``ring`` counts the headline's ancestors that do not contain the line.
LINE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("slot", "<u4"),
        ("weight", "<u4"),
        ("ring", "<u2"),
        ("zone", "u1"),
    ]
)
FURNITURE, UNDECLARED, ARTICLE = range(3)

# HTML tag categories: void elements, elements not rendered as text, prose blocks and containers.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas dialog iframe noscript object script select style svg template textarea "
    "title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "address article aside body center details div fieldset footer form header hgroup legend main "
    "menu nav section".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS

# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = set(
    "area bar bottom box left list main page right section site top".split()
)
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_LINK_DENSITY_THRESHOLD = 0.8


class _Element(NamedTuple):
    tag: str
    first_line: int
    kind: str
    slot: int
    is_unseen: bool


def _words(names: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(names)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _LineParser(HTMLParser):
    """Collect visible lines and the line span of each block element, grouped by element kind."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.title = ""
        self.texts = []
        self.traits = []
        self.spans = defaultdict(list)
        self._open = [_Element("", 0, "plain", 0, False)]
        self._n_open = Counter()
        self._slots = {}
        self._pieces = []
        self._linked = 0
        # Truncate numeric character references: Python rejects integers with thousands of digits.
        self.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
        # Drop an unterminated tag, as browsers do. HTMLParser would take quadratic time on it.
        if not re.match("<.", self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_line()

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link = self._linked and self._linked >= _LINK_DENSITY_THRESHOLD * sum(
                map(str.isalnum, text)
            )
            self.texts.append(text)
            self.traits.append(
                (self._open[-1].slot, 0 if is_link else len(text) - self._linked)
            )
        self._pieces, self._linked = [], 0

    def _kind(self, tag: str, attributes: dict[str, str]) -> str:
        role = attributes.get("role")
        exempt = (
            {"header"} if self._n_open["article"] or self._n_open["main"] else set()
        )
        if (
            tag in _BOILERPLATE_TAGS and tag not in exempt
        ) or role in _BOILERPLATE_ROLES:
            return "furniture"
        if "main" in (tag, role) or tag in ("body", "h1", "html"):
            return "main" if role == "main" else tag
        if attributes and not self._n_open["pre"] and not self._n_open["code"]:
            keywords = _BOILERPLATE_WORDS - exempt
            # Ids are often generated from heading text, so require every word to be a keyword.
            id_words = _words(attributes.get("id", "")) - _LAYOUT_WORDS
            class_words = _words(
                _DESCRIPTIVE_CLASS.sub("", attributes.get("class", ""))
            )
            if class_words & keywords or (
                id_words and id_words <= keywords and not tag.startswith("h")
            ):
                return "suspect"
        if tag == "form" or (tag == "article" and self._n_open["article"]):
            return "suspect"
        return "article" if "article" in (tag, role) else "plain"

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_line()
            if element.first_line < len(self.texts):
                self.spans[element.kind].append(
                    range(element.first_line, len(self.texts))
                )
        self._n_open[self._open.pop().tag] -= 1
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if (
            is_block
            and self._n_open["p"]
            and not any(self._n_open[t] for t in _INVISIBLE_TAGS)
        ):
            self.handle_endtag("p")
        if tag == self._open[-1].tag and tag in ("a", "dd", "dt", "li", "td", "th"):
            self._pop()
        parent = self._open[-1]
        if (is_block or tag in ("br", "hr")) and not parent.is_unseen:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs if name != "href"}
        kind = self._kind(tag, attributes)
        slot = parent.slot
        if tag in _CONTAINER_TAGS or (is_block and "class" in attributes):
            path = (slot, tag, attributes.get("class"))
            slot = self._slots.setdefault(path, len(self._slots) + 1)
        is_inline_boilerplate = kind in ("furniture", "suspect") and not is_block
        is_invisible = (
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        )
        self._open.append(_Element(tag, len(self.texts), kind, slot, is_invisible))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._linked += sum(map(str.isalnum, data))
        elif self._open[-1].tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. HTMLParser may raise an error on it."""
        return self.parse_bogus_comment(start, report)


def _span_depth(spans: list[range], n_lines: int) -> np.ndarray:
    """Return the number of spans that contain each line."""
    deltas = np.zeros(n_lines + 1, np.int64)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return deltas[:-1].cumsum()


def _assign_zones_and_rings(lines: np.ndarray, parser: _LineParser) -> None:
    """Populate the ``zone`` and ``ring`` fields of ``lines`` in place."""
    n_lines = len(lines)
    weights = lines["weight"]
    spans = parser.spans
    is_boilerplate = _span_depth(spans["furniture"], n_lines) > 0

    def get_content_spans(kind: str) -> list[range]:
        return [
            span
            for span in spans[kind]
            if not is_boilerplate[span.start : span.stop].all()
        ]

    def contains_any(outer: range, others: list[range]) -> bool:
        return any(
            outer.start <= span.start and span.stop <= outer.stop for span in others
        )

    articles, mains = get_content_spans("article"), get_content_spans("main")
    nesting = _span_depth(articles + mains, n_lines)
    headline = max(
        (span.start for span in get_content_spans("h1")), key=nesting.item, default=-1
    )

    def is_wrapper(span: range) -> bool:
        """Check whether a form, or a container named like ``sidebar-layout``, wraps the article."""
        if headline in span:
            has_most_text = (
                2 * weights[span.start : span.stop].sum()
                > weights.sum() + weights[headline]
            )
            return has_most_text or contains_any(span, articles + mains)
        return contains_any(span, mains if headline >= 0 else mains + articles[:1])

    is_boilerplate |= (
        _span_depth(
            [span for span in spans["suspect"] if not is_wrapper(span)], n_lines
        )
        > 0
    )
    articles, is_content = get_content_spans("article"), ~is_boilerplate
    # An <article> with neither the headline nor much of the text is a teaser for another page.
    is_main = (
        4 * weights[is_content & (_span_depth(articles, n_lines) > 0)].sum()
        >= weights[is_content].sum()
    )
    articles = [span for span in articles if headline in span] or (
        articles if is_main else []
    )
    # A heading that is a prefix of the page title is content, even in a header-like container.
    for heading in spans["h1"] if headline < 0 or is_boilerplate[headline] else ():
        is_content[heading.start] |= parser.title.startswith(
            parser.texts[heading.start]
        )
    in_scope = _span_depth(articles or mains or [range(n_lines)], n_lines) > 0
    if headline >= 0:
        in_scope[headline] |= nesting[headline] > 0
        shared_depth = _span_depth(
            [s for group in spans.values() for s in group if headline in s], n_lines
        )
        lines["ring"] = np.minimum(
            shared_depth[headline] - shared_depth, np.iinfo(np.uint16).max
        )
    lines["zone"][in_scope & is_content] = ARTICLE if articles else UNDECLARED


def extract_lines(html: str, use_markup: bool = True) -> tuple[list[str], np.ndarray]:
    """Return the text of each block, split at ``<br>``, and a ``LINE_DTYPE`` record per line.

    Character references are decoded, and runs of Unicode whitespace collapse to a single space. If
    ``use_markup`` is false, the records differ only in their text hash.
    """
    parser = _LineParser(html.removeprefix("\N{BYTE ORDER MARK}"))
    lines = np.zeros(len(parser.texts), LINE_DTYPE)
    lines["hash"] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, parser.texts)), "u8"
    )
    if use_markup and parser.texts:
        lines["slot"], lines["weight"] = zip(*parser.traits)
        _assign_zones_and_rings(lines, parser)
    else:
        lines["weight"], lines["zone"] = 1, UNDECLARED
    return parser.texts, lines
