"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import html
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtidy.llm import queries
from railtidy.llm.html_lines import FURNITURE, extract_lines
from railtidy.llm.page_differencing import extract_main_text, find_shared_lines
from railtidy.llm.urls import extract_host, extract_path, extract_path_prefix
from tests.llm.samples import generate_text
from tests.support import assert_same_rows, frame, read_rows, collect_rows

CONFLICTING_COLUMNS = (
    "text",
    "host",
    "path",
    "lines",
    "outline",
    "content",
    "position",
    "block",
    "verdict",
)


def assert_extracts(spark, cases, **options):
    """Check the extracted main text for each (page_id, url, html, expected text) case."""
    pages_df = frame(spark, "page_id BIGINT, url STRING, html STRING", cases).coalesce(
        2
    )
    pages_df = pages_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df, **options), expected)


def generate_paragraphs(seed, count=3):
    return [" ".join(generate_text(10 * seed + n, 25).split()) for n in range(count)]


def wrap_in_tag(tag, lines):
    return "".join(f"<{tag}>{line}</{tag.split()[0]}>" for line in lines)


def test_aligns_long_permuted_sequences_exactly():
    rng = np.random.default_rng(3)
    line_hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    order = rng.permutation(20_000)
    lis_tails = []
    for position in order.tolist():
        index = bisect_left(lis_tails, position)
        lis_tails[index : index + 1] = [position]
    shared = find_shared_lines(line_hashes, line_hashes[order])
    assert len(shared) == len(lis_tails)
    assert (np.diff(shared) > 0).all() and (np.diff(order.argsort()[shared]) > 0).all()


@settings(deadline=None, max_examples=400)
@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        match_length = dp[i, j] + (left[i] == right[j])
        dp[i + 1, j + 1] = max(match_length, dp[i, j + 1], dp[i + 1, j])
    indices = find_shared_lines(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == dp[-1, -1]
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x41;\n c<br>d<i>e</i></P>f",
            ["a &amp; b éA c", "de", "f"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><!-- <p>c --><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<p class=ad>x<p><b>one<br><p>two <span class=share>x</span>three",
            ["one", "two three"],
        ),
        (
            "<p hidden>x</p><div style='display: none'><p>x</div><ul><li>a<li>b</ul>",
            ["a", "b"],
        ),
        (
            "<header><h1>x</h1></header><article><header><h1>a</h1></header>b</article>x",
            ["a", "b"],
        ),
        (
            "<article>a<aside>x</aside><form>x</form><article>x</article></article>",
            ["a"],
        ),
        ("<form><div class=sidebar-layout><article>a</article></div></form>", ["a"]),
        (
            "<main><h1>a</h1><article>b</article><div id=comments><article>x</main>",
            ["a", "b"],
        ),
        (
            "<div class='tag-social'><section id=related-work>a</section><p role=alert>x",
            ["a"],
        ),
        ("<title>a | Site</title><header><h1>a</h1>x</header><p>b", ["a", "b"]),
        ("<h1>a</h1><p>The story</p><article>b</article>", ["a", "The story", "b"]),
        ("<pre><span class=comment># a</span></pre><![odd]>b", ["# a", "b"]),
        (f"&#{'9' * 5000};{'<div>' * 5000}a", ["\N{REPLACEMENT CHARACTER}", "a"]),
    ],
    ids=range(13),
)
def test_identifies_content_lines_from_markup_only(page, lines):
    texts, features = extract_lines(page)
    assert [
        text for text, zone in zip(texts, features["zone"]) if zone != FURNITURE
    ] == lines


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< </ > <! <![ -- & &# ; ' = p a h1 article nav x".split())
    )
)
def test_parses_malformed_html(fragments):
    texts, features = extract_lines("".join(fragments))
    assert len(texts) == len(features) and all(texts)


def test_extracts_url_components(spark):
    cases = [
        ("HTTP://me@A.example:80/en/x y?q=/1#top", "a.example", "/en/x y?q=/1", "/en"),
        ("a.example/en/", "a.example", "/en/", ""),
        ("//[::1]:8/a/b/c", "[::1]", "/a/b/c", "/a"),
        ("/no/host", None, "/no/host", "/no"),
        (None, None, None, None),
    ]
    urls_df = frame(spark, "url STRING", cases)
    parsed_df = urls_df.selectExpr(
        "url", extract_host("url"), extract_path("url"), extract_path_prefix("url")
    )
    assert collect_rows(parsed_df) == cases


@pytest.mark.parametrize(
    "options", [{}, {"use_markup": False, "block_pages": 1}], ids=repr
)
def test_removes_unmarked_template_per_site_section(spark, options):
    cases = []
    for host, section, n_pages in [
        ("a", "news", 9),
        ("a", "shop", 2),
        ("b", "news", 2),
    ]:
        for n in range(n_pages):
            content = generate_paragraphs(len(cases))
            # The template's last line also appears out of order, at the start of some articles.
            content = ["Goodbye.", *content] if n == 1 else content
            lines = [
                f"Welcome to {host}",
                f"All of our {section}",
                *content,
                "Prices",
                "Goodbye.",
            ]
            url = f"{'https' if n % 2 else 'http'}://{host}.example/{section}/{n}#top"
            cases.append((len(cases), url, wrap_in_tag("p", lines), "\n".join(content)))
    single_page_lines = ["Welcome to a", "Goodbye."]
    cases.append(
        (
            99,
            "http://c.example/news/1",
            wrap_in_tag("p", single_page_lines),
            "\n".join(single_page_lines),
        )
    )
    assert_extracts(spark, cases, **options)


def test_preserves_duplicate_articles_and_quoted_paragraphs(spark, no_broadcast):
    def render_page(lines, menu="Home"):
        return (
            f"<a href=/>{menu}</a><div>We use cookies.</div>{wrap_in_tag('p', lines)}"
        )

    articles = {n: generate_paragraphs(n) for n in range(7)}
    articles[4][0] = articles[5][0]
    cases = [
        (n, f"//a.example/x/{n}", render_page(lines), "\n".join(lines))
        for n, lines in articles.items()
    ]
    cases += [(10 + n, f"//a.example/x/1?from={n}", *cases[1][2:]) for n in range(30)]
    cases.append(
        (50, "//a.example/x/2?print", render_page(articles[2], "Back"), cases[2][3])
    )
    assert_extracts(spark, cases, block_pages=3)


def test_removes_dynamic_boilerplate_and_keeps_notices_inside_articles(spark):
    cases = []
    for n in range(8):
        content = [f"Story {n}", *generate_paragraphs(n)]
        comment = f"<div class=c3><h3>Your views</h3><p>{generate_text(n, 9)}</p></div>"
        article = f"<h1>{content[0]}</h1>{wrap_in_tag('p', content[1:])}<div class=c1>Tell a friend.</div>"
        if n % 2:
            content.append("All articles end so.")
            article = f"<article>{article}<p>{content[-1]}</p></article>"
        page = f"<div class=c0>{generate_text(n, 4)}</div><div class=c2>{article}</div>{comment}"
        cases.append((n, f"http://site{n % 2}.example/{n}", page, "\n".join(content)))
    assert_extracts(spark, cases)


def test_handles_edge_case_rows(spark):
    long_article = [f"Line {n % 9000}" for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", "<nav>Menu</nav>", ""),
        *[(None, None, "<p>Same</p><p>One</p>", "Same\nOne")] * 2,
        (None, "", "<p>Same</p><p>Two 😀</p>", "Same\nTwo 😀"),
        (
            4,
            "http://b.example/1",
            wrap_in_tag("p", ["Top", *long_article, "End"]),
            "\n".join(long_article),
        ),
        (4, "http://b.example/1", wrap_in_tag("p", ["Top", "Short", "End"]), "Short"),
    ]
    assert_extracts(spark, cases)
    assert_extracts(spark, [])


def extract_expected_articles(data_dir):
    """Yield the expected article rows. Fixture pages are uniform enough to parse with regexes."""
    for page in read_rows(data_dir, "pages").to_pylist():
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        yield page["page_id"], page["url"], text, len(text)


def test_query_extracts_expected_articles(spark, tables):
    assert_same_rows(
        queries.page_main_text(spark, tables), extract_expected_articles(tables)
    )
