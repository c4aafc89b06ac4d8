"""Tests for article extraction from messy HTML. Pages are synthetic, some deliberately malformed."""

import random

from tests.support import table, values
from townwire.operators.articles import extract_article_text
from townwire.schemas import ARTICLE_PAGES

LONG_TEXT = "palavra " * 30 + "fim"


def extract(spark, pages: list[str]) -> list[tuple[str, str]]:
    rows = (
        {"download_id": n, "url": str(n), "status": 200, "html": html}
        for n, html in enumerate(pages)
    )
    result_df = extract_article_text(table(spark, ARTICLE_PAGES, rows))
    return [row[1:] for row in values(result_df, "download_id", "method", "text")]


def test_primary_method_extracts_paragraphs_from_first_article(spark):
    cases = {
        "<p>a<b>b</b><br>c <SPAN class='x'>d</SPAN></p>": "ab c d",
        "<p>um<P CLASS=x>dois<p> &nbsp; </p><p>três": "um\ndois\ntrês",
        "<p>&amp;lt; &lt;b&gt; &#233;&#xE1;&apos; a&#10;b 1 < 2</p>": "&lt; <b> éá' a b 1 < 2",
        '<p>a<script>x("</p><p>")</script>b<!-- <p>c</p> -->d</p>': "abd",
        "<aside>a<aside><p>b</p></aside><p>c</p></aside><p>d</p>": "d",
        '<p title="a>b"><a href="?x=1>2">c</a><img alt="<p>">d</p>': "c d",
        "<picture>a</picture><pre>b</pre><p>c</p>d": "c",
        "<article><p>a</p></article><p>b</p>": "a\nb",
        "<p>a<nav-bar>b</nav-bar><abbr>c</abbr></p>": "a b c",
    }
    pages = [
        f"<p>antes</p><ARTICLE><p>{LONG_TEXT}</p>{markup}</ARTICLE><article><p>depois</p></article>"
        for markup in cases
    ]
    assert extract(spark, pages) == [
        ("primary", f"{LONG_TEXT}\n{text}") for text in cases.values()
    ]


def test_short_article_falls_back_to_page_text_without_boilerplate(spark):
    expected = {
        f"<article><p>{'😀' * 201}</p></article>x": ("primary", "😀" * 201),
        f"<article><p>{'&amp;' * 200}</p></article>x": ("fallback", "&" * 200 + " x"),
        "<!DOCTYPE html><head><title>t</title><body>a<header>b</header><div>c": (
            "fallback",
            "a c",
        ),
        "</footer>a<style>p>b{}</style>": ("fallback", "a"),
        "<nav>a</nav> <!-- b": ("none", ""),
        "": ("none", ""),
    }
    assert extract(spark, list(expected)) == list(expected.values())


def test_uses_first_valid_download_per_url(spark):
    downloads = [
        (1, "u", None, 404, "a"),
        (2, "u", None, 200, None),
        (4, "u", None, 200, "c"),
    ]
    downloads += [(3, "u", None, 200, "b"), (5, "v", None, None, "d")]
    result_df = extract_article_text(table(spark, ARTICLE_PAGES, downloads))
    assert values(result_df, "url", "download_id", "text") == [("u", 3, "b")]


def test_handles_very_long_and_malformed_pages(spark):
    rng = random.Random(3)
    fragments = '<|>|</|p|article|nav|script|<!--|-->|="|&#|9|;| '.split("|")
    fuzzed_pages = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    long_pages = [
        "<article>" + "<p>a <b>b</b>" * 30_000,
        "<article><p>" + "<i>a</i>" * 30_000,
        "<p " + 'x="1" ' * 30_000 + ">fim",
    ]
    results = extract(spark, long_pages + fuzzed_pages + ["&#" + "9" * 5000 + ";"])
    assert [text for _, text in results[:3]] == [
        "\n".join(["a b"] * 30_000),
        "a" * 30_000,
        "fim",
    ]
    assert len(results) == 304 and all(text is not None for _, text in results)
