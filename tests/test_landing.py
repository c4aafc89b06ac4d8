"""Tests for validating and unnesting landed pages.

Payloads are synthetic, and many are intentionally malformed.
"""

import json
import random
from xml.etree import ElementTree

from tests.support import feed, make_landed_pages_df, page, values
from townwire.operators import crawls
from townwire.sources import endpoints, landing


def faults(spark, endpoint: str, payloads: list[str | None]) -> list[str | None]:
    pages = make_landed_pages_df(
        spark, *(page(n, endpoint, payload) for n, payload in enumerate(payloads))
    )
    return [
        fault for _, fault in values(landing.parse_payloads(pages), "fetch_id", "fault")
    ]


def generate_corrupted_copies(document: str, insert_chars: str) -> list[str]:
    rng = random.Random(11)
    offsets = range(len(document) + 1)
    return [
        *(document[:n] for n in offsets),
        *(document[:n] + document[n + 1 :] for n in offsets),
        *(document[:n] + rng.choice(insert_chars) + document[n:] for n in offsets),
        *(document + suffix for suffix in [*insert_chars, document, f",{document}"]),
    ]


def test_json_validation_matches_strict_parser(spark):
    def get_expected_fault(payload: str) -> str | None:
        try:
            body = json.loads(payload)
        except ValueError:
            return "malformed"
        if not isinstance(body, dict):
            return "malformed"
        return "api_error" if "error" in body else None

    document = '{"items": [{"id": "a\\n", "score": -1.5, "x": {"error": null}}], "after": true}'
    payloads = generate_corrupted_copies(document, "{}[],:\"'\\ x0\n")
    payloads += [
        "[]",
        "null",
        "7",
        '{"error": null}',
        '{"Error": 1}',
        '{"a": 1, "a": 2}',
        " {} ",
    ]
    assert faults(spark, "reddit hot", payloads) == list(
        map(get_expected_fault, payloads)
    )


def test_feed_validation_matches_strict_parser(spark):
    def get_expected_fault(payload: str) -> str | None:
        try:
            return None if ElementTree.fromstring(payload).tag == "rss" else "malformed"
        except ElementTree.ParseError:
            return "malformed"

    document = (
        '<rss version="2"><channel><title>t</title><item><title><![CDATA[a<b]]></title>'
        "<link>x&amp;y</link><guid>g</guid></item></channel></rss>"
    )
    payloads = generate_corrupted_copies(document, '<>/&" x')
    payloads += ["<rss/>", "<html></html>", "<rssx></rssx>", "{}", "<a><rss></rss></a>"]
    payloads += ['<?xml version="1.0"?>\n<!-- c --><?style x?><rss></rss><!-- d -->\n']
    actual = faults(spark, "news feed", payloads)
    assert [
        xml for xml, fault in zip(payloads, actual) if fault != get_expected_fault(xml)
    ] == []


def test_type_mismatches_parse_as_null_without_affecting_other_values(spark):
    items = [
        {"id": "a", "score": 3.5, "author": "ana", "num_comments": "7"},
        None,
        5,
        {
            "id": 8,
            "score": 2.0,
            "author": {"name": "rui"},
            "num_comments": True,
            "ID": "x",
        },
        {"score": 2**70},
    ]
    pages = make_landed_pages_df(
        spark,
        page(1, "reddit hot", {"items": items}),
        page(2, "reddit hot", {"items": "none"}, page_no=2),
        page(3, "reddit new", {"items": items}),
    )
    result = landing.unnest_pages(pages, endpoints.ALL_ENDPOINTS)
    assert values(result, "pos", "item_id", "likes", "author", "comment_count") == [
        (0, "a", None, None, 7),
        (1, None, None, None, None),
        (2, None, None, None, None),
        (3, "8", 2, "rui", None),
        (4, None, None, None, None),
    ]


def test_feed_fields_come_from_direct_item_children_decoded_and_stripped(spark):
    payload = (
        "<rss><channel><title>canal</title><link>c</link><item/>"
        "<item><title> a &amp; <![CDATA[<b>]]>\xa0</title>"
        "<link> </link><pubDate>007</pubDate></item>"
        "<item><source><title>no</title></source><link>null</link></item></channel></rss>"
    )
    pages = make_landed_pages_df(spark, page(1, "news feed", payload))
    result = landing.unnest_pages(pages, [endpoints.NEWS_FEED])
    assert values(result, "pos", "item_id", "title", "created_at") == [
        (0, None, None, None),
        (1, None, "a & <b>", "007"),
        (2, "null", None, None),
    ]


def test_first_valid_response_supersedes_retry_even_when_empty(spark):
    retry = page(3, "news feed", feed(("l", "t", "d")))
    pages = make_landed_pages_df(
        spark,
        page(1, "news feed", None, status=None),
        page(2, "news feed", feed()),
        retry,
        retry,
        page(4, "news feed", feed(), page_no=2, status=500),
    )
    assert landing.unnest_pages(pages, [endpoints.NEWS_FEED]).count() == 0
    assert values(
        crawls.rejected_pages(pages), "fetch_id", "reason", "recovered", "payload"
    ) == [
        (1, "no_response", True, None),
        (3, "superseded", True, retry["payload"]),
        (4, "http_error", False, feed()),
    ]


def test_crawls_resume_at_first_missing_page(spark):
    crawls_by_name = {
        "whole": [(1, {"after": "x"}), (2, "{"), (2, {"after": ""})],
        "gap": [(0, {}), (1, {}), (2, "{"), (4, {}), (2**31 - 1, {})],
        "late start": [(3, {})],
        "cut": [(1, {"paging": {"next": "u"}}), (1, {})],
        "nothing": [(2, {"error": 1})],
    }
    fetches = [
        (name, *fetch) for name, fetches in crawls_by_name.items() for fetch in fetches
    ]
    pages = [
        page(n, "threads posts", payload, parent_key=name, page_no=page_no)
        for n, (name, page_no, payload) in enumerate(fetches)
    ]
    unfinished = crawls.find_unfinished_crawls(
        make_landed_pages_df(spark, *pages, *pages)
    )
    assert values(
        unfinished, "parent_key", "problem", "resume_page", "n_accepted", "n_failed"
    ) == [
        ("cut", "cut_short", 2, 1, 0),
        ("gap", "gap", 2, 4, 1),
        ("late start", "gap", 1, 1, 0),
        ("nothing", "nothing", 1, 0, 1),
    ]


def test_item_limit_is_applied_per_listing(spark):
    payload = {"items": [{"id": "a"}, {}, {"id": "a"}]}
    pages = make_landed_pages_df(
        spark,
        page(1, "reddit hot", payload, page_no=2),
        page(2, "reddit hot", {"items": [{"id": "z"}] * 2}),
        page(3, "reddit controversial", payload),
    )
    items = landing.unnest_pages(pages, [endpoints.REDDIT_LISTING], ["item_id"])
    top = crawls.top_per_listing(
        items, {("reddit", "hot"): 4, ("reddit", "controversial"): 1}
    )
    assert values(top, "kind", "item_no", "item_id") == [
        ("controversial", 1, "a"),
        *(("hot", n, item_id) for n, item_id in enumerate(["a", None, "a", "z"], 1)),
    ]
