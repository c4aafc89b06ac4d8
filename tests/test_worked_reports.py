"""Test reports and worklists on small synthetic inputs against hand-computed expected results."""

from datetime import date

from tests.support import feed, page
from townwire.queries import archives, news, pages, streets, videos


def records(*rows: dict, **common_fields: object) -> list[dict]:
    """Build archive records numbered from 1."""
    defaults = {"dataset": "news", "municipality": "Alvor", **common_fields}
    return [{"record_no": n, **defaults, **row} for n, row in enumerate(rows, 1)]


def number_street_lines(*lines: tuple) -> list[tuple]:
    return [(n, *line) for n, line in enumerate(lines, 1)]


def test_unnest_comments_keeps_nulls_duplicates_and_posts_without_comments(answer):
    comment = {"comment_id": "c", "text": " olá "}
    archive = records(
        {"comments": None},
        {"comments": [], "platform_id": "p", "created_at": "ontem", "text": ""},
        {
            "comments": [comment, None, comment, {"comment_id": "", "likes": 1}],
            "platform_id": "p",
        },
    )
    assert answer(archives.unnest_comments, post_archive=archive) == [
        (1, 0, None, None, None, "", ""),
        (2, 0, "p", "ontem", "", "", ""),
        (3, 1, "p", None, None, "c", " olá "),
        (3, 2, "p", None, None, None, None),
        (3, 3, "p", None, None, "c", " olá "),
        (3, 4, "p", None, None, "", None),
    ]


def test_counts_distinct_streets_per_parish_and_omits_blank_from_parish_count(answer):
    lines = number_street_lines(
        ("Alvor", "Rua A", "SÉ"),
        ("Alvor", "Rua A", "SÉ"),
        ("Alvor", "rua A", "SÉ"),
        ("Alvor", "Rua A", "MONTE"),
        ("Alvor", "Beco", None),
        ("Alvor", "Beco", ""),
        ("Vila", "Rua A", None),
    )
    assert answer(streets.streets_per_parish, stored_streets=lines) == [
        ("Alvor", "municipality", "", 4, 2),
        ("Alvor", "parish", "", 1, 0),
        ("Alvor", "parish", "MONTE", 1, 1),
        ("Alvor", "parish", "SÉ", 2, 1),
        ("Vila", "municipality", "", 1, 0),
        ("Vila", "parish", "", 1, 0),
    ]


def test_parents_with_declared_comments_are_pending_until_a_page_is_accepted(answer):
    def make_details_page(fetch_id: int, run_id: int, **counts: str | None) -> dict:
        items = [
            {"id": video_id, "statistics": {"commentCount": n}}
            for video_id, n in counts.items()
        ]
        return page(fetch_id, "youtube videos", {"items": items}, run_id=run_id)

    reply_counts = [("t", 3), ("quiet", 0), ("", 5)]
    threads = [
        {"snippet": {"totalReplyCount": n, "topLevelComment": {"id": id_}}}
        for id_, n in reply_counts
    ]
    landed_pages = [
        make_details_page(1, 1, v="7", w="1", none="0", unknown=None),
        make_details_page(2, 2, v="4"),
        page(3, "youtube comment_threads", {"items": threads}, parent_key="v"),
        page(4, "youtube comment_threads", {}, parent_key="v"),
        page(
            5,
            "youtube comment_threads",
            {},
            parent_key="v",
            run_id=9,
            municipality="Sé",
        ),
        page(6, "youtube comment_threads", {}, parent_key="w", status=403),
    ]
    assert answer(videos.comment_fetch_worklist, landed_pages=landed_pages) == [
        ("comment_threads", "v", 7, 2, False),
        ("comment_threads", "w", 1, 0, True),
        ("replies", "t", 3, 0, True),
    ]


def test_reconcile_seen_state_reports_unmatched_ids_with_recovery_run(answer):
    seen_state = [
        ("bluesky", town, id_)
        for id_ in ("both", "lost", "", None)
        for town in ("Alvor", "Sé")
    ]
    posts = [{"platform_id": id_} for id_ in ("both", "unmarked", "unmarked", "")]
    actual = answer(
        pages.reconcile_seen_state,
        ingest_state=[*seen_state, ("reddit", "Alvor", "unmarked")],
        post_archive=records(
            *posts, dict(platform_id="lost", dataset="news"), dataset="bluesky"
        ),
        landed_pages=[
            page(
                run_id,
                "bluesky search",
                {"posts": [{"uri": "lost"}]},
                run_id=run_id,
                status=status,
            )
            for run_id, status in ((1, 200), (2, 200), (3, 500))
        ],
    )
    assert actual == [
        ("lost", "seen_not_stored", 2),
        ("unmarked", "stored_not_seen", None),
    ]


def test_frequent_commenter_threshold_is_one_tenth_of_a_percent(answer):
    authors = (
        ["bot"] * 500
        + ["Bot"] * 4
        + [f"once {n}" for n in range(3496)]
        + ["", None] * 300
    )
    comments = [{"line_no": n, "author": author} for n, author in enumerate(authors)]
    actual = answer(videos.approx_frequent_commenters, stored_comments=comments)
    assert actual == [("Bot", 4, 4000), ("bot", 500, 4000)]


def test_reddit_posts_are_deduplicated_and_joined_to_articles_by_url(answer):
    def make_reddit_post(
        post_id: str, url: str, upvotes: int | None, n_comments: int | None
    ) -> dict:
        post = {"dataset": "reddit", "platform_id": post_id, "url": url}
        return post | {
            "metrics": {"upvotes": upvotes},
            "comments": n_comments and [{}] * n_comments,
        }

    archive = records(
        {"url": "u?from=feed", "title": "first", "source_name": "Sol"},
        {"url": "u", "title": "second"},
        {"url": "?x", "title": "no address"},
        {"url": "v", "title": "not shared"},
        make_reddit_post("a", "u#top?", 5, 2),
        make_reddit_post("a", "v", 100, 1),
        make_reddit_post("b", "u", None, None),
        make_reddit_post("", "u", 100, 1),
        make_reddit_post("c", "U", 100, 1),
        make_reddit_post("d", "#", 100, 1),
    )
    assert answer(archives.news_shared_on_reddit, post_archive=archive) == [
        ("u", "first", "Sol", 2, 5, 2)
    ]


def test_clusters_story_records_transitively_by_id_url_and_title(answer):
    archive = records(
        {"platform_id": "a", "title": ""},
        {"platform_id": "a", "url": "u", "municipality": "Sé"},
        {"url": "u", "title": "t", "dataset": "reddit"},
        {"title": "t", "dataset": "reddit"},
        {"title": "t", "url": ""},
        {"title": "t", "url": "", "dataset": "reddit", "municipality": "Sé"},
        {"platform_id": "a", "dataset": "bluesky"},
        {"platform_id": "", "title": ""},
    )
    assert answer(archives.same_story_groups, post_archive=archive) == [
        *((n, 1, 4, 2) for n in (1, 2, 3, 4)),
        *((n, n, 1, 1) for n in (5, 6, 7, 8)),
    ]


REGISTRY = {
    "postal_registry": [
        dict(zip(("line_no", "cp4", "cp3", "localidade", "art_desig"), line))
        for line in number_street_lines(
            ("1000", "1", "Alvor", "Direita"),
            ("1000", "001", "Alvor", " nan "),
            ("1000", "2", "b", "Nova"),
            ("1000", " 2", "Z", "Nova"),
            ("1000", "3", "Monte", "Velha"),
            ("1000", "3", "Monte", None),
            ("1000", "3", "Adro", "Velha"),
            ("1000", "4", None, "Alta"),
            ("1000", "5", "Vale", "Baixa"),
            ("10x0", "1", "Alvor", None),
        )
    ],
    "postcode_parishes": [
        (1, 1000001, "F", "Alvor", "Sé"),
        (2, 1000002, "F", "Alvor", " "),
    ],
    "parish_lookups": [(1, "Alvor", "override", 1000005, None, "VALE")],
}


def test_postcodes_without_parish_report_most_frequent_locality(answer):
    assert answer(streets.postcodes_without_parish, **REGISTRY) == [
        (1000002, "blank_parish", 2, "Z"),
        (1000003, "unlisted", 3, "Monte"),
        (1000004, "unlisted", 1, None),
    ]


def test_dropped_registry_lines_report_first_matching_reason(answer):
    assert answer(streets.dropped_registry_lines, **REGISTRY) == [
        (2, 1000001, "", "no_street"),
        (5, 1000003, "Velha", "unlisted_postcode"),
        (6, 1000003, "", "no_street"),
        (7, 1000003, "Velha", "unlisted_postcode"),
        (8, 1000004, "Alta", "unlisted_postcode"),
        (10, None, "", "bad_postcode"),
    ]


def test_spelling_variants_differ_only_in_case_accents_and_surrounding_spaces(answer):
    lines = number_street_lines(
        ("Alvor", "Rua da Sé", None),
        ("Alvor", "Rua da Sé", ""),
        ("Alvor", "Rua da Se\u0301", None),
        ("Alvor", "RUA DA SE ", ""),
        ("Alvor", "Rua  da Sé", ""),
        ("Alvor", "rua da sé", "MONTE"),
        ("Alvor", "rua da sé", "MONTE"),
        ("Vila", "rua da se", ""),
    )
    assert answer(streets.street_spelling_variants, stored_streets=lines) == [
        ("Alvor", "", street, "rua da se", "RUA DA SE ", n_lines)
        for street, n_lines in (
            ("RUA DA SE ", 1),
            ("Rua da Se\u0301", 1),
            ("Rua da Sé", 2),
        )
    ]


def test_mentions_are_counted_per_parish_and_utc_week(answer):
    street_parishes = (
        ("Rua A", "SÉ"),
        ("Rua B", "SÉ"),
        ("Largo", "SÉ"),
        ("Largo", "MONTE"),
    )
    archive = records(
        {"title": "Rua B", "text": "rua a, RUA Á", "created_at": "2026-07-06"},
        {"text": "na Rua B", "created_at": "2026-07-12T23:59:59Z"},
        {"text": "Rua B e Rua A", "created_at": "2026-07-06T00:30:00+01:00"},
        {"text": "no Largo", "created_at": "2026-07-06"},
        {"text": "Rua A", "created_at": "ontem"},
        {"text": "Rua A", "created_at": "2026-07-06", "municipality": "Vila"},
    )
    lines = number_street_lines(*(("Alvor", *street) for street in street_parishes))
    assert answer(
        streets.parish_weekly_mentions, post_archive=archive, stored_streets=lines
    ) == [
        ("Alvor", "SÉ", date(2026, 6, 29), 1, 2, "rua a"),
        ("Alvor", "SÉ", date(2026, 7, 6), 2, 2, "rua b"),
    ]


TITLES = {
    "a": "A - Sol",
    "b": "B - x -  Sol",
    "c": "C - Sol",
    "d": "D - Sol",
    "e": "E",
    "f": None,
}
LINKS = {
    "landed_pages": [
        page(
            1,
            "news feed",
            feed(*((link, title, "d") for link, title in TITLES.items())),
        ),
        page(
            2,
            "news feed",
            feed(("a", "A - Lua", "d"), (None, "G - Lua", "d")),
            run_id=2,
        ),
    ],
    "news_links": [
        ("a", "long"),
        ("a", "z"),
        ("b", "long"),
        ("c", "short"),
        ("d", "gone"),
    ]
    + [("e", None)] * 2,
    "article_pages": [
        (1, "long", None, 200, f"<article><p>{'palavra ' * 40}</p></article>"),
        (2, "short", None, 200, "<p>pouco</p>"),
        (3, "gone", None, 404, "<p>erro</p>"),
        (4, "gone", None, 200, None),
        (5, "gone", None, None, None),
    ],
}


def test_publisher_coverage_tracks_links_through_body_extraction(answer):
    actual = answer(news.publisher_coverage, **LINKS)
    assert actual == [("", 2, 0, 0, 0, 0), ("Sol", 4, 4, 3, 2, 1)]


def test_article_worklist_reports_retry_step_for_unfetched_links(answer):
    assert answer(news.article_fetch_worklist, **LINKS) == [
        ("d", "gone", "download", 3),
        ("e", None, "resolve", 2),
        ("f", None, "resolve", 0),
    ]
