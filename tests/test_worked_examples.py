"""Test queries on small synthetic inputs against hand-computed expected results."""

from datetime import UTC, date, datetime

import pytest

from tests.support import (
    read_csv_rows,
    feed,
    read_json_records,
    make_landed_pages_df,
    page,
    values,
)
from tests.test_jobs import assert_files_unchanged, rows, interrupt_before_publish
from townwire.operators.periods import SearchCalendar
from townwire.plans import accounts
from townwire.plans import news as news_job
from townwire.plans.ingest import QUARANTINE
from townwire.queries import ingests, news, pages, reddit, streets, videos
from townwire.sources.store import Store


def day(day_of_month: int) -> datetime:
    return datetime(2026, 7, day_of_month, tzinfo=UTC)


def make_video_search_page(fetch_id: int, *video_ids: str | None, **columns) -> dict:
    payload = {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
    return page(fetch_id, "youtube search", payload, **columns)


def test_instagram_flattens_latest_run_with_media(answer):
    media = {
        "id": "m",
        "permalink": "u",
        "timestamp": "t",
        "like_count": 4,
        "comments_count": 9,
    }
    media |= {"media_type": "IMAGE", "media_url": "i"}
    comment = {"id": "c", "username": "ana", "text": " olá ", "like_count": 1}
    actual = answer(
        ingests.ingest_instagram,
        landed_pages=[
            page(1, "instagram media", {"data": [{"id": "old"}]}),
            page(2, "instagram comments", {"data": [{"id": "stale"}]}, parent_key="m"),
            page(
                3,
                "instagram media",
                {"data": [media, {"id": "n", "caption": "x"}]},
                run_id=2,
            ),
            page(
                4, "instagram comments", {"data": [comment]}, parent_key="m", run_id=2
            ),
            page(
                5,
                "instagram comments",
                {"data": [{}]},
                parent_key="m",
                run_id=2,
                page_no=2,
            ),
            page(6, "instagram media", {"data": []}, run_id=3),
        ],
    )
    assert actual == [
        ("Alvor", 1, 1, "m", "u", "", "t", "IMAGE", "i", 4, 9, "c", "ana", " olá ", 1),
        ("Alvor", 1, 2, "m", "u", "", "t", "IMAGE", "i", 4, 9, None, None, None, None),
        ("Alvor", 2, 0, "n", None, "x", *[None] * 9),
    ]


def test_threads_keeps_duplicate_posts_with_their_replies(answer):
    post = {"id": "p", "username": "rui", "permalink": "u", "timestamp": "t"}
    post |= {"like_count": 1, "reply_count": 2, "repost_count": 3, "quote_count": 4}
    reply = {
        "id": "r",
        "username": "ana",
        "text": "sim",
        "permalink": "v",
        "like_count": 5,
    }
    actual = answer(
        ingests.ingest_threads,
        landed_pages=[
            page(1, "threads posts", {"data": [post, {"text": "só"}, post]}),
            page(2, "threads replies", {"data": [reply]}, parent_key="p"),
            page(
                3,
                "threads replies",
                {"data": [reply]},
                parent_key="p",
                municipality="Sé",
            ),
        ],
    )
    assert actual == [
        (
            "Alvor",
            1,
            1,
            "p",
            "rui",
            "u",
            "",
            "t",
            1,
            2,
            3,
            4,
            "r",
            "ana",
            "sim",
            "v",
            5,
        ),
        ("Alvor", 2, 0, None, None, None, "só", *[None] * 10),
        (
            "Alvor",
            3,
            1,
            "p",
            "rui",
            "u",
            "",
            "t",
            1,
            2,
            3,
            4,
            "r",
            "ana",
            "sim",
            "v",
            5,
        ),
    ]


@pytest.mark.parametrize(
    "ingest, posts, children",
    [
        (accounts.ingest_instagram, "instagram media", "instagram comments"),
        (accounts.ingest_threads, "threads posts", "threads replies"),
    ],
)
def test_snapshot_is_replaced_atomically(spark, tmp_path, ingest, posts, children):
    def run_ingest(*landed_pages: dict) -> list:
        ingest(make_landed_pages_df(spark, *landed_pages), tmp_path)
        records = read_json_records(spark, tmp_path / "archive")
        return [
            (row["platform_id"], [c["comment_id"] for c in row["comments"]])
            for row in records
        ]

    replies_page = page(
        2, children, {"data": [{"id": "z"}, {"id": "y"}]}, parent_key="a"
    )
    newer_page = page(4, posts, {"data": [{"id": "b"}]}, run_id=3)
    assert run_ingest(page(1, posts, {"data": [{"id": "a"}]}), replies_page) == [
        ("a", ["z", "y"])
    ]
    interrupt_before_publish(lambda: run_ingest(newer_page))
    assert run_ingest(page(3, posts, None, status=500, run_id=2)) == [("a", ["z", "y"])]
    assert run_ingest(newer_page) == [("b", [])]
    assert values(Store(spark, tmp_path).read(QUARANTINE), "reason") == ["http_error"]


def test_backfill_reports_per_month_and_is_restartable_and_idempotent(spark, tmp_path):
    feed_xml = feed(
        ("a", "A - Sol", "2026-01-31T23:30:00-01:00"),
        ("a", "again", "2026-01-05"),
        ("b", "B", "10/03/2026"),
        ("stored", "S", "2026-02-28"),
        ("early", "E", "2025-12-31"),
        ("late", "L", "2026-03-11"),
        ("untitled", None, "2026-02-02"),
    )
    inputs = (
        make_landed_pages_df(
            spark,
            page(1, "news feed", feed_xml),
            page(2, "news feed", "<rss>", page_no=2),
        ),
        rows(spark, "news_links", {"link": "a", "url": "u"}),
        rows(
            spark,
            "article_pages",
            dict(download_id=1, url="u", status=200, html="<p>corpo"),
        ),
    )
    archive_df = rows(
        spark, "post_archive", {"record_no": 1, "dataset": "news", "link": "stored"}
    )
    calendar = SearchCalendar(date(2026, 3, 10), date(2026, 1, 1))

    def run_backfill() -> list:
        report_df = news_job.backfill_news(*inputs, tmp_path, calendar, archive_df)
        return values(report_df, "day(period_end)", *report_df.columns[2:])

    interrupt_before_publish(run_backfill)
    assert run_backfill() == [(10, 1, 0, 1, 0), (28, 2, 1, 1, 1), (31, 0, 0, 0, 0)]
    assert_files_unchanged(run_backfill, tmp_path)
    assert run_backfill() == [(10, 1, 1, 0, 0), (28, 2, 2, 0, 0), (31, 0, 0, 0, 0)]
    records = read_json_records(spark, tmp_path / "archive")
    assert [
        (row["link"], row["url"], row["source_name"], row["text"]) for row in records
    ] == [
        ("b", None, "", ""),
        ("a", "u", "Sol", "corpo"),
        ("stored", None, None, None),
    ]
    assert len(read_csv_rows(spark, tmp_path / "archive_csv")) == 3
    assert values(Store(spark, tmp_path).read(QUARANTINE), "reason") == [
        "malformed",
        "no_title",
    ]


def test_video_cap_counts_search_results_and_skips_excess(answer):
    details = [
        {"id": video_id, "statistics": {"commentCount": "1"}} for video_id in ("c", "b")
    ]
    threads = [
        {"items": [{"snippet": {"topLevelComment": {"id": id_}}}]} for id_ in "xy"
    ]
    actual = answer(
        lambda spark, data_dir: ingests.ingest_youtube_capped(spark, data_dir, cap=3),
        *("video_id", "status", "municipality", "n_added", "n_comments"),
        landed_pages=[
            make_video_search_page(1, "old", "no details", "b", "c"),
            page(2, "youtube videos", {"items": details}),
            page(3, "youtube comment_threads", threads[0], parent_key="b"),
            page(4, "youtube comment_threads", threads[1], parent_key="c"),
        ],
        stored_videos=[(1, "Alvor", "old")],
        stored_comments=[(1, "c", "orphan"), (2, "b", "earlier")],
    )
    assert actual == [
        ("b", "added", "Alvor", 1, 2),
        ("c", "over_cap", "Alvor", 0, 1),
        ("old", "stored", "Alvor", 0, 0),
    ]


def test_unify_posts_keeps_latest_version_of_each_post(answer):
    def make_reddit_post(score: int) -> dict:
        return {
            "id": "a",
            "selftext": "<b>olá</b> #1",
            "created_utc": 86400.9,
            "score": score,
        }

    actual = answer(
        pages.unify_posts,
        *(
            "source",
            "run_id",
            "author",
            "text",
            "created_at",
            "unix_seconds(created_ts)",
            "likes",
        ),
        landed_pages=[
            page(1, "reddit hot", {"items": [make_reddit_post(1)]}),
            page(
                2,
                "reddit hot",
                {"items": [make_reddit_post(2), make_reddit_post(3)]},
                run_id=2,
            ),
            page(3, "youtube videos", {"items": [{"id": "a"}, {"id": ""}]}),
            page(4, "news feed", feed(("a", "t", "ontem"))),
        ],
    )
    assert actual == [
        ("news", 1, None, "", "ontem", None, None),
        ("reddit", 2, "Deleted", "olá 1", "1970-01-02 00:00:00", 86400, 2),
        ("youtube", 1, None, "", None, None, 0),
    ]


def test_flags_pages_after_first_page_without_new_posts(answer):
    def make_search_page(fetch_id: int, run_id: int, page_no: int, *uris: str) -> dict:
        payload = {"posts": [{"uri": uri} for uri in uris]}
        return page(fetch_id, "bluesky search", payload, run_id=run_id, page_no=page_no)

    actual = answer(
        pages.page_yield,
        *("fetch_id", "n_items", "n_new", "after_stop"),
        landed_pages=[
            make_search_page(1, 1, 1, "a", "a", "seen", ""),
            make_search_page(2, 1, 2),
            make_search_page(3, 2, 1, "a"),
            make_search_page(4, 2, 2, "b"),
        ],
        ingest_state=[("bluesky", "Sé", "seen"), ("reddit", "Sé", "b")],
    )
    assert actual == [
        (1, 4, 2, False),
        (2, 0, 0, False),
        (3, 1, 0, False),
        (4, 1, 1, True),
    ]


def test_unseen_video_ids_form_batches_of_50_in_arrival_order(answer):
    video_ids = [f"v{n}" for n in range(51, 0, -1)]
    actual = answer(
        videos.video_id_batches,
        landed_pages=[
            make_video_search_page(1, video_ids[50], video_ids[0], run_id=2),
            make_video_search_page(2, "stored", None, "", *video_ids[:50]),
            make_video_search_page(3, video_ids[0], municipality="Sé"),
            make_video_search_page(4, "stored", municipality="Tavira"),
        ],
        stored_videos=[(1, "Faro", "stored")],
    )
    assert actual == [
        ("Alvor", 0, 50, ",".join(video_ids[:50])),
        ("Alvor", 1, 1, "v1"),
        ("Sé", 0, 1, "v51"),
    ]


def test_run_summary_aggregates_per_source_and_per_run(answer):
    killed_attempt = (3, 1, "Sé", "news", day(9), None, None, None)
    run_log = [
        (1, 1, "Alvor", "news", day(2), "erro", 1.5, "first"),
        (2, 1, "Alvor", "news", day(2), "erro", 2.0, "tie"),
        killed_attempt,
        killed_attempt,
        (4, 1, "Alvor", "reddit", day(3), "sucesso", 4.0, "a mere warning"),
        (5, 2, "Alvor", "news", day(4), "sucesso", None, None),
    ]
    assert answer(pages.run_summary, run_log=run_log) == [
        (1, "run", "", 4, 3, "ERRO", 7.5, "tie"),
        (1, "source", "news", 3, 3, "ERRO", 3.5, "tie"),
        (1, "source", "reddit", 1, 0, "OK", 4.0, None),
        (2, "run", "", 1, 0, "OK", 0.0, None),
        (2, "source", "news", 1, 0, "OK", 0.0, None),
    ]


def test_failure_streak_skips_missing_runs_and_ends_on_any_success(answer):
    attempts = [
        (1, "erro"),
        (1, None),
        (3, "erro"),
        (4, "erro"),
        (4, "sucesso"),
        (5, "erro"),
    ]
    attempts += [(6, "sucesso"), (7, None), (9, "erro")]
    run_log = [
        (n, run_id, "Sé", "news", day(1), status)
        for n, (run_id, status) in enumerate(attempts)
    ]
    assert answer(pages.failure_streaks, run_log=run_log + run_log[:1]) == [
        ("Sé", "news", 1, 3, 2, 3, False),
        ("Sé", "news", 7, 9, 2, 2, True),
    ]


def test_assigns_posts_to_periods_by_utc_date(answer):
    dates = [
        "29/06/2026",
        "2026-06-29T00:30:00+01:00",
        "2026-07-07",
        "2024-12-31",
        "ontem",
    ]
    records = [
        {"record_no": n, "dataset": "d", "created_at": text}
        for n, text in enumerate(dates)
    ]
    june = date(2026, 6, 1), date(2026, 6, 30)
    assert answer(news.assign_periods, post_archive=records) == [
        (0, "backfill", *june, "d", date(2026, 6, 29)),
        (0, "recent", date(2026, 6, 29), date(2026, 7, 6), "d", date(2026, 6, 29)),
        (1, "backfill", *june, "d", date(2026, 6, 28)),
    ]


def test_search_urls_cover_19_months_and_recent_week_per_municipality(answer):
    actual = answer(news.news_search_urls, run_log=[(n, n, "São Brás") for n in (1, 2)])
    url_template = "https://news.example/rss/search?q=são+brás+after:{}+before:{}"
    url_template += "&hl=pt-PT&gl=PT&ceid=PT:pt"
    assert len(actual) == 20
    assert [(row[1], row[4]) for row in (actual[1], *actual[-2:])] == [
        ("backfill", url_template.format("2025-02-01", "2025-02-28")),
        ("backfill", url_template.format("2026-07-01", "2026-07-06")),
        ("recent", url_template.format("2026-06-29", "2026-07-06")),
    ]


def test_engagement_growth_compares_first_and_last_observed_likes(answer):
    def make_search_page(run_id: int, fetch_day: int, *posts: tuple) -> dict:
        payload = {"posts": [{"uri": uri, "like_count": likes} for uri, likes in posts]}
        return page(
            run_id, "bluesky search", payload, run_id=run_id, fetched_at=day(fetch_day)
        )

    landed_pages = [
        make_search_page(1, 1, ("a", 10), ("a", 99), ("once", 1), ("once", 2)),
        make_search_page(2, 5, ("a", 4), ("b", 1), ("once", None)),
        make_search_page(3, 5, ("a", None), ("b", 3)),
    ]
    assert answer(pages.engagement_growth, landed_pages=landed_pages) == [
        ("bluesky", "a", 2, 10, 4, -6, -1.5),
        ("bluesky", "b", 2, 1, 3, 2, None),
    ]


def test_post_is_lost_only_if_never_past_watermark_and_not_archived(answer):
    def make_listing_page(fetch_id: int, *posts: tuple, **columns) -> dict:
        items = [
            {"id": post_id, "title": "t", "created_utc": ts} for post_id, ts in posts
        ]
        return page(fetch_id, "reddit hot", {"items": items}, **columns)

    actual = answer(
        reddit.posts_lost_to_mark,
        landed_pages=[
            make_listing_page(
                1, ("equal", 100), ("passes", 130), ("stored", 5), ("elsewhere", 6)
            ),
            make_listing_page(
                2, ("late", 110.5), ("passes", 130), ("equal", 100), run_id=2
            ),
            make_listing_page(
                3, ("elsewhere", 6), ("timeless", None), municipality="Sé"
            ),
        ],
        ingest_state=[("reddit", "Alvor", None, 100.0), ("reddit", "Alvor", None, 7.0)],
        post_archive=[{"record_no": 1, "dataset": "reddit", "platform_id": "stored"}],
    )
    assert actual == [("equal", 1, "Alvor", "t", 0.0), ("late", 2, "Alvor", "t", 19.5)]


def test_comment_coverage_compares_declared_and_distinct_stored_counts(answer):
    declared_counts = [("a", 2), ("a", 9), ("b", None), ("c", 1), ("", 1)]
    comments = [("a", "x", None), ("a", "x", ""), ("a", "y", "x"), ("a", "", "gone")]
    comments += [("b", "z", "x"), ("d", "w", None), (None, "v", None)]
    actual = answer(
        videos.comment_coverage,
        stored_videos=[
            {"line_no": n, "video_id": video_id, "comments_count": count}
            for n, (video_id, count) in enumerate(declared_counts)
        ],
        stored_comments=[(n, *comment) for n, comment in enumerate(comments)],
    )
    assert actual == [
        ("a", 2, 4, 2, 1, "complete"),
        ("b", 0, 1, 1, 1, "over"),
        ("c", 1, 0, 0, 0, "short"),
        ("d", None, 1, 1, 0, "no_video"),
    ]


def test_payload_profile_reports_field_missing_from_a_run(answer):
    first_page = page(1, "reddit hot", {"items": [{"id": "a"}, {"id": None}, 7]})
    second_page = page(
        2, "reddit hot", {"items": [{"id": "a", "flair": {"deep": 1}}]}, run_id=2
    )
    assert answer(
        pages.payload_field_census, landed_pages=[first_page, second_page]
    ) == [
        ("reddit", "hot", 1, "flair", 3, 0, 0),
        ("reddit", "hot", 1, "id", 3, 2, 1),
        ("reddit", "hot", 2, "flair", 1, 1, 0),
        ("reddit", "hot", 2, "id", 1, 1, 0),
    ]


def test_audits_overrides_against_postcode_list_and_registry(answer):
    actual = answer(
        streets.audit_postcode_overrides,
        *("postcode", "effect", "n_lines"),
        parish_lookups=[(n, "Alvor", "override", n, None, "SÉ") for n in (1, 2, 3, 4)],
        postcode_parishes=[(1, 1, "d", "Alvor", "Sé"), (2, 2, "d", "Alvor", "Luz")],
        postal_registry=[
            {"cp4": "0", "cp3": cp3, "art_desig": "Adro"} for cp3 in "1223"
        ],
    )
    assert actual == [
        (1, "redundant", 1),
        (2, "corrects", 2),
        (3, "fills_gap", 1),
        (4, "unused", 0),
    ]


def test_area_alias_suggests_parish_with_most_matching_streets(answer):
    def make_area_page(fetch_id: int, area_name: str, *ways: str) -> dict:
        elements = [{"tags": {"name": way, "highway": "yes"}} for way in ways]
        return page(fetch_id, "map ways", {"elements": elements}, parent_key=area_name)

    street_parishes = [
        ("Adro", "SÉ"),
        ("Pátio", "SÉ"),
        ("Beco", "LUZ"),
        ("Largo", "LUZ"),
        ("Largo", "SÉ"),
    ]
    actual = answer(
        streets.suggest_area_aliases,
        landed_pages=[
            make_area_page(1, "centro", "ADRO", "Patio", "Beco", "Largo", "Nova"),
            make_area_page(2, "serra", "Nova"),
            make_area_page(3, "known", "Adro"),
        ],
        parish_lookups=[(1, "Alvor", "alias", None, "known", "SÉ")],
        stored_streets=[
            (n, "Alvor", *street) for n, street in enumerate(street_parishes)
        ],
    )
    assert actual == [("Alvor", "centro", 5, "SÉ", 2), ("Alvor", "serra", 1, None, 0)]
