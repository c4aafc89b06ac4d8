"""Tests for late-arriving pages, which land after the next run has been ingested.

All posts are synthetic.
"""

import pytest

from tests.support import (
    feed,
    get_file_mtimes,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire.plans import collection, reddit
from townwire.plans.ingest import QUARANTINE
from townwire.schemas import INPUT_TABLES
from townwire.sources.store import Store


@pytest.fixture
def daily(spark, tmp_path):
    """Provide a runner that lands and incrementally ingests each daily batch of pages in order.

    The runner returns the result of the last batch.
    """

    def ingest(source: str):
        return collection.ingest_source(
            spark, source, tmp_path, tmp_path / "out", only_new=True
        )

    def run_batches(source: str, *batches: list[dict]):
        for name in ("news_links", "article_pages"):
            table(spark, INPUT_TABLES[name], []).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        for pages in batches:
            make_landed_pages_df(spark, *pages).write.parquet(
                f"{tmp_path}/landed_pages.parquet", "append"
            )
            result = ingest(source)
        return result

    run_batches.again = ingest
    return run_batches


def test_late_thread_is_joined_to_on_time_search_page(daily, tmp_path):
    def make_search_page(fetch_id: int, uri: str, run_id: int) -> dict:
        return page(
            fetch_id, "bluesky search", {"posts": [{"uri": uri}]}, run_id=run_id
        )

    on_time = [
        make_search_page(3, "b", 2),
        page(4, "bluesky thread", {}, parent_key="b", run_id=2),
    ]
    late = page(2, "bluesky thread", {}, parent_key="a")
    result = daily("bluesky", [make_search_page(1, "a", 1), *on_time], [late])
    assert values(result.archive.records, "platform_id", "run_id") == [
        ("a", 1),
        ("b", 2),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    daily.again("bluesky")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_feed_is_archived(daily):
    late, on_time = (
        page(n, "news feed", feed((f"link{n}", "t", "d")), run_id=n) for n in (1, 2)
    )
    assert values(daily("news", [on_time], [late]).archive.records, "link") == [
        "link1",
        "link2",
    ]


def test_late_reddit_pages_use_per_run_high_water_mark_and_join_to_posts(
    spark, daily, tmp_path
):
    def make_listing_page(fetch_id: int, run_id: int, *posts: tuple) -> dict:
        items = [dict(zip(("id", "title", "created_utc"), post)) for post in posts]
        return page(
            fetch_id, "reddit hot", {"items": items}, run_id=run_id, page_no=fetch_id
        )

    on_time = [
        make_listing_page(1, 1, ("a", "A", 10)),
        make_listing_page(2, 2, ("b", "B", 20)),
    ]
    on_time.append(make_listing_page(5, 3, ("repost", "C", 30)))
    late = [
        make_listing_page(3, 2, ("old", "O", 10), ("c", "C", 15), ("d", "D", 16)),
        page(4, "reddit comments", {"items": [{"id": "x"}]}, parent_key="b", run_id=2),
    ]
    result = daily("reddit", on_time, late)
    assert values(result.history.records, "platform_id") == [
        "a",
        "b",
        "c",
        "d",
        "repost",
    ]
    assert values(result.archive.records, "platform_id") == ["a", "b", "d", "repost"]
    store = Store(spark, tmp_path / "out")
    for posts in (result.history, result.archive):
        posts_with_comments = posts.records.filter("n_comments > 0")
        assert values(posts_with_comments, "platform_id", "comments.comment_id") == [
            ("b", ["x"])
        ]
    assert values(result.added.records, "platform_id") == ["d"]
    assert store.read(QUARANTINE).isEmpty()
    assert values(store.read(reddit.HIGH_WATER_MARKS), "mark") == [30]


def test_late_comments_are_added_to_stored_video(daily):
    thread = {"snippet": {"topLevelComment": {"id": "t"}}}
    on_time = [
        page(1, "youtube search", {"items": [{"id": {"videoId": "v"}}]}),
        page(
            2,
            "youtube videos",
            {"items": [{"id": "v", "statistics": {"commentCount": "1"}}]},
        ),
        page(4, "youtube search", {}, run_id=2),
    ]
    late = page(3, "youtube comment_threads", {"items": [thread]}, parent_key="v")
    archive = daily("youtube", on_time, [late]).archive
    assert values(archive.nested(), "platform_id", "comments.comment_id") == [
        ("v", ["t"])
    ]


def test_late_page_completes_snapshot_unless_superseded_by_later_run(daily):
    def make_posts_page(fetch_id: int, municipality: str, run_id: int) -> dict:
        payload = {"data": [{"id": str(fetch_id)}]}
        metadata = {"municipality": municipality, "run_id": run_id, "page_no": fetch_id}
        return page(fetch_id, "facebook posts", payload, **metadata)

    on_time = [
        make_posts_page(1, "Alvor", 1),
        make_posts_page(3, "Sé", 1),
        make_posts_page(5, "Sé", 2),
    ]
    result = daily(
        "facebook",
        on_time,
        [make_posts_page(2, "Alvor", 1), make_posts_page(4, "Sé", 1)],
    )
    assert values(result.archive.records, "platform_id") == ["1", "2", "5"]
