"""Tests for streaming jobs with a restart per input batch and batch replay. Posts are synthetic."""

import itertools
from datetime import UTC, datetime

import pytest

from tests.support import (
    list_data_files,
    feed,
    get_file_mtimes,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire.schemas import INGEST_STATE, LANDED_PAGES, POST_ARCHIVE
from townwire.sources.store import Store
from townwire.streaming import archives, monitors, posts
from townwire.streaming.runtime import read_appended, read_inbox


@pytest.fixture
def run_stream(spark, tmp_path):
    """Provide a runner that restarts a job for each input batch and returns its output directory."""

    def run(job, batches, schema=LANDED_PAGES, **job_kwargs):
        inbox = tmp_path / "inbox"
        output = tmp_path / "output"
        for batch_no, rows in enumerate(batches):
            table(spark, schema, rows).coalesce(1).write.parquet(
                str(inbox / str(batch_no))
            )
            assert job(
                read_inbox(spark, inbox, schema), output, **job_kwargs
            ).awaitTermination(120)
            if batch_no == 0:
                # Simulate a crash between writing the output and committing the checkpoint.
                (output / "_progress" / "commits").rename(tmp_path / "unrecorded")
        return output

    return run


def search(fetch_id: int, *uris: str, **columns) -> dict:
    results = [{"uri": uri, "like_count": fetch_id} for uri in uris]
    return page(fetch_id, "bluesky search", {"posts": results}, **columns)


def test_each_post_is_emitted_once(spark, run_stream):
    failed_page = page(3, "bluesky search", {"posts": [{"uri": "c"}], "error": 1})
    same_ids_page = page(4, "reddit hot", {"items": [{"id": "a"}, {"id": "seen"}]})
    state_df = table(spark, INGEST_STATE, [{"source": "bluesky", "seen_id": "seen"}])
    batches = [
        [search(2, "a", "a", "seen", ""), failed_page],
        [search(1, "a", "b"), same_ids_page],
    ]
    output = run_stream(posts.stream_unseen_posts, batches, state=state_df)
    assert values(
        Store(spark, output).read(posts.NEW_POSTS), "platform_id", "fetch_id"
    ) == [
        ("a", 2),
        ("a", 4),
        ("b", 1),
        ("seen", 4),
    ]


def test_later_batches_do_not_read_seen_ids(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    state_df = table(spark, INGEST_STATE, [{"source": "bluesky", "seen_id": "seen"}])
    for batch_no, search_page in enumerate(
        [search(1, "a"), search(2, "a", "b", "seen")]
    ):
        make_landed_pages_df(spark, search_page).write.parquet(
            str(inbox / str(batch_no))
        )
        query = posts.stream_unseen_posts(
            read_inbox(spark, inbox, LANDED_PAGES), output, state_df
        )
        assert query.awaitTermination(120)
        for path in list_data_files(spark, output / posts.SEEN_BEFORE.name):
            path.write_text("damaged on purpose, so that reading it again would fail")
    assert values(Store(spark, output).read(posts.NEW_POSTS), "platform_id") == [
        "a",
        "b",
    ]


def test_deduplication_state_expires_after_horizon(spark, run_stream):
    # Each page's fetch time is `fetch_id` minutes after the start time.
    batches = [
        [search(1, "a")],
        [search(2, "a"), search(500, "b")],
        [search(501, "a", "b")],
    ]
    output = run_stream(posts.stream_unseen_posts, batches, horizon="1 hour")
    emitted = values(
        Store(spark, output).read(posts.NEW_POSTS), "platform_id", "fetch_id"
    )
    assert emitted == [("a", 1), ("a", 501), ("b", 500)]


def test_posts_and_threads_are_joined_across_restarts(spark, run_stream):
    def make_thread_page(fetch_id: int, uri: str, **columns) -> dict:
        payload = {"thread": {"replies": [{"post": {}}, {"blocked": True}]}}
        return page(fetch_id, "bluesky thread", payload, parent_key=uri, **columns)

    first_batch = [
        search(1, "a", "alone"),
        make_thread_page(2, "b"),
        make_thread_page(3, "alone", run_id=2),
    ]
    second_batch = [*first_batch, search(4, "b"), make_thread_page(5, "a")]
    output = run_stream(
        posts.stream_posts_with_threads, [first_batch, second_batch], spread=3
    )
    pairs_df = read_appended(spark, posts.PAIRS, output)
    assert values(
        pairs_df, "platform_id", "fetch_id", "thread_fetch_id", "n_comments"
    ) == [
        ("a", 1, 5, 1),
        ("b", 4, 2, 1),
    ]


def test_late_page_does_not_overwrite_newer_version(spark, run_stream):
    stored_rows = [
        dict(record_no=n, dataset="bluesky", platform_id=post_id)
        for n, post_id in enumerate("ac")
    ]
    stored_rows[1]["comments"] = [{"text": "olá"}]
    batches = [
        [search(5, "a", "b", run_id=2)],
        [search(1, "a"), search(9, "b", run_id=3)],
        [],
    ]
    archive_df = table(spark, POST_ARCHIVE, stored_rows)
    output = run_stream(archives.stream_upsert_archive, batches, archive=archive_df)
    current = values(archives.read_current_posts(spark, output), "platform_id", "likes")
    assert current == [("a", 5), ("b", 9), ("c", None)]
    assert Store(spark, output).version == 3

    store = Store(spark, output)
    archives.upsert_posts(
        store, make_landed_pages_df(spark, search(10, "d")), compact_every=3
    )
    compacted_df = store.read(archives.POST_VERSIONS)
    assert values(compacted_df, "platform_id", "likes") == [*current, ("d", 10)]
    assert values(compacted_df.filter("platform_id = 'c'"), "comments.text") == [
        ["olá"]
    ]


def test_existing_news_links_are_never_updated(spark, run_stream):
    first_page = page(1, "news feed", feed(("a", "first", "d"), ("b", None, "d")))
    second_page = page(
        2, "news feed", feed(("a", "second", "d"), ("b", "second", "d")), run_id=2
    )
    output = run_stream(archives.stream_insert_news, [[first_page], [second_page]])
    store = Store(spark, output)
    mtimes_before = get_file_mtimes(output)
    archives.insert_news(store, make_landed_pages_df(spark, first_page, second_page))
    assert get_file_mtimes(output) == mtimes_before
    entries_df = store.read(archives.NEWS_ENTRIES)
    assert values(entries_df, "link", "title") == [("a", "first"), ("b", "second")]


@pytest.mark.parametrize("runs_per_delivery", [1, 2])
def test_high_water_marks_advance_per_run_regardless_of_batching(
    spark, run_stream, runs_per_delivery
):
    runs = [
        page(
            n,
            "reddit hot",
            {"items": [{"id": "p", "created_utc": ts} for ts in timestamps]},
            run_id=n,
        )
        for n, timestamps in enumerate([(5, 3), (4, 5, 7), (6, 8)])
    ]
    output = run_stream(
        archives.stream_reddit_marks, itertools.batched(runs, runs_per_delivery)
    )
    store = Store(spark, output)
    accepted = values(store.read(archives.PASSED_POSTS), "created_utc", "mark_before")
    assert accepted == [(3, None), (5, None), (7, 5), (8, 7)]
    assert values(store.read(archives.HIGH_WATER_MARKS), "mark") == [8]


def test_quality_counters_count_duplicates_across_batches(spark, run_stream):
    def make_record(platform_id: str | None, text: str | None = None) -> dict:
        return {"dataset": "d", "platform_id": platform_id, "text": text}

    batches = [
        [make_record("a", "curto"), make_record("")],
        [make_record("a"), make_record(""), make_record("b", " ")],
    ]
    output = run_stream(monitors.stream_quality_counters, batches, POST_ARCHIVE)
    counters_df = Store(spark, output).read(monitors.QUALITY_COUNTERS)
    assert values(counters_df, *counters_df.columns) == [("d", 5, 4, 1, 5, 5, 2, 1)]


def test_late_fetch_is_counted_once_in_its_event_time_window(spark, run_stream):
    late_page = page(
        2, "map ways", None, status=429, landed_at=datetime(2026, 7, 3, tzinfo=UTC)
    )
    first_batch = [page(1, "map ways", None, status=None), page(60, "map ways", "{")]
    output = run_stream(
        monitors.stream_fetch_health,
        [first_batch, [*first_batch, late_page, late_page]],
    )
    health_df = Store(spark, output).read(monitors.FETCH_HEALTH)
    assert values(
        health_df, "unix_seconds(hour_start) % 86400", *health_df.columns[2:]
    ) == [
        (0, 2, 2, 1, 1),
        (3600, 1, 0, 0, 0),
    ]
