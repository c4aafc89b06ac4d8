"""Test that ingests do not scan or retain unneeded data. All posts and comments are synthetic."""

import pytest

from tests.support import read_json_records, make_landed_pages_df, page, table, values
from tests.test_video_updates import make_comment_page, found
from townwire.operators.nesting import MAX_COLLECTED_COMMENTS
from townwire.plans import collection, reddit, youtube
from townwire.plans.ingest import ingest_counts
from townwire.schemas import INGEST_STATE, STORED_COMMENTS, STORED_VIDEOS
from townwire.session import SHUFFLE_CLEANUP_SETTINGS
from townwire.sources.store import Store


def with_scan_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts its scans."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


@pytest.mark.parametrize("chosen", [None, "false"])
def test_shuffle_cleanup_is_enabled_during_run_unless_overridden(
    spark, tmp_path, chosen
):
    (config_key,), session, observed_values = (
        SHUFFLE_CLEANUP_SETTINGS,
        spark.newSession(),
        [],
    )
    if chosen:
        session.conf.set(config_key, chosen)

    def record_config_and_fail(*_):
        observed_values.append(session.conf.get(config_key))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collection, "ingest_source", record_config_and_fail)
        collection.run_all_ingests(session, tmp_path, tmp_path, ["news", "reddit"])
    assert observed_values == [chosen or "true"] * 2
    assert session.conf.get(config_key, None) == chosen


def test_stored_comments_are_scanned_once_per_use(spark, tmp_path):
    rows = [(n, "a", "again") for n in range(MAX_COLLECTED_COMMENTS)]
    comments_df, scan_count = with_scan_counter(table(spark, STORED_COMMENTS, rows))
    pages_df = make_landed_pages_df(
        spark, *found(1, "a"), make_comment_page(1, "a", 1, "again", "new")
    )
    result = youtube.ingest_youtube(pages_df, tmp_path, comments=comments_df)
    # One scan each for counts, IDs, oversized arrays, other arrays, the CSV table and its Parquet copy.
    assert scan_count.value <= 6
    # The array exceeds MAX_COLLECTED_COMMENTS only once the new comment is added.
    assert values(result.archive.long().records, "n_comments") == [
        MAX_COLLECTED_COMMENTS + 1
    ]
    (record,) = read_json_records(spark, tmp_path / "archive")
    assert [comment["comment_id"] for comment in record["comments"]] == ["again"] * len(
        rows
    ) + ["new"]


@pytest.mark.parametrize("last_video", [None, "", "unknown"])
def test_edge_case_rows_are_counted_without_parsing_video_archive(
    spark, tmp_path, last_video
):
    video_ids = [None, "", "old", "old"]
    videos_df = table(
        spark,
        STORED_VIDEOS,
        [(n, "Alvor", video_id) for n, video_id in enumerate(video_ids)],
    )
    comments_df = table(
        spark, STORED_COMMENTS, [(1, "old", "x"), (1, "old", "x"), (9, last_video)]
    )
    pages_df = make_landed_pages_df(
        spark, *found(1, "a", "a", "old", ""), make_comment_page(1, "a", 1, "x", "y")
    )
    result = youtube.ingest_youtube(pages_df, tmp_path, videos_df, comments_df)
    assert values(result.added_comments, "line_no", "comment_id") == [(10, "y")]
    assert values(result.archive.records, "platform_id", "n_comments") == [
        ("a", 1),
        ("old", 2),
    ]
    counts_df = ingest_counts(result)
    assert tuple(counts_df.first()) == (4, result.added.records.count(), 2) == (4, 1, 2)
    assert counts_df.inputFiles() == []


def test_reddit_reads_watermarks_and_selects_latest_posts_once(spark, tmp_path):
    watermark_rows = [
        ("reddit", "Alvor", None, watermark) for watermark in (100.0, 100.0, None, 50.0)
    ]
    state_df, scan_count = with_scan_counter(
        table(spark, INGEST_STATE, [*watermark_rows, ("bluesky", "Sé", "x")])
    )
    posts = [
        {"id": str(timestamp), "created_utc": timestamp}
        for timestamp in (100, 101, 101, 102, None)
    ]
    pages_df = make_landed_pages_df(spark, page(1, "reddit hot", {"items": posts}))
    result = reddit.ingest_reddit(pages_df, tmp_path, state=state_df)
    assert scan_count.value == 1
    assert (
        "min_by"
        not in result.added.records._jdf.queryExecution().optimizedPlan().toString()
    )
    assert values(result.added.records, "platform_id") == ["101"]
    updated_watermarks_df = Store(spark, tmp_path).read(reddit.HIGH_WATER_MARKS)
    assert values(updated_watermarks_df, "municipality", "mark") == [("Alvor", 102)]


def test_held_back_and_added_videos_are_materialized_in_one_pass(spark, tmp_path):
    def with_municipality(municipality: str, pages: list[dict]) -> list[dict]:
        return [landed_page | {"municipality": municipality} for landed_page in pages]

    stored_rows = [
        (n, "Alvor", video_id) for n, video_id in enumerate([None, "", "old", "old"])
    ]
    videos_df, scan_count = with_scan_counter(table(spark, STORED_VIDEOS, stored_rows))
    pages = [
        *found(1, None, "", "old", "a", "a", "b", "c", views=1),
        *with_municipality("Sé", found(2, "b", "d", "c", views=2)),
        *found(3, "a", "c", views=3),
    ]
    result = youtube.ingest_youtube(
        make_landed_pages_df(spark, *pages, *pages), tmp_path, videos_df, cap=2
    )
    ingest_scan_count = scan_count.value
    columns = ("video_id", "municipality", "views")
    assert values(result.held_back, *columns) == [("c", "Alvor", 1)]
    assert scan_count.value == ingest_scan_count and result.held_back.inputFiles() == []
    added_df = Store(spark, tmp_path).read(youtube.VIDEOS).filter("run_id IS NOT NULL")
    assert values(added_df, *columns) == [
        ("a", "Alvor", 1),
        ("b", "Sé", 2),
        ("d", "Sé", 2),
    ]

    rerun_result = youtube.ingest_youtube(
        make_landed_pages_df(spark, *pages), tmp_path, cap=2
    )
    assert values(rerun_result.held_back, *columns) == [("c", "Alvor", 1)]
    assert tuple(ingest_counts(rerun_result).first()) == (7, 0, 4)
