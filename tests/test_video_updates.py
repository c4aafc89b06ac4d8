"""Tests for incremental updates to the video archive. All videos and comments are synthetic."""

import json

from tests.support import (
    list_data_files,
    get_file_mtimes,
    read_json_records,
    make_landed_pages_df,
    page,
    table,
)
from townwire.operators.nesting import MAX_COLLECTED_COMMENTS
from townwire.plans import youtube
from townwire.schemas import STORED_COMMENTS, STORED_VIDEOS, conform_to_schema
from townwire.sources.store import Store


def found(run_id: int, *video_ids: str, views: int = 1) -> list[dict]:
    statistics = {"commentCount": "9", "viewCount": str(views)}
    results = {"items": [{"id": {"videoId": video_id}} for video_id in video_ids]}
    details = {
        "items": [{"id": video_id, "statistics": statistics} for video_id in video_ids]
    }
    return [
        page(100 * run_id, "youtube search", results, run_id=run_id),
        page(100 * run_id + 1, "youtube videos", details, run_id=run_id),
    ]


def make_comment_page(
    run_id: int, video_id: str, page_no: int, *comment_ids: str
) -> dict:
    threads = {
        "items": [
            {"snippet": {"topLevelComment": {"id": comment_id}}}
            for comment_id in comment_ids
        ]
    }
    request = dict(run_id=run_id, parent_key=video_id, page_no=page_no)
    return page(
        100 * run_id + 1 + page_no, "youtube comment_threads", threads, **request
    )


def written(spark, output) -> dict[str, dict]:
    records = read_json_records(spark, output / "archive")
    records_by_id = {record["platform_id"]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def rebuild_and_read(spark, output, rebuild_dir) -> dict[str, dict]:
    store = Store(spark, output)
    youtube.rebuild_youtube_archive(
        *map(store.read, (youtube.VIDEOS, youtube.COMMENTS)), rebuild_dir
    )
    return written(spark, rebuild_dir)


def get_video_ids_by_file(spark, output) -> dict:
    files = list_data_files(spark, output / "archive")
    return {
        path: {json.loads(line)["platform_id"] for line in path.open()}
        for path in files
    }


def test_incremental_updates_match_full_rebuild_and_preserve_unaffected_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output = tmp_path / "store"
    video_ids = [None, "", *map(str, range(30)), "7"]
    videos_df = table(
        spark,
        STORED_VIDEOS,
        [(n, "Alvor", video_id) for n, video_id in enumerate(video_ids)],
    )
    comment_rows = [
        (1, "7", "x"),
        (2, "7", "x"),
        (3, "a", "early"),
        (4, None, "y"),
        (5, "c", "orphan"),
    ]
    comments_df = table(spark, STORED_COMMENTS, comment_rows)
    initial_pages = [*found(1, "a", "b"), make_comment_page(1, "a", 1, "a1")]
    with_late_page = [*initial_pages, make_comment_page(1, "a", 2, "a2", "a1")]

    def ingest(pages: list[dict]) -> None:
        youtube.ingest_youtube(
            make_landed_pages_df(spark, *pages),
            output,
            videos_df,
            comments_df,
            incremental=True,
        )

    def refresh(pages: list[dict]) -> None:
        youtube.refresh_stored_videos(make_landed_pages_df(spark, *pages), output)

    ingest(initial_pages)
    for job, pages, changed_ids in [
        (ingest, with_late_page, "a"),
        (refresh, found(2, "7", "c", views=5), "7c"),
    ]:
        ids_by_file = get_video_ids_by_file(spark, output)
        job(pages)
        untouched = {
            path for path, ids in ids_by_file.items() if ids.isdisjoint(changed_ids)
        }
        assert (
            untouched
            and ids_by_file.keys() & list_data_files(spark, output / "archive")
            == untouched
        )

    records = written(spark, output)
    assert records == rebuild_and_read(spark, output, tmp_path / "whole")
    comment_ids = {
        video_id: [comment["comment_id"] for comment in records[video_id]["comments"]]
        for video_id in "a7c"
    }
    assert comment_ids == {"a": ["early", "a1", "a2"], "7": ["x", "x"], "c": ["orphan"]}
    assert [records[video_id]["metrics"]["views"] for video_id in "a7c"] == [1, 5, 5]
    ids_by_file = get_file_mtimes(output)
    ingest(with_late_page)
    assert get_file_mtimes(output) == ids_by_file


def test_viral_video_moves_to_dedicated_file_that_is_not_rewritten(
    spark, mounted, tmp_path
):
    raw_comments_df = spark.range(MAX_COLLECTED_COMMENTS).selectExpr(
        "id AS line_no", "'v' AS video_id"
    )
    comments_df = conform_to_schema(raw_comments_df, STORED_COMMENTS)
    pages = found(1, "v", "quiet")

    def ingest(*batch_pages: dict) -> set:
        youtube.ingest_youtube(
            make_landed_pages_df(spark, *batch_pages),
            mounted,
            None,
            comments_df,
            incremental=True,
        )
        return {
            path
            for path, ids in get_video_ids_by_file(spark, tmp_path).items()
            if "v" in ids
        }

    ingest(*pages)
    (viral_file,) = ingest(*pages, make_comment_page(1, "v", 1, "last"))
    assert "long" in viral_file.name and ingest(*found(2, "next")) == {viral_file}
    records = written(spark, tmp_path)
    assert sorted(records) == ["next", "quiet", "v"]
    comment_ids = [comment["comment_id"] for comment in records["v"]["comments"]]
    assert comment_ids == [None] * MAX_COLLECTED_COMMENTS + ["last"]


def test_archive_built_from_other_tables_is_fully_rebuilt(spark, tmp_path):
    youtube.ingest_youtube(
        make_landed_pages_df(spark, *found(1, "a")), tmp_path, incremental=True
    )
    other_videos_df = table(spark, STORED_VIDEOS, [(1, "Alvor", "other")])
    youtube.rebuild_youtube_archive(
        other_videos_df, table(spark, STORED_COMMENTS, []), tmp_path
    )
    youtube.ingest_youtube(
        make_landed_pages_df(spark, *found(2, "b")), tmp_path, incremental=True
    )
    assert sorted(written(spark, tmp_path)) == ["a", "b"]
