"""Tests for posts with very large comment lists on a filesystem configured only in Spark.

All posts, accounts and comments are synthetic.
"""

import json

import pytest

from tests.support import (
    read_csv_rows,
    list_data_files,
    read_json_records,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire.operators.nesting import MAX_COLLECTED_COMMENTS
from townwire.plans import (
    accounts,
    bluesky,
    collection,
    exports,
    handover,
    reddit,
    youtube,
)
from townwire.schemas import STORED_COMMENTS, STORED_VIDEOS, conform_to_schema

VIRAL_COMMENT_COUNT = 25_000


def texts(count: int) -> list[str]:
    return [f'{n}, "olá" | \r\n' for n in range(count)]


def make_child_pages(
    first_fetch_id: int, endpoint: str, parent_key: str, items: list, make_payload
) -> list[dict]:
    """Split a post's child items into pages of 5,000 and return the pages in reverse order."""
    return [
        page(
            first_fetch_id + n,
            endpoint,
            make_payload(items[start : start + 5000]),
            parent_key=parent_key,
        )
        | {"page_no": n + 1}
        for n, start in enumerate(range(0, len(items), 5000))
    ][::-1]


def read_comment_texts(spark, archive_path) -> dict[str, list]:
    records = read_json_records(spark, archive_path)
    assert len({record["platform_id"] for record in records}) == len(records)
    return {
        post["platform_id"]: [comment["text"] for comment in post["comments"]]
        for post in records
    }


def test_viral_video_is_ingested_exported_and_compacted_as_one_record(
    spark, mounted, tmp_path
):
    threads = [
        {
            "snippet": {
                "topLevelComment": {"id": str(n), "snippet": {"textDisplay": text}}
            }
        }
        for n, text in enumerate(texts(VIRAL_COMMENT_COUNT))
    ]
    details = [
        {"id": video_id, "statistics": {"commentCount": "9"}}
        for video_id in ("viral", "quiet")
    ]
    pages_df = make_landed_pages_df(
        spark,
        page(
            1,
            "youtube search",
            {"items": [{"id": {"videoId": video["id"]}} for video in details]},
        ),
        page(2, "youtube videos", {"items": details}),
        *make_child_pages(
            3,
            "youtube comment_threads",
            "viral",
            threads,
            lambda chunk: {"items": chunk},
        ),
    )
    youtube.ingest_youtube(pages_df, f"{mounted}/youtube")
    expected = {"viral": texts(VIRAL_COMMENT_COUNT), "quiet": []}
    assert read_comment_texts(spark, tmp_path / "youtube" / "archive") == expected

    posts = collection.read_all_posts(spark, mounted)
    exports.compact_archive(posts, f"{mounted}/compact")
    assert read_comment_texts(spark, tmp_path / "compact" / "archive") == expected
    for _ in range(2):
        handover.export_collector_archives(posts, f"{mounted}/export")
    viral, quiet = json.loads(
        (tmp_path / "export" / "Alvor" / "youtube_posts.json").read_text()
    )
    assert ([comment["text"] for comment in viral["comments"]], quiet["comments"]) == (
        texts(VIRAL_COMMENT_COUNT),
        [],
    )
    assert not list(tmp_path.rglob("_scratch*"))


def test_rebuilt_archive_is_consistent_at_and_above_comment_collection_limit(
    spark, mounted, tmp_path
):
    videos_df = table(spark, STORED_VIDEOS, [(1, "Alvor", "v")])
    records = []
    for n_comments in (
        MAX_COLLECTED_COMMENTS,
        MAX_COLLECTED_COMMENTS + 1,
        MAX_COLLECTED_COMMENTS,
    ):
        comments_df = spark.range(n_comments).selectExpr(
            "id AS line_no", "'v' AS video_id", "id AS likes"
        )
        archive = youtube.rebuild_youtube_archive(
            videos_df, conform_to_schema(comments_df, STORED_COMMENTS), mounted
        )
        assert values(archive.comment_rows(), "comment.likes") == list(
            range(n_comments)
        )
        records += read_json_records(spark, tmp_path / "archive")
    at_limit, over_limit, back_at_limit = records
    assert over_limit["comments"].pop()["likes"] == MAX_COLLECTED_COMMENTS
    assert (
        at_limit == back_at_limit == over_limit | {"n_comments": MAX_COLLECTED_COMMENTS}
    )


def test_viral_bluesky_post_is_one_archive_record_and_one_csv_row(
    spark, mounted, tmp_path
):
    replies = [
        {"post": {"record": {"text": text}, "like_count": 1}}
        for text in texts(VIRAL_COMMENT_COUNT)
    ]
    search_results = [
        {"uri": uri, "record": {"text": 'a,"b"\nç'}} for uri in ("viral", "quiet")
    ]

    def make_thread_pages(first_fetch_id: int, uri: str, items: list) -> list[dict]:
        return make_child_pages(
            first_fetch_id,
            "bluesky thread",
            uri,
            items,
            lambda chunk: {"thread": {"replies": chunk}},
        )

    pages = [
        page(1, "bluesky search", {"posts": search_results}),
        *make_thread_pages(2, "viral", replies),
    ]
    bluesky.ingest_bluesky(make_landed_pages_df(spark, *pages), mounted)
    bluesky.ingest_bluesky(
        make_landed_pages_df(
            spark, *pages, *make_thread_pages(9, "quiet", replies[:2])
        ),
        mounted,
    )

    assert read_comment_texts(spark, tmp_path / "archive") == {
        "viral": texts(VIRAL_COMMENT_COUNT),
        "quiet": texts(2),
    }
    assert read_csv_rows(spark, tmp_path / "export") == [
        [
            "",
            "",
            'a,"b"\nç',
            "",
            "",
            " | ".join(f"[@None: {text} (Likes: 1)]" for text in texts(n_comments)),
        ]
        for n_comments in (VIRAL_COMMENT_COUNT, 2)
    ]


def test_repost_replaces_viral_reddit_post(spark, mounted, tmp_path):
    n_comments = MAX_COLLECTED_COMMENTS + 1
    comments = [{"id": str(n), "body": str(n)} for n in range(n_comments)]
    posts = [
        {"id": name, "title": name, "created_utc": 1} for name in ("a", "b", "quiet")
    ]
    initial_pages = [
        page(1, "reddit hot", {"items": posts}),
        *make_child_pages(
            2, "reddit comments", "a", comments, lambda chunk: {"items": chunk}
        ),
        *make_child_pages(
            5, "reddit comments", "b", comments, lambda chunk: {"items": chunk}
        ),
    ]
    repost_page = page(
        8, "reddit hot", {"items": [dict(id="c", title="a", created_utc=2)]}, run_id=2
    )
    reddit.ingest_reddit(make_landed_pages_df(spark, *initial_pages), mounted)
    archive = reddit.ingest_reddit(
        make_landed_pages_df(spark, repost_page), mounted
    ).archive

    bodies = [comment["body"] for comment in comments]
    assert read_comment_texts(spark, tmp_path / "archive") == {
        "b": bodies,
        "c": [],
        "quiet": [],
    }
    assert read_comment_texts(spark, tmp_path / "history").keys() == {
        "a",
        "b",
        "c",
        "quiet",
    }
    assert values(archive.nested(), "comments.text") == [[], [], bodies]
    assert archive.long_lists.count() == n_comments


@pytest.mark.parametrize(
    "ingest, posts, children, name",
    [
        (
            accounts.ingest_instagram,
            "instagram media",
            "instagram comments",
            "comments",
        ),
        (accounts.ingest_threads, "threads posts", "threads replies", "replies"),
    ],
)
def test_viral_post_is_preserved_when_another_snapshot_is_replaced(
    spark, mounted, tmp_path, ingest, posts, children, name
):
    likes = list(range(MAX_COLLECTED_COMMENTS + 1))
    comments = [{"like_count": n} for n in likes]
    listing_page = page(1, posts, {"data": [{"id": "viral"}] * 2})
    child_pages = make_child_pages(
        2, children, "viral", comments, lambda chunk: {"data": chunk}
    )
    snapshot = ingest(
        make_landed_pages_df(spark, listing_page, *child_pages), mounted
    ).archive
    handover.export_account_snapshots(snapshot, f"{mounted}/files")
    (export_path,) = (tmp_path / "files" / "Alvor").glob("*.json")
    comment_lists = (post[name] for post in json.loads(export_path.read_text()))
    assert [
        [comment["likes"] for comment in post_comments]
        for post_comments in comment_lists
    ] == [likes] * 2

    viral_files = set((tmp_path / "archive").rglob("part-long-*"))
    assert len(viral_files) == 2
    for town, expected in (("Sé", [[], likes, likes]), ("Alvor", [[], []])):
        new_page = page(9, posts, {"data": [{"id": "a"}]}, run_id=2, municipality=town)
        archive = ingest(make_landed_pages_df(spark, new_page), mounted).archive
        records = read_json_records(spark, tmp_path / "archive")
        assert (
            sorted(
                [comment["likes"] for comment in post["comments"]] for post in records
            )
            == expected
        )
        retained_files = viral_files.intersection(
            list_data_files(spark, tmp_path / "archive")
        )
        assert retained_files == (viral_files if town == "Sé" else set())
        assert values(archive.nested(), "comments.likes") == expected
