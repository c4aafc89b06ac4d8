"""Tests that jobs produce the same results whether comments are nested or stored as flat rows.

All posts and comments are synthetic.
"""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, table, values
from townwire.models.topics import post_topics
from townwire.operators.nesting import Posts, nest_comments
from townwire.operators.quality import duplicate_id_conflicts
from townwire.plans.exports import compact_archive
from townwire.plans.quality import quarantine_invalid_posts
from townwire.schemas import COMMENT, POST, conform_to_schema
from townwire.sources.store import resolve_current_paths

FAIR_COMMENTS = ["feira queijo", "feira mel", None, 'banda "nova"\nfeira']
# Maps record_no to (dataset, platform_id, created_at, comments).
POSTS = {
    1: ("youtube", "fair", "2026-02-01", FAIR_COMMENTS),
    2: ("youtube", "fair", "2026-02-01", FAIR_COMMENTS),
    3: ("youtube", "new", "2026-03-01", ["ponte"]),
    4: ("youtube", "old", "2026-01-01", []),
    5: ("a b/c+d", "fair", "2026-02-01", FAIR_COMMENTS),
    6: ("a b/c+d", "fair", "2026-02-01", FAIR_COMMENTS[::-1]),
    7: (None, "undated", None, FAIR_COMMENTS),
    8: ("reddit", "grown", "2026-02-01", FAIR_COMMENTS[:1]),
    9: ("reddit", "grown", "2026-02-01", FAIR_COMMENTS),
}


def archive(spark, max_gathered: int) -> Posts:
    columns = ("dataset", "platform_id", "created_at")
    defaults = {"source": "web", "text": "aldeia", "municipality": "Alvor"}
    records = (
        dict(zip(columns, post), record_no=n, **defaults) for n, post in POSTS.items()
    )
    records = table(spark, POST, records).drop("comments", "n_comments")
    comment_rows = (
        (n, *comment) for n, post in POSTS.items() for comment in enumerate(post[-1])
    )
    flat_df = table(spark, "record_no bigint, place int, text string", comment_rows)
    flat_df = conform_to_schema(
        flat_df, {"record_no": "bigint", "place": "int", **COMMENT}
    )
    comments = flat_df.select("record_no", "place", F.struct(*COMMENT).alias("comment"))
    return nest_comments(
        records, comments, "record_no", ["place"], max_gathered
    ).checkpoint()


@pytest.fixture(scope="module")
def whole(spark):
    return archive(spark, max_gathered=100)


@pytest.fixture(scope="module")
def flat(spark):
    posts = archive(spark, max_gathered=2)
    assert posts.long_lists.count() == 6 * len(FAIR_COMMENTS)
    return posts


def test_duplicates_are_compared_on_all_comments_in_order(whole, flat):
    expected = [
        ("a b/c+d", 2, "comments"),
        ("reddit", 2, "comments"),
        ("youtube", 2, ""),
    ]
    for posts in (whole, flat):
        conflicts = duplicate_id_conflicts(posts)
        assert values(conflicts, "dataset", "copies", "differing") == expected
        assert (
            "collect_list"
            not in conflicts._jdf.queryExecution().executedPlan().toString()
        )
    digests = [
        values(posts.digested(), "record_no", "comments") for posts in (whole, flat)
    ]
    assert digests[0] == digests[1]


def test_compaction_streams_long_comment_list_into_parent_record(
    spark, tmp_path, whole, flat
):
    def compact_and_read(posts: Posts, subdir: str) -> tuple:
        compacted = compact_archive(posts, tmp_path / subdir)
        archive_dir = tmp_path / subdir / "archive"
        files = (
            path
            for path in list_data_files(spark, archive_dir)
            if "youtube" in path.parent.name
        )
        stored = spark.read.json(resolve_current_paths(spark, archive_dir))
        return (
            [json.loads(line) for path in files for line in path.open()],
            values(stored, "record_no", "dataset", "comments.text"),
            values(compacted, "record_no", "copies", "sort_no", "comments.text"),
        )

    videos, stored, _ = streamed = compact_and_read(flat, "flat")
    assert streamed == compact_and_read(whole, "whole")
    assert [video["platform_id"] for video in videos] == ["new", "fair", "old"]
    assert stored == [(n, POSTS[n][0], POSTS[n][-1]) for n in (1, 3, 4, 5, 7, 8)]


def test_validation_writes_all_comments_to_flat_table(spark, tmp_path, whole, flat):
    expected = [
        (n, *comment) for n, post in POSTS.items() for comment in enumerate(post[-1], 1)
    ]
    for posts in (whole, flat):
        invalid = quarantine_invalid_posts(posts, tmp_path)
        assert values(invalid, "record_no", "n_comments", "reasons") == [
            (7, 4, "missing_date")
        ]
        comments = spark.read.parquet(
            *resolve_current_paths(spark, tmp_path / "comments")
        )
        assert values(comments, "record_no", "comment_no", "comment.text") == expected


def test_topics_count_long_post_once_and_include_all_terms(whole, flat):
    results = [
        values(post_topics(posts, 2, steps=2), "n_posts", "terms")
        for posts in (whole, flat)
    ]
    for topics in results:
        assert sum(n_posts for n_posts, _ in topics) == 6
        terms = {term for _, topic_terms in topics for term in topic_terms.split()}
        assert terms == {"aldeia", "banda", "feira", "mel", "nova", "ponte", "queijo"}
