"""Tests that archive writes and audits avoid unnecessary data movement. All posts are synthetic."""

from tests.support import table, values
from townwire.operators.nesting import Posts, nest_comments
from townwire.plans import handover
from townwire.plans.ingest import ARCHIVE
from townwire.platforms.youtube import youtube_posts
from townwire.schemas import INPUT_TABLES, POST, STORED_COMMENTS, STORED_VIDEOS
from townwire.session import shared_folder
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.post_tables import IndexedPosts, scan_posts
from townwire.sources.store import Store


def test_indexes_posts_without_intermediate_copy(spark, tmp_path):
    store = Store(spark, tmp_path)
    shared_dir = shared_folder(spark)
    posts = Posts(
        table(
            spark, POST, [{"platform_id": post_id} for post_id in "abcdef"]
        ).repartition(3)
    )
    names_before = set(HadoopFileSystem(spark, shared_dir).names(shared_dir))
    archive = IndexedPosts(store, ARCHIVE, "platform_id")
    store.commit(*archive.exchange(None, posts))
    assert set(HadoopFileSystem(spark, shared_dir).names(shared_dir)) <= names_before
    index_entries = values(archive.entries(), "platform_id", "part")
    assert index_entries == values(
        scan_posts(store, ARCHIVE).records, "platform_id", "part"
    )
    assert [key for key, _ in index_entries] == list("abcdef") and store.version == 1


def test_reads_long_post_without_aggregating_other_posts_comments(spark):
    posts_df = spark.range(3).withColumnRenamed("id", "post")
    comments_df = spark.range(6).selectExpr(
        "least(id, 1) AS post", "id AS place", "id AS comment"
    )
    nested_posts = nest_comments(
        posts_df, comments_df, "post", ["place"], max_gathered=2
    )
    long_posts_df = nested_posts.long().records
    assert (
        "collect_list"
        not in long_posts_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert values(long_posts_df, "post", "n_comments") == [(1, 5)]
    assert values(nested_posts.nested(), "post", "comments") == [
        (0, [0]),
        (1, [1, 2, 3, 4, 5]),
        (2, []),
    ]


def test_hashed_and_full_comments_produce_same_digests(spark):
    videos_df = table(
        spark,
        STORED_VIDEOS,
        [(n, "Alvor", video_id) for n, video_id in enumerate("abcd")],
    )
    rows = [
        (n, *fields) for n, fields in enumerate(["ax", "ay", "by", "bx", "cx", "cy"])
    ]
    comments_df = table(spark, STORED_COMMENTS, rows)
    hashed_posts = youtube_posts(videos_df, comments_df, hashed=True)
    assert dict(hashed_posts.records.dtypes)["comments"] == "array<bigint>"
    digests = values(hashed_posts.digested(hashed=True), "platform_id", "comments")
    assert digests == values(
        youtube_posts(videos_df, comments_df).digested(), "platform_id", "comments"
    )
    assert digests[0][1] == digests[2][1] != digests[1][1]


def test_exported_lines_are_joined_and_rendered_once(spark, tmp_path):
    rows = {"stored_videos": [(1, "Alvor", "a")], "stored_comments": [(1, "a", "x")]}
    stored_dfs = (
        table(spark, INPUT_TABLES[name], rows.get(name, []))
        for name in handover.STORED_TABLES
    )
    entries_df = handover.export_collector_tables(*stored_dfs, tmp_path)
    plan = entries_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "concat_ws" not in plan
    expected = [
        ("youtube_comments.csv", "a,x,,,,,"),
        ("youtube_videos.csv", "a,,,,,,,,"),
    ]
    assert values(entries_df, "name", "text") == expected
