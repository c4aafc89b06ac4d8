"""Load all stored posts into keyed post and comment tables for analytical queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import parse_created_at
from townwire.operators.keys import (
    details_for_ids,
    keep_first,
    drop_empty_keys,
    have_same_rows,
    union_all,
)
from townwire.operators.ordering import number_rows
from townwire.platforms import youtube
from townwire.schemas import conform_to_schema
from townwire.session import checkpoint
from townwire.sources.store import Store, Table

POST_KEY = ("source", "platform_id")
_CONTENT_SCHEMA = {
    "author": "string",
    "text": "string",
    "likes": "bigint",
    "created_ts": "timestamp",
}

POSTS = Table(
    "posts",
    {
        **dict.fromkeys((*POST_KEY, "municipality", "title"), "string"),
        **_CONTENT_SCHEMA,
    },
)
COMMENTS = Table(
    "comments",
    {
        **dict.fromkeys(POST_KEY, "string"),
        "comment_no": "bigint",
        **dict.fromkeys(("comment_id", "parent_id"), "string"),
        **_CONTENT_SCHEMA,
    },
)


def import_post_tables(
    archive: DataFrame, videos: DataFrame, comments: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write posts deduplicated by source and id, plus their comments, and return both tables.

    Video table rows take precedence over archive records, with ties going to the first stored.
    Each post's comments are deduplicated by id and numbered from 1 in stored order. Both tables
    are overwritten in one commit, which is skipped if neither has changed.
    """
    posts = checkpoint(_deduplicate_posts(archive, videos))
    timestamp_cols = {"created_ts": parse_created_at("created_at")}
    outputs = {POSTS: posts, COMMENTS: _build_comment_table(posts, comments)}
    outputs = {
        table: conform_to_schema(df.withColumns(timestamp_cols), table.schema)
        for table, df in outputs.items()
    }

    store = Store(archive.sparkSession, output)
    if not all(
        store.has(table) and have_same_rows(df, store.read(table))
        for table, df in outputs.items()
    ):
        store.commit(*(table.replace(df) for table, df in outputs.items()))
    return store.read(POSTS), store.read(COMMENTS)


def _deduplicate_posts(archive: DataFrame, videos: DataFrame) -> DataFrame:
    video_posts = videos.selectExpr(
        f"'{youtube.SOURCE}' AS source",
        "video_id AS platform_id",
        "line_no AS stored_no",
        "municipality",
        "title",
        "channel AS author",
        "description AS text",
        "likes",
        "published_date AS created_at",
    )
    archive_posts = archive.selectExpr(
        "dataset AS source",
        "platform_id",
        "record_no AS stored_no",
        "municipality",
        "title",
        "author",
        "text",
        "coalesce(metrics.likes, metrics.upvotes) AS likes",
        "created_at",
        "comments",
    )
    candidates = drop_empty_keys(
        union_all(video_posts, archive_posts, rank="origin"), "platform_id"
    )
    return keep_first(candidates, POST_KEY, ["origin", "stored_no"])


def _build_comment_table(posts: DataFrame, comments: DataFrame) -> DataFrame:
    video_comments = comments.selectExpr(
        f"'{youtube.SOURCE}' AS source",
        "video_id AS platform_id",
        "line_no AS place",
        "comment_id",
        "parent_id",
        "author",
        "comment_text AS text",
        "likes",
        "published_date AS created_at",
    )
    archive_comments = posts.selectExpr(
        *POST_KEY, "posexplode(comments) AS (place, comment)"
    )
    combined = union_all(
        details_for_ids(video_comments, posts.filter("origin = 0"), "platform_id"),
        archive_comments.select(*POST_KEY, "place", "comment.*"),
    )
    normalized_ids = {
        name: F.expr(f"nullif({name}, '')") for name in ("comment_id", "parent_id")
    }
    # Comments without an id are never duplicates, so use their position as the deduplication key.
    keyed = combined.withColumns(normalized_ids).selectExpr(
        "*", "if(comment_id IS NULL, place, NULL) AS unnamed"
    )
    deduplicated = keep_first(keyed, [*POST_KEY, "comment_id", "unnamed"], ["place"])
    return number_rows(deduplicated, POST_KEY, ["place"], "comment_no")
