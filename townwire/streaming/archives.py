"""Streaming jobs that merge each micro-batch of pages into a stored table.

Each batch appends only its own rows. A batch that is replayed after a restart is skipped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from townwire.operators.keys import (
    keep_first_unseen,
    keep_first,
    drop_empty_keys,
    union_all,
)
from townwire.platforms import bluesky, news, reddit
from townwire.schemas import INGEST_STATE, POST_ARCHIVE, conform_to_schema
from townwire.session import checkpoint
from townwire.sources import landing
from townwire.sources.endpoints import BLUESKY_SEARCH, NEWS_FEED, REDDIT_LISTING
from townwire.sources.store import Store, Table
from townwire.streaming.posts import sound_sightings
from townwire.streaming.runtime import commit_each_batch

_ARRIVAL_COLUMNS = {"run_id": "bigint", "fetch_id": "bigint", "pos": "int"}
POST_VERSIONS = Table(
    "post_versions",
    {
        **dict.fromkeys(
            ("platform_id", "municipality", "author", "text", "created_at"), "string"
        ),
        **dict.fromkeys(("likes", "replies"), "bigint"),
        # Only posts from the initial archive have comments, since the stream reads no thread pages.
        "comments": POST_ARCHIVE["comments"],
        **_ARRIVAL_COLUMNS,
    },
)
NEWS_ENTRIES = Table(
    "entries",
    {"link": "string", "run_id": "bigint", "title": "string", "created_at": "string"},
)
PASSED_POSTS = Table(
    "passed_posts",
    {
        **_ARRIVAL_COLUMNS,
        **dict.fromkeys(("municipality", "platform_id"), "string"),
        **dict.fromkeys(("created_utc", "mark_before"), "double"),
    },
)
HIGH_WATER_MARKS = Table("marks", INGEST_STATE)

# Number of batches between compactions, which remove superseded versions.
COMPACT_EVERY = 32


def stream_into_archive(
    pages: DataFrame,
    output: str,
    table: Table,
    merge: Callable[[Store, DataFrame], None],
    initial_df: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize ``table`` from ``initial_df`` if it is new, then apply ``merge`` to each batch."""

    def merge_unless_replay(store: Store, batch: DataFrame) -> None:
        if not store.is_replay:
            merge(store, batch)

    store = Store(pages.sparkSession, output)
    if initial_df is not None and not store.has(table):
        store.commit(table.replace(initial_df))
    return commit_each_batch(pages, merge_unless_replay, output, interval)


def _read_first_records(
    archive: DataFrame, dataset: str, key: str, *columns: str
) -> DataFrame:
    records = drop_empty_keys(archive.filter(F.col("dataset") == dataset), key)
    return keep_first(records.select(key, "record_no", *columns), key, ["record_no"])


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return keep_first(
        versions, "platform_id", [F.isnull("run_id"), *landing.latest_run_first()]
    )


def upsert_posts(
    store: Store, pages: DataFrame, compact_every: int = COMPACT_EVERY
) -> None:
    """Append the latest version of each Bluesky post in a batch, without reading stored versions.

    Versions are deduplicated on read, so the cost of an append is independent of the archive's
    size. Every ``compact_every`` batches, the table is compacted to remove superseded versions.
    """
    fields = ("author", "text", "created_at", "likes", "comment_count")
    posts = sound_sightings(pages, [BLUESKY_SEARCH], *fields)
    posts = conform_to_schema(
        posts.withColumnRenamed("comment_count", "replies"), POST_VERSIONS.schema
    )
    latest = checkpoint(_get_latest_versions(posts))
    if latest.isEmpty():
        return
    if len(store.paths(POST_VERSIONS.name)) < compact_every:
        store.commit(POST_VERSIONS.append(latest))
    else:
        store.commit(
            POST_VERSIONS.replace(
                _get_latest_versions(union_all(store.read(POST_VERSIONS), latest))
            )
        )


def stream_upsert_archive(
    pages: DataFrame,
    output: str,
    archive: DataFrame | None = None,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert the latest version of each Bluesky post. Read the result with ``read_current_posts``.

    Pages may arrive out of order: a late page from an older run never overwrites a newer version.
    """
    fields = (
        "municipality",
        "author",
        "text",
        "created_at",
        "metrics.likes",
        "metrics.replies",
    )
    if archive is not None:
        archive = _read_first_records(
            archive, bluesky.SOURCE, "platform_id", *fields, "comments"
        )
    upsert = partial(upsert_posts, compact_every=compact_every)
    return stream_into_archive(pages, output, POST_VERSIONS, upsert, archive, interval)


def read_current_posts(spark: SparkSession, output: str) -> DataFrame:
    """Return each post's latest version as of the last batch ``stream_upsert_archive`` finished."""
    return _get_latest_versions(Store(spark, output).read(POST_VERSIONS))


def insert_news(store: Store, pages: DataFrame) -> None:
    """Insert the valid feed entries of a batch whose link is not already stored."""
    entries = news.parse_feed_entries(landing.unnest_pages(pages, [NEWS_FEED])).filter(
        "problem IS NULL"
    )
    entries = checkpoint(entries.select(*NEWS_ENTRIES.schema, "fetch_id", "pos"))
    existing = store.read(NEWS_ENTRIES)
    new_entries = checkpoint(
        keep_first_unseen(
            entries, existing, "link", landing.ARRIVAL_ORDER, measure=True
        )
    )
    if not new_entries.isEmpty():
        store.commit(NEWS_ENTRIES.append(new_entries))


def stream_insert_news(
    pages: DataFrame,
    output: str,
    archive: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the insert-only table ``NEWS_ENTRIES``.

    The stream must deliver complete runs in order.
    """
    if archive is not None:
        archive = _read_first_records(
            archive, news.SOURCE, "link", "title", "created_at"
        )
    return stream_into_archive(
        pages, output, NEWS_ENTRIES, insert_news, archive, interval
    )


def pass_reddit_marks(store: Store, pages: DataFrame) -> None:
    """Filter a batch's Reddit posts by high-water mark and commit them with the updated marks."""
    posts = landing.sightings(pages, ["created_utc"], [REDDIT_LISTING])
    posts = checkpoint(posts.withColumnRenamed("item_id", "platform_id"))
    new_posts, watermarks = reddit.filter_by_watermark(
        posts, store.read(HIGH_WATER_MARKS)
    )
    new_posts = checkpoint(new_posts)
    if not new_posts.isEmpty():
        store.commit(
            PASSED_POSTS.append(new_posts), HIGH_WATER_MARKS.replace(watermarks)
        )


def stream_reddit_marks(
    pages: DataFrame,
    output: str,
    state: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``PASSED_POSTS`` and ``HIGH_WATER_MARKS``.

    The stream must deliver complete runs in order.
    """
    if state is not None:
        state = reddit.get_stored_watermarks(state)
    return stream_into_archive(
        pages, output, HIGH_WATER_MARKS, pass_reddit_marks, state, interval
    )
