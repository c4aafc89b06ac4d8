"""Stateful deduplication and stream-stream joins for posts.

Pages may arrive out of order and arbitrarily late, so by default there is no watermark and state is
never evicted. To limit its size, the state holds IDs and counts but no payloads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from townwire.functions.records import list_length
from townwire.operators.joins import prefilter_by_batch_keys
from townwire.operators.keys import drop_empty_keys, union_all
from townwire.schemas import INGEST_STATE, empty_table
from townwire.session import checkpoint
from townwire.sources import landing
from townwire.sources.endpoints import (
    BLUESKY_SEARCH,
    BLUESKY_THREAD,
    POST_ENDPOINTS,
    Endpoint,
)
from townwire.sources.store import Store, Table
from townwire.streaming.runtime import append_to_files, commit_each_batch, read_inbox

NEW_POSTS = Table(
    "new_posts",
    {
        "source": "string",
        "platform_id": "string",
        "fetch_id": "bigint",
        "run_id": "bigint",
    },
)
SEEN_BEFORE = Table("seen_before", {"source": "string", "platform_id": "string"})
PAIRS = Table(
    "pairs",
    {
        "fetch_id": "bigint",
        "pos": "int",
        "thread_fetch_id": "bigint",
        "platform_id": "string",
        "author": "string",
        "n_comments": "bigint",
    },
)


def _parse_endpoint_pages(
    pages: DataFrame, endpoints: Sequence[Endpoint], *columns: str
) -> DataFrame:
    return landing.parse_pages(
        landing.filter_by_endpoints(pages, endpoints), endpoints, columns
    )


def _deduplicate_valid_pages(
    pages: DataFrame, endpoint: Endpoint, *columns: str
) -> DataFrame:
    """Return the endpoint's valid pages, deduplicated by ``fetch_id``.

    A stream cannot know whether an earlier fetch will arrive late and supersede a page.
    """
    parsed = _parse_endpoint_pages(pages, [endpoint], *columns).drop("payload")
    return landing.filter_valid_pages(parsed.dropDuplicates(["fetch_id"]))


def _extract_posts(parsed: DataFrame) -> DataFrame:
    items = landing.unnest_items(parsed).withColumnRenamed("item_id", "platform_id")
    return drop_empty_keys(items, "platform_id")


def sound_sightings(
    pages: DataFrame, endpoints: Sequence[Endpoint], *columns: str
) -> DataFrame:
    """Extract the posts from all valid pages, with ``platform_id`` and the given item columns."""
    parsed = _parse_endpoint_pages(pages, endpoints, "item_id", *columns)
    return _extract_posts(parsed.drop("status", "fault", "payload"))


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all batches.

    A ``horizon`` such as ``"90 days"`` sets a watermark that bounds the state at the cost of
    exactness. Keys are evicted that long after their ``fetched_at``, and rows that arrive later
    than that are dropped.
    """
    if horizon is None:
        return df.dropDuplicates(list(keys))
    return df.withWatermark("fetched_at", horizon).dropDuplicatesWithinWatermark(
        list(keys)
    )


def stream_unseen_posts(
    pages: DataFrame,
    output: str,
    state: DataFrame | None = None,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Append each post to ``NEW_POSTS`` once, unless its ID is already in the ingest ``state``.

    Previously seen IDs are saved on the first start. The first batch loads them into the streaming
    state, so later batches do not read them. With a ``horizon`` (see ``deduplicate_stream``) they
    would be evicted from that state, so every batch is anti-joined against them instead.
    """
    spark = pages.sparkSession
    keys = list(SEEN_BEFORE.schema)
    store = Store(spark, output)
    if not store.has(SEEN_BEFORE):
        initial_state = empty_table(spark, INGEST_STATE) if state is None else state
        store.commit(
            SEEN_BEFORE.replace(
                initial_state.withColumnRenamed("seen_id", "platform_id")
            )
        )
    candidates = sound_sightings(pages, POST_ENDPOINTS).select(
        *NEW_POSTS.schema, "fetched_at"
    )
    if horizon is None:
        (seen_ids_path,) = store.paths(SEEN_BEFORE.name)
        candidates = union_all(
            candidates, read_inbox(spark, seen_ids_path, SEEN_BEFORE.schema)
        )

    def append_new_posts(batch_store: Store, batch: DataFrame) -> None:
        # Even a replayed batch must be fully consumed, or its state is not committed.
        posts = checkpoint(batch.filter("fetch_id IS NOT NULL"))
        if horizon is not None or not batch_store.has(NEW_POSTS):
            seen_ids = prefilter_by_batch_keys(
                batch_store.read(SEEN_BEFORE), posts, "platform_id"
            )
            posts = posts.join(seen_ids.distinct(), keys, "left_anti")
        if not batch_store.is_replay and not (
            batch_store.has(NEW_POSTS) and posts.isEmpty()
        ):
            batch_store.commit(NEW_POSTS.append(posts))

    return commit_each_batch(
        deduplicate_stream(candidates, keys, horizon),
        append_new_posts,
        output,
        interval,
    )


def stream_posts_with_threads(
    pages: DataFrame, output: str, interval: str | None = None, spread: int = 4
) -> StreamingQuery:
    """Join Bluesky search results to their thread pages, appending to ``PAIRS`` once both arrive.

    Adaptive query execution cannot split skewed keys in a stream, so the join is salted. Each
    post's rows are distributed over ``spread`` salt buckets, and the thread row is replicated to
    every bucket. Scale ``spread`` with the cluster size, but do not change it between restarts.
    """
    join_keys = ["run_id", "municipality", "platform_id"]
    posts = _extract_posts(
        _deduplicate_valid_pages(pages, BLUESKY_SEARCH, "item_id", "author")
    )
    posts = posts.select(*join_keys, "fetch_id", "pos", "author")
    threads = _deduplicate_valid_pages(pages, BLUESKY_THREAD, "has_post").select(
        "run_id",
        "municipality",
        F.expr("parent_key AS platform_id"),
        F.expr("fetch_id AS thread_fetch_id"),
        list_length(F.expr("filter(items, reply -> reply.has_post)")).alias(
            "n_comments"
        ),
    )
    pairs = posts.selectExpr("*", f"pmod(hash(fetch_id, pos), {spread}) AS salt").join(
        threads.selectExpr("*", f"explode(sequence(0, {spread - 1})) AS salt"),
        [*join_keys, "salt"],
    )
    return append_to_files(pairs, PAIRS, output, interval)
