"""The Reddit ingest job."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from townwire.operators.joins import skew_join
from townwire.operators.keys import details_for_ids, keep_first, union_all
from townwire.operators.marks import (
    exceeds_high_water_mark,
    with_previous_high_water_mark,
)
from townwire.operators.nesting import Posts
from townwire.plans.ingest import (
    ARCHIVE,
    StagedPages,
    IngestResult,
    extend,
    load_initial_records,
)
from townwire.plans.upserts import UpsertedArchive
from townwire.platforms import reddit
from townwire.schemas import INGEST_STATE, POST
from townwire.session import checkpoint, run_concurrently
from townwire.sources import landing
from townwire.sources.endpoints import REDDIT_COMMENTS, REDDIT_LISTING
from townwire.sources.formats import JSON_LINES
from townwire.sources.post_tables import IndexedPosts, read_posts
from townwire.sources.store import Store, Table

HISTORY = Table("history", POST, JSON_LINES)
HIGH_WATER_MARKS = Table("marks", INGEST_STATE)
# Each ingested request with the latest timestamp on its page. Initial high-water marks are rows
# with a null ``run_id``. Together they determine the high-water mark in effect before any run.
PROCESSED_PAGES = Table(
    "taken_pages",
    {
        "request": "bigint",
        "run_id": "bigint",
        "municipality": "string",
        "mark": "double",
    },
)

_REQUEST_HASH_EXPR = f"xxhash64({', '.join(landing.REQUEST_KEY)}) AS request"


@dataclass(frozen=True)
class RedditIngestResult(IngestResult):
    """Ingest result for the deduplicated archive, plus the raw history."""

    history: Posts


def _get_invalid_items(items: DataFrame) -> DataFrame:
    reason_expr = """
        CASE WHEN coalesce(item_id, '') = '' THEN 'no_id'
             WHEN created_utc IS NULL THEN 'no_time' END AS reason"""
    return items.selectExpr("*", reason_expr).filter("reason IS NOT NULL")


def _join_processed_requests(
    df: DataFrame, processed_pages: DataFrame, how: str
) -> DataFrame:
    """Filter pages or items to processed (``left_semi``) or new (``left_anti``) requests."""
    join_keys = ["request", "run_id", "municipality"]
    requests = processed_pages.filter("request IS NOT NULL").select(*join_keys)
    return skew_join(df.selectExpr("*", _REQUEST_HASH_EXPR), requests, join_keys, how)


def _filter_with_late_comments(
    items: DataFrame,
    comment_pages: DataFrame,
    processed_pages: DataFrame,
    history: IndexedPosts,
) -> DataFrame:
    """Return items already in the history that have a new comment page, with their ``part``."""
    new_pages = _join_processed_requests(
        comment_pages.filter("array_size(items) > 0"), processed_pages, "left_anti"
    )
    parent_keys = new_pages.selectExpr(
        "parent_key AS item_id", "run_id", "municipality"
    )
    affected_items = checkpoint(
        details_for_ids(items, parent_keys, landing.PARENT_JOIN_KEY)
    )
    stored = history.entries().select(*landing.ARRIVAL_ORDER, "part")
    return skew_join(stored, affected_items, landing.ARRIVAL_ORDER, measure=True)


def ingest_reddit(
    pages: DataFrame,
    output: str,
    archive: DataFrame | None = None,
    state: DataFrame | None = None,
    day: date | None = None,
) -> RedditIngestResult:
    """Ingest posts newer than each municipality's high-water mark and advance the marks.

    The history keeps every occurrence of a post. The archive keeps the latest post per title,
    author and url. ``archive`` and ``state`` provide the initial data until ``output`` has its
    own. See ``StagedPages`` for ``day``.

    To ingest a late-arriving page, reprocess its run. A late listing is compared with the
    high-water mark from before its own run, so its posts are still stored. Late comments are
    attached to their post in both tables.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(pages, REDDIT_LISTING, REDDIT_COMMENTS, day=day)
    initial_records = load_initial_records(store, archive, reddit.SOURCE)
    clean_archive = UpsertedArchive(store, initial_records, reddit.STORY_KEY)
    history = IndexedPosts(store, HISTORY, landing.ARRIVAL_ORDER)
    existing = clean_archive.entries() if store.has(ARCHIVE) else initial_records

    # Checkpoint the marks: several steps read them, and they are a few rows among many seen ids.
    high_water_marks = checkpoint(
        reddit.get_stored_watermarks(store.read(HIGH_WATER_MARKS, state))
    )
    processed_pages = store.read(PROCESSED_PAGES, high_water_marks)
    items = staged_pages.sightings(REDDIT_LISTING)
    comment_pages = staged_pages.pages(REDDIT_COMMENTS)
    with_marks = with_previous_high_water_mark(
        items, processed_pages, "municipality", "created_utc"
    )
    candidate_dfs = [
        _join_processed_requests(
            with_marks.filter(exceeds_high_water_mark("created_utc")),
            processed_pages,
            "left_anti",
        )
    ]
    if store.has(HISTORY):
        candidate_dfs.append(
            _filter_with_late_comments(items, comment_pages, processed_pages, history)
        )
    candidates = union_all(*candidate_dfs, rank="kind_no").selectExpr(
        "*", "kind_no = 0 AS is_new"
    )
    candidates = checkpoint(candidates)
    posts = reddit.reddit_posts(candidates, comment_pages, keep=["is_new"]).checkpoint()
    latest_records = checkpoint(
        keep_first(posts.records, reddit.STORY_KEY, landing.latest_run_first())
    )
    latest_posts = posts.with_records(latest_records)

    changes = staged_pages.quarantine(
        store, _get_invalid_items(staged_pages.items(REDDIT_LISTING))
    )
    if not candidates.isEmpty():
        if store.has(HISTORY):
            update_history = partial(
                history.exchange, candidates.filter("NOT is_new"), posts
            )
        else:
            update_history = partial(
                history.exchange, None, Posts(initial_records).union(posts)
            )
        (latest_posts, upserts), history_changes = run_concurrently(
            store.spark, [partial(clean_archive.upsert, latest_posts), update_history]
        )
        accepted_pages = union_all(staged_pages.pages(REDDIT_LISTING), comment_pages)
        max_created_expr = (
            "array_max(filter(items, it -> it.item_id <> '').created_utc) AS mark"
        )
        new_pages = _join_processed_requests(
            accepted_pages, processed_pages, "left_anti"
        ).selectExpr("*", max_created_expr)
        changes += [
            *upserts,
            *history_changes,
            extend(store, PROCESSED_PAGES, processed_pages, new_pages),
            HIGH_WATER_MARKS.replace(
                reddit.filter_by_watermark(items, high_water_marks)[1]
            ),
            *staged_pages.note_arrivals(posts.records.filter("is_new")),
        ]
    store.commit(*changes)
    added = latest_posts.with_records(
        latest_posts.records.filter("is_new").drop("is_new")
    )
    raw_history = (
        read_posts(store, HISTORY) if store.has(HISTORY) else Posts(initial_records)
    )
    return RedditIngestResult(
        existing,
        added,
        clean_archive.posts(),
        raw_history,
        archive_keys=clean_archive.entries(),
    )
