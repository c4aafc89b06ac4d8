"""Snapshot ingestion jobs for Facebook, Instagram and Threads.

A municipality's snapshot contains the posts from its latest non-empty run. A failed run, or one
older than the stored snapshot, therefore overwrites nothing. To ingest a late-arriving page,
reprocess its run: this completes the snapshot unless a newer run has already replaced it.

Stored snapshots are looked up in the archive index. A run parses only the JSON files that contain
both replaced and retained posts, and leaves other municipalities' files untouched.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from townwire.operators.joins import broadcast_if_small, skew_join
from townwire.operators.nesting import Posts, unnest_comments
from townwire.plans.ingest import ARCHIVE, StagedPages, IngestResult
from townwire.platforms import accounts
from townwire.schemas import COMMENT_SHEET
from townwire.session import checkpoint
from townwire.sources import endpoints
from townwire.sources.endpoints import Endpoint
from townwire.sources.formats import COMMA_BOM
from townwire.sources.post_tables import IndexedPosts, read_posts
from townwire.sources.store import Store, Table

EXPORT = Table("export", COMMENT_SHEET, COMMA_BOM)


def _replace_snapshots(
    pages: DataFrame,
    output: str,
    build_posts: Callable[..., Posts],
    *source_endpoints: Endpoint,
    export: bool = False,
) -> IngestResult:
    """Replace each municipality's snapshot with the posts from its latest run.

    ``build_posts`` receives that run's pages for each of ``source_endpoints``. The first endpoint
    must be the one that returns posts.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(pages, *source_endpoints)
    snapshots = IndexedPosts(store, ARCHIVE, "municipality")
    existing = snapshots.entries()
    stored_runs = accounts.get_latest_runs(existing).withColumnRenamed(
        "run_id", "stored_run_id"
    )
    latest_runs = checkpoint(
        accounts.get_latest_runs(
            staged_pages.pages(source_endpoints[0]).filter("array_size(items) > 0")
        )
        .join(stored_runs, "municipality", "left")
        .filter("stored_run_id IS NULL OR run_id >= stored_run_id")
    )

    changes = staged_pages.quarantine(store)
    if not latest_runs.isEmpty():
        latest_runs = broadcast_if_small(latest_runs)
        new_posts = build_posts(
            *(
                accounts.filter_by_runs(staged_pages.pages(endpoint), latest_runs)
                for endpoint in source_endpoints
            )
        )
        if store.has(ARCHIVE):
            changes += snapshots.exchange_groups(latest_runs, new_posts)
        else:
            changes += snapshots.exchange(None, new_posts)
        if export:
            stored_posts = read_posts(store, ARCHIVE)
            retained_records = skew_join(
                stored_posts.records, latest_runs, "municipality", "left_anti"
            )
            changes.append(
                EXPORT.replace(
                    unnest_comments(
                        stored_posts.with_records(retained_records).union(new_posts)
                    )
                )
            )
    store.commit(*changes)
    archive = read_posts(store, ARCHIVE)
    added = archive.with_records(accounts.filter_by_runs(archive.records, latest_runs))
    return IngestResult(existing, added, archive, archive_keys=snapshots.entries())


def ingest_facebook(pages: DataFrame, output: str) -> IngestResult:
    """Replace the nested Facebook snapshots and their flattened comment export."""
    source_endpoints = (endpoints.FACEBOOK_POSTS,)
    return _replace_snapshots(
        pages, output, accounts.facebook_posts, *source_endpoints, export=True
    )


def ingest_instagram(pages: DataFrame, output: str) -> IngestResult:
    """Replace the snapshots of Instagram media and their comments."""
    source_endpoints = (endpoints.INSTAGRAM_MEDIA, endpoints.INSTAGRAM_COMMENTS)
    return _replace_snapshots(
        pages, output, accounts.instagram_posts, *source_endpoints
    )


def ingest_threads(pages: DataFrame, output: str) -> IngestResult:
    """Replace the snapshots of Threads posts and their replies."""
    source_endpoints = (endpoints.THREADS_POSTS, endpoints.THREADS_REPLIES)
    return _replace_snapshots(pages, output, accounts.threads_posts, *source_endpoints)
