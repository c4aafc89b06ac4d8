"""The Bluesky ingest job."""

from datetime import date

from pyspark.sql import DataFrame

from townwire.operators.keys import drop_empty_keys, union_all
from townwire.operators.nesting import flat_post_export
from townwire.plans.ingest import (
    ARCHIVE,
    StagedPages,
    IngestResult,
    extend,
    load_initial_records,
)
from townwire.plans.upserts import UpsertedArchive
from townwire.platforms import bluesky
from townwire.schemas import INGEST_STATE, POST_SHEET
from townwire.sources.endpoints import BLUESKY_SEARCH, BLUESKY_THREAD
from townwire.sources.formats import COMMA
from townwire.sources.store import Store, Table

EXPORT = Table("export", POST_SHEET, COMMA)
SEEN_IDS = Table("seen_ids", INGEST_STATE)


def ingest_bluesky(
    pages: DataFrame,
    output: str,
    archive: DataFrame | None = None,
    state: DataFrame | None = None,
    day: date | None = None,
) -> IngestResult:
    """Ingest unseen posts and their replies, updating the archive, flat export and seen ids.

    New posts are upserted by id. ``archive`` and ``state`` provide the initial data until
    ``output`` has its own. See ``StagedPages`` for ``day``.

    To ingest a late-arriving page, reprocess its run. Late replies are added to their post in the
    archive, but the post's row in the append-only export is not updated.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(pages, BLUESKY_SEARCH, BLUESKY_THREAD, day=day)
    initial_records = load_initial_records(store, archive, bluesky.SOURCE)
    target_archive = UpsertedArchive(
        store, drop_empty_keys(initial_records, "platform_id"), "platform_id"
    )
    existing = target_archive.entries() if store.has(ARCHIVE) else initial_records
    seen_ids = bluesky.seen_ids(store.read(SEEN_IDS, state))

    search_results = staged_pages.sightings(BLUESKY_SEARCH)
    threads = staged_pages.pages(BLUESKY_THREAD)
    candidate_dfs = [
        bluesky.get_new_posts(
            search_results, threads, seen_ids, measure=store.has(SEEN_IDS)
        )
    ]
    if store.has(ARCHIVE):
        candidate_dfs.append(
            bluesky.filter_with_late_replies(search_results, threads, existing)
        )
    candidates = union_all(*candidate_dfs, rank="kind_no").selectExpr(
        "*", "kind_no = 0 AS is_new"
    )
    posts = bluesky.bluesky_posts(candidates, threads, keep=["is_new"]).checkpoint()

    changes = staged_pages.quarantine(store)
    has_new_posts = not posts.records.filter("is_new").isEmpty()
    if has_new_posts or not posts.records.isEmpty():
        posts, upserts = target_archive.upsert(posts)
        changes += upserts
    new_posts = posts.with_records(posts.records.filter("is_new").drop("is_new"))
    if has_new_posts:
        changes += [
            EXPORT.append(flat_post_export(new_posts)),
            extend(
                store,
                SEEN_IDS,
                seen_ids,
                new_posts.records.withColumnRenamed("platform_id", "seen_id"),
            ),
            *staged_pages.note_arrivals(new_posts.records),
        ]
    store.commit(*changes)
    return IngestResult(
        existing,
        new_posts,
        target_archive.posts(),
        archive_keys=target_archive.entries(),
    )
