"""News ingest jobs for the latest feeds and for historical backfills."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.operators.archives import sort_newest_first
from townwire.operators.keys import keep_first_unseen, merge_insert_only, union_all
from townwire.operators.nesting import Posts
from townwire.operators.ordering import number_sorted
from townwire.operators.periods import (
    SearchCalendar,
    assign_periods,
    build_search_periods,
)
from townwire.plans.ingest import (
    ARCHIVE,
    StagedPages,
    IngestResult,
    load_initial_records,
)
from townwire.platforms import news
from townwire.schemas import POST
from townwire.session import checkpoint
from townwire.sources.endpoints import NEWS_FEED
from townwire.sources.formats import COMMA_LOSSLESS
from townwire.sources.landing import ARRIVAL_ORDER
from townwire.sources.store import Store, Table

ARCHIVE_CSV = Table("archive_csv", POST, COMMA_LOSSLESS)


def _read_feed_entries(staged_pages: StagedPages) -> DataFrame:
    return news.parse_feed_entries(staged_pages.items(NEWS_FEED))


def _load_archive(store: Store, archive: DataFrame | None) -> DataFrame:
    """Load the JSON archive, falling back to its CSV copy if the JSON files are missing.

    Returns the initial records if no archive has been written yet.
    """
    if not store.has(ARCHIVE):
        return load_initial_records(store, archive, news.SOURCE)
    return store.read(ARCHIVE if store.is_intact(ARCHIVE) else ARCHIVE_CSV)


def _number_newest_first(records: DataFrame) -> DataFrame:
    return number_sorted(
        sort_newest_first(records, F.asc_nulls_last("link")), (), "record_no"
    )


def _insert_new_records(
    store: Store,
    staged_pages: StagedPages,
    candidates: DataFrame,
    links: DataFrame,
    downloads: DataFrame,
    archive: DataFrame | None,
) -> IngestResult:
    existing = _load_archive(store, archive)
    new_entries = keep_first_unseen(
        candidates, existing, "link", ARRIVAL_ORDER, measure=store.has(ARCHIVE)
    )
    new_records = checkpoint(news.news_posts(new_entries, links, downloads))
    has_new = not new_records.isEmpty()
    if not store.has(ARCHIVE):
        merged = _number_newest_first(
            merge_insert_only(existing, new_records, "link", ["record_no"])
        )
    elif has_new:
        merged = _number_newest_first(union_all(existing, new_records))
    else:
        merged = existing

    invalid_entries = _read_feed_entries(staged_pages).filter("problem IS NOT NULL")
    changes = staged_pages.quarantine(
        store, invalid_entries.withColumnRenamed("problem", "reason")
    )
    if has_new:
        changes += [ARCHIVE.replace(merged), ARCHIVE_CSV.replace(merged)]
        changes += staged_pages.note_arrivals(new_records)
    store.commit(*changes)
    return IngestResult(existing, Posts(new_records), Posts(merged))


def ingest_news(
    pages: DataFrame,
    links: DataFrame,
    downloads: DataFrame,
    output: str,
    archive: DataFrame | None = None,
    day: date | None = None,
) -> IngestResult:
    """Insert articles for new feed links. Existing links are never updated.

    The archive is written newest first, as JSON and as CSV, with each record's position in
    ``record_no``. ``archive`` provides the initial records until ``output`` has its own archive.
    See ``StagedPages`` for ``day``.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(pages, NEWS_FEED, day=day)
    candidates = _read_feed_entries(staged_pages).filter("problem IS NULL")
    return _insert_new_records(
        store, staged_pages, candidates, links, downloads, archive
    )


def backfill_news(
    pages: DataFrame,
    links: DataFrame,
    downloads: DataFrame,
    output: str,
    calendar: SearchCalendar,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Ingest entries dated within the calendar's backfill months, as in ``ingest_news``.

    Returns one row per month with the counts ``links``, ``already_stored``, ``added`` and
    ``added_with_text``. All months are ingested in one pass.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(pages, NEWS_FEED)
    dated_entries = assign_periods(
        _read_feed_entries(staged_pages).filter("problem IS NULL"), calendar
    )
    candidates = checkpoint(
        news.deduplicate_entries(dated_entries.filter("mode = 'backfill'"))
    )
    added = _insert_new_records(
        store, staged_pages, candidates, links, downloads, archive
    ).added.records

    period_cols = ["period_start", "period_end"]
    outcomes = candidates.select(*period_cols, "link").join(
        added.selectExpr("link", "text <> '' AS has_text"), "link", "left"
    )
    # Add a null-link row for every month so that months without links are still reported.
    months = build_search_periods(pages.sparkSession, calendar).filter(
        "mode = 'backfill'"
    )
    return (
        union_all(outcomes, months)
        .groupBy(*period_cols)
        .agg(
            F.expr("count(link) AS links"),
            F.expr("count(link) - count(has_text) AS already_stored"),
            F.expr("count(has_text) AS added"),
            F.expr("count_if(has_text) AS added_with_text"),
        )
    )
