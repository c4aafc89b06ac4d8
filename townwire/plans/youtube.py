"""Jobs that maintain the flat YouTube tables and the nested archive derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.operators.joins import broadcast_if_small, skew_join
from townwire.operators.keys import (
    details_for_ids,
    get_distinct_keys,
    have_same_rows,
    union_all,
)
from townwire.operators.nesting import Posts
from townwire.operators.ordering import number_rows
from townwire.plans.ingest import ARCHIVE, StagedPages, IngestResult, extend
from townwire.platforms import youtube
from townwire.schemas import STORED_COMMENTS, STORED_VIDEOS, conform_to_schema
from townwire.session import checkpoint, run_concurrently
from townwire.sources import endpoints, landing
from townwire.sources.formats import COMMA_LOSSLESS
from townwire.sources.post_tables import IndexedPosts, read_posts, replace_posts
from townwire.sources.store import Change, Store, Table

# Multi-file tables have no inherent row order, so each row stores its ``line_no``. ``run_id``
# identifies the run that ingested the row and is null for the table's initial rows.
VIDEOS = Table("videos", {**STORED_VIDEOS, "run_id": "bigint"}, COMMA_LOSSLESS)
COMMENTS = Table("comments", {**STORED_COMMENTS, "run_id": "bigint"}, COMMA_LOSSLESS)


@dataclass(frozen=True)
class VideoIngestResult(IngestResult):
    """Ingest result for videos, plus the added comment rows and the videos over the cap."""

    added_comments: DataFrame
    held_back: DataFrame


def _get_parquet_table(table: Table) -> Table:
    """Return a CSV table's Parquet copy. Both are committed together; jobs read only the copy."""
    return Table(f"{table.name}_parquet", table.schema)


def read_stored_rows(
    store: Store, table: Table, default: DataFrame | None = None
) -> DataFrame:
    """Read ``VIDEOS`` or ``COMMENTS``, falling back to ``default`` if it was never written."""
    parquet_table = _get_parquet_table(table)
    return (
        store.read(parquet_table)
        if store.has(parquet_table)
        else store.read(table, default)
    )


def _assign_next_line_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    stored: DataFrame,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Number rows after the stored table's maximum ``line_no`` and select that table's columns.

    If given, ``summary`` supplies the maximum ``line_no`` without a scan of the table.
    """
    line_no_source = stored if summary is None else summary
    max_line_no = line_no_source.selectExpr("coalesce(max(line_no), 0)").first()[0]
    numbered = number_rows(df, (), order_by, "line_no")
    return numbered.withColumn("line_no", F.col("line_no") + max_line_no).select(
        *stored.columns
    )


def _update_archive(
    store: Store, videos: DataFrame, comments: DataFrame, changed_rows: DataFrame
) -> list[Change]:
    """Rebuild the videos in ``changed_rows`` from both tables and replace them in the archive.

    Only their comments are shuffled and only their files are rewritten. An unindexed archive may
    have been built from different tables, so it is fully rebuilt and indexed.
    """
    archive = IndexedPosts(store, ARCHIVE, "platform_id")
    if not archive.is_indexed():
        return archive.replace(youtube.youtube_posts(videos, comments))
    changed_ids = checkpoint(get_distinct_keys(changed_rows, "video_id"))
    if changed_ids.isEmpty():
        return []
    changed_ids = broadcast_if_small(changed_ids)

    def filter_changed(df: DataFrame, key: str = "video_id") -> DataFrame:
        return checkpoint(skew_join(df, changed_ids.toDF(key), key, "left_semi"))

    posts = youtube.youtube_posts(filter_changed(videos), filter_changed(comments))
    return archive.exchange(filter_changed(archive.entries(), "platform_id"), posts)


def ingest_youtube(
    pages: DataFrame,
    output: str,
    videos: DataFrame | None = None,
    comments: DataFrame | None = None,
    cap: int | None = None,
    day: date | None = None,
    incremental: bool = False,
) -> VideoIngestResult:
    """Append new videos and their unseen comments to the flat tables, and rebuild the archive.

    Stored videos are not refreshed (see ``refresh_stored_videos``). ``videos`` and ``comments``
    provide the initial data until ``output`` has its own tables. If ``cap`` is set, search results
    are accepted only until their municipality has that many videos.

    With ``incremental``, which is implied by ``day`` (see ``StagedPages``), only videos with new
    rows are rebuilt. The records match a full rebuild, and other archive files are not rewritten.
    """
    store = Store(pages.sparkSession, output)
    staged_pages = StagedPages(
        pages,
        endpoints.YOUTUBE_SEARCH,
        endpoints.YOUTUBE_VIDEOS,
        endpoints.YOUTUBE_THREADS,
        endpoints.YOUTUBE_REPLIES,
        day=day,
    )
    videos = read_stored_rows(store, VIDEOS, videos)
    comments = read_stored_rows(store, COMMENTS, comments)
    is_full_rebuild = day is None and not incremental
    # A full rebuild needs comment counts per video. The same scan finds the maximum ``line_no``.
    comment_stats = (
        checkpoint(youtube.comment_stats_per_video(comments))
        if is_full_rebuild
        else None
    )

    search_results = staged_pages.items(endpoints.YOUTUBE_SEARCH)
    capped_results = None
    if cap is not None:
        capped_results = youtube.limit_to_cap(
            youtube.unseen_search_results(search_results, videos), videos, cap
        )
    video_details = staged_pages.sightings(endpoints.YOUTUBE_VIDEOS)
    candidates = checkpoint(
        youtube.new_videos(
            video_details, search_results, videos, store.has(VIDEOS), capped_results
        )
    )
    accepted_videos = candidates.filter("NOT over_cap").drop("over_cap")
    over_cap_videos = candidates.filter("over_cap").drop("over_cap")
    # Stored videos keep their ``run_id``, so late-arriving comments from that run still match.
    parent_videos = union_all(accepted_videos, videos.filter("run_id IS NOT NULL"))
    threads, replies = map(
        staged_pages.items, (endpoints.YOUTUBE_THREADS, endpoints.YOUTUBE_REPLIES)
    )
    unseen_comments = youtube.new_comments(
        parent_videos, threads, replies, comments, measure=store.has(COMMENTS)
    )
    # Sorting reads its input twice. Checkpoint to avoid comparing with all stored ids each time.
    unseen_comments = checkpoint(unseen_comments)
    new_videos, new_comments, changes = run_concurrently(
        store.spark,
        [
            lambda: _assign_next_line_numbers(
                accepted_videos, landing.ARRIVAL_ORDER, videos
            ),
            lambda: _assign_next_line_numbers(
                unseen_comments, youtube.THREAD_ORDER, comments, comment_stats
            ),
            lambda: staged_pages.quarantine(store),
        ],
    )

    appends = [
        extend(store, target_table, stored, new_rows)
        for table, stored, new_rows in (
            (VIDEOS, videos, new_videos),
            (COMMENTS, comments, new_comments),
        )
        if not (store.has(table) and new_rows.isEmpty())
        for target_table in (table, _get_parquet_table(table))
    ]
    all_videos = videos.union(new_videos)
    all_comments = comments.union(new_comments)
    if is_full_rebuild:
        counts = union_all(
            comment_stats, new_comments.selectExpr("video_id", "1L AS count")
        )
        posts = youtube.youtube_posts(all_videos, all_comments, counts=counts)
        changes += replace_posts(store, ARCHIVE, posts)
    elif appends or not store.has(ARCHIVE):
        changed_ids = new_videos.select("video_id").union(
            new_comments.select("video_id")
        )
        changes += _update_archive(store, all_videos, all_comments, changed_ids)
        changes += staged_pages.note_arrivals(
            youtube.with_comment_totals(accepted_videos, all_comments)
        )
    store.commit(*changes, *appends)
    archive = read_posts(store, ARCHIVE)
    new_ids = accepted_videos.selectExpr("video_id AS platform_id")
    added = archive.with_records(
        details_for_ids(archive.records, new_ids, "platform_id")
    )
    keys = dict(
        added_keys=new_ids, archive_keys=get_distinct_keys(all_videos, "video_id")
    )
    return VideoIngestResult(
        videos, added, archive, new_comments, over_cap_videos, **keys
    )


def rebuild_youtube_archive(
    videos: DataFrame, comments: DataFrame, output: str
) -> Posts:
    """Rebuild the nested archive from the two flat tables and return it."""
    store = Store(videos.sparkSession, output)
    store.commit(
        *replace_posts(store, ARCHIVE, youtube.youtube_posts(videos, comments))
    )
    return read_posts(store, ARCHIVE)


def refresh_stored_videos(
    pages: DataFrame, output: str, videos: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest landed details into the video table, leaving one row per video.

    Returns those rows with the ``action`` applied; ``kept`` rows have a null ``run_id``. The write
    is skipped if no row has changed. ``videos`` provides the initial data until ``output`` has its
    own table.

    If an ingest job has written an archive there, changed videos are updated in the same commit.
    """
    store = Store(pages.sparkSession, output)
    stored = read_stored_rows(store, VIDEOS, videos)
    video_details = landing.unnest_pages(pages, [endpoints.YOUTUBE_VIDEOS])
    merged = checkpoint(youtube.refresh_videos(stored, video_details))
    inserted = _assign_next_line_numbers(
        merged.filter("line_no IS NULL"), landing.ARRIVAL_ORDER, merged
    )
    refreshed = union_all(merged.filter("line_no IS NOT NULL"), inserted)
    video_rows = conform_to_schema(refreshed, VIDEOS.schema)
    if not (store.has(VIDEOS) and have_same_rows(video_rows, stored)):
        changes = [
            VIDEOS.replace(video_rows),
            _get_parquet_table(VIDEOS).replace(video_rows),
        ]
        if store.has(ARCHIVE) and store.has(COMMENTS):
            comments = read_stored_rows(store, COMMENTS)
            changes += _update_archive(
                store, video_rows, comments, video_rows.subtract(stored)
            )
        store.commit(*changes)
    return refreshed.withColumn("run_id", F.expr("if(action = 'kept', NULL, run_id)"))
