"""Queries over YouTube searches, videos and comments."""

from pyspark.sql import DataFrame, SparkSession

from townwire.models import comment_counts
from townwire.operators import commenters
from townwire.operators.keys import drop_empty_keys
from townwire.operators.ordering import number_rows
from townwire.plans import youtube as youtube_job
from townwire.platforms import youtube
from townwire.schemas import VIDEO_ROW
from townwire.session import checkpoint, work_folder
from townwire.sources import landing
from townwire.sources.endpoints import (
    YOUTUBE_REPLIES,
    YOUTUBE_SEARCH,
    YOUTUBE_THREADS,
    YOUTUBE_VIDEOS,
)
from townwire.sources.tables import read_table, read_tables


def youtube_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed video details to video table rows, keeping duplicates."""
    details = landing.unnest_pages(
        read_table(spark, data_dir, "landed_pages"), [YOUTUBE_VIDEOS]
    )
    videos = youtube.youtube_videos(drop_empty_keys(details, "item_id"))
    return videos.select("fetch_id", "pos", *VIDEO_ROW)


def youtube_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed comments and number them per video, each parent before its replies."""
    endpoints = (YOUTUBE_THREADS, YOUTUBE_REPLIES)
    pages = checkpoint(
        landing.accepted_pages(read_table(spark, data_dir, "landed_pages"), endpoints)
    )
    threads, replies = (
        landing.unnest_items(landing.filter_by_endpoints(pages, [endpoint]))
        for endpoint in endpoints
    )
    comments = youtube.youtube_comments(threads, replies)
    return number_rows(comments, "video_id", youtube.THREAD_ORDER, "comment_no").select(
        "comment_id",
        "video_id",
        "comment_no",
        "parent_id",
        "author",
        "comment_text",
        "likes",
        "published_date",
    )


def rebuild_youtube_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nested archive from the flat tables and return one row per video and comment."""
    tables = read_tables(spark, data_dir, "stored_videos", "stored_comments")
    archive = youtube_job.rebuild_youtube_archive(
        *tables, work_folder(spark, "youtube")
    )
    return archive.comment_rows().selectExpr(
        "platform_id",
        "comment_no",
        "author",
        "metrics.views",
        "n_comments",
        "comment.comment_id",
        "comment.parent_id",
        "comment.author AS comment_author",
        "comment.text AS comment_text",
        "comment.likes AS comment_likes",
    )


def refresh_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest landed details into the video table and report the action per video."""
    pages, videos = read_tables(spark, data_dir, "landed_pages", "stored_videos")
    refreshed = youtube_job.refresh_stored_videos(
        pages, work_folder(spark, "youtube"), videos
    )
    return refreshed.select(
        "video_id",
        "action",
        "run_id",
        "title",
        "channel",
        "views",
        "likes",
        "comments_count",
    )


def _get_candidate_videos(pages: DataFrame, videos: DataFrame) -> DataFrame:
    return youtube.unseen_search_results(
        landing.unnest_pages(pages, [YOUTUBE_SEARCH]), videos
    )


def admit_videos_to_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unseen search results, limited to each municipality's remaining archive capacity."""
    pages, videos = read_tables(spark, data_dir, "landed_pages", "stored_videos")
    selected_videos = youtube.limit_to_cap(_get_candidate_videos(pages, videos), videos)
    return youtube.flag_fetched_details(
        selected_videos, landing.sightings(pages, (), [YOUTUBE_VIDEOS])
    )


def video_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unseen search results into batches, one per video details request."""
    pages, videos = read_tables(spark, data_dir, "landed_pages", "stored_videos")
    return youtube.batch_video_ids(_get_candidate_videos(pages, videos))


def comment_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List videos and threads that report comments or replies, and whether a fetch is pending."""
    return youtube.comment_fetch_worklist(read_table(spark, data_dir, "landed_pages"))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's stored comment count with its reported count."""
    videos, comments = read_tables(spark, data_dir, "stored_videos", "stored_comments")
    return youtube.comment_coverage(videos, comments)


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct commenters on each municipality's videos, per month and overall."""
    comments, videos = read_tables(spark, data_dir, "stored_comments", "stored_videos")
    return commenters.distinct_commenters(comments, videos)


def approx_frequent_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, often bots, that wrote at least 0.1% of all stored comments."""
    return commenters.frequent_commenters(
        read_table(spark, data_dir, "stored_comments")
    )


def estimate_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment counts for videos that report none."""
    return comment_counts.estimate_comment_counts(
        read_table(spark, data_dir, "stored_videos")
    )
