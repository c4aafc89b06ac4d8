"""Ingest jobs, each returning the resulting archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.operators.keys import union_all
from townwire.operators.nesting import Posts, unnest_comments
from townwire.operators.runs import FAILED
from townwire.plans import audit, collection, daily
from townwire.plans.ingest import IngestResult
from townwire.plans.quality import report_quality
from townwire.plans.youtube import VideoIngestResult, refresh_stored_videos
from townwire.platforms.youtube import ARCHIVE_CAP
from townwire.session import run_concurrently, work_folder
from townwire.sources.tables import read_optional_table, read_table

_REDDIT_COLUMNS = (
    "title",
    "author",
    "url",
    "platform_id",
    "run_id",
    "text",
    "created_at",
    "metrics.upvotes",
    "n_comments",
)


def _ingest(
    spark: SparkSession, data_dir: str, source: str, **settings: object
) -> IngestResult:
    return collection.ingest_source(
        spark, source, data_dir, work_folder(spark, source), **settings
    )


def _flatten_comments(posts: Posts, *columns: str) -> DataFrame:
    fields = (
        f"comment.{name} AS comment_{name}" for name in ("author", "text", "likes")
    )
    return posts.comment_rows().selectExpr(*columns, "comment_no", *fields)


def ingest_bluesky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new Bluesky posts and return the archive. Existing posts have a null ``run_id``."""
    return _ingest(spark, data_dir, "bluesky").archive.records.selectExpr(
        "platform_id",
        "run_id",
        "author",
        "text",
        "created_at",
        "metrics.likes",
        "metrics.replies",
        "n_comments",
    )


def bluesky_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly ingested Bluesky posts, one row per post and direct reply."""
    return _flatten_comments(
        _ingest(spark, data_dir, "bluesky").added, "platform_id", "run_id"
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles with new links and return the news archive, numbered newest first."""
    return _ingest(spark, data_dir, "news").archive.records.selectExpr(
        "record_no AS sort_no",
        "link",
        "title",
        "source_name",
        "url",
        "created_at",
        "text",
        "run_id IS NOT NULL AS is_new",
    )


def news_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly ingested articles with their publisher, URL and body."""
    added_df = _ingest(spark, data_dir, "news").added.records
    return added_df.select("link", "title", "source_name", "url", "created_at", "text")


def ingest_reddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Reddit and return the clean archive: the latest post per title, author and URL."""
    return _ingest(spark, data_dir, "reddit").archive.records.select(*_REDDIT_COLUMNS)


def reddit_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw Reddit history: all stored records plus fetched posts past the watermark."""
    return _ingest(spark, data_dir, "reddit").history.records.select(*_REDDIT_COLUMNS)


def reddit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts an ingest adds to the clean Reddit archive, one row per cleaned comment."""
    added_posts = _ingest(spark, data_dir, "reddit").added
    return _flatten_comments(added_posts, "fetch_id", "pos", "platform_id")


def _archived_videos(result: VideoIngestResult, *columns: str) -> DataFrame:
    added_counts_df = result.added_comments.groupBy(
        F.expr("video_id AS platform_id")
    ).count()
    return result.archive.records.join(
        added_counts_df, "platform_id", "left"
    ).selectExpr(
        "platform_id AS video_id",
        *columns,
        "title",
        "author AS channel",
        "created_at AS published_date",
        "metrics.views",
        "metrics.likes",
        "metrics.comments AS comments_count",
        "coalesce(count, 0) AS n_added",
        "n_comments",
    )


def ingest_youtube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest YouTube and return every archived video with its total and new comment counts."""
    return _archived_videos(
        _ingest(spark, data_dir, "youtube"), "run_id IS NOT NULL AS is_new"
    )


def ingest_youtube_capped(
    spark: SparkSession, data_dir: str, cap: int = ARCHIVE_CAP
) -> DataFrame:
    """Ingest YouTube with a per-municipality cap and label each video stored, added or over_cap."""
    result = _ingest(spark, data_dir, "youtube", cap=cap)
    status_expr = "if(run_id IS NULL, 'stored', 'added') AS status"
    archived_df = _archived_videos(result, status_expr, "municipality")
    over_cap_df = result.held_back.selectExpr(
        "*", "'over_cap' AS status", "0L AS n_added", "0L AS n_comments"
    )
    # A video can have stored comments even if it was never archived.
    comments_df = read_optional_table(spark, data_dir, "stored_comments")
    with_counts_df = over_cap_df.join(
        comments_df.groupBy("video_id").count(), "video_id", "left"
    )
    with_counts_df = with_counts_df.withColumn(
        "n_comments", F.coalesce("count", "n_comments")
    )
    return archived_df.union(with_counts_df.select(*archived_df.columns))


def refresh_youtube_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and refresh the archive, returning the latest video details and comment totals."""
    output_dir = work_folder(spark, "refreshed")
    collection.ingest_source(
        spark, "youtube", data_dir, f"{output_dir}/youtube", incremental=True
    )
    pages_df = read_table(spark, data_dir, "landed_pages")
    refresh_stored_videos(pages_df, f"{output_dir}/youtube")
    return collection.read_all_posts(spark, output_dir, ["youtube"]).records.selectExpr(
        "platform_id AS video_id",
        "title",
        "author AS channel",
        "metrics.views",
        "metrics.likes",
        "metrics.comments AS comments_count",
        "n_comments",
    )


def ingest_facebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each municipality's Facebook snapshot, returning one row per post and comment."""
    archive = _ingest(spark, data_dir, "facebook").archive
    key_cols = ("municipality", "record_no AS post_no", "comment_no", "run_id")
    flattened_df = unnest_comments(
        archive, *key_cols, "comment.author AS comment_author"
    )
    trailing_cols = ("comment_author", "comment_text")
    return flattened_df.selectExpr(
        f"* EXCEPT ({', '.join(trailing_cols)})", *trailing_cols
    )


def ingest_instagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each municipality's Instagram snapshot, returning one row per post and comment."""
    return (
        _ingest(spark, data_dir, "instagram")
        .archive.comment_rows()
        .selectExpr(
            "municipality",
            "record_no AS post_no",
            "comment_no",
            "platform_id",
            "url",
            "text",
            "created_at",
            "media_type",
            "media_url",
            "metrics.likes",
            "metrics.comments AS comments_count",
            "comment.comment_id",
            "comment.author AS comment_author",
            "comment.text AS comment_text",
            "comment.likes AS comment_likes",
        )
    )


def ingest_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each municipality's Threads snapshot, returning one row per post and reply."""
    return (
        _ingest(spark, data_dir, "threads")
        .archive.comment_rows()
        .selectExpr(
            "municipality",
            "record_no AS post_no",
            "comment_no AS reply_no",
            "platform_id",
            "author",
            "url",
            "text",
            "created_at",
            "metrics.likes",
            "metrics.replies",
            "metrics.reposts",
            "metrics.quotes",
            "comment.comment_id AS reply_id",
            "comment.author AS reply_author",
            "comment.text AS reply_text",
            "comment.url AS reply_url",
            "comment.likes AS reply_likes",
        )
    )


def run_all_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four active sources, and report each one's status, counts and duration."""
    report = collection.run_all_ingests(spark, data_dir, work_folder(spark, "ingests"))
    return report.select(
        "source", "status", "error", "existing", "added", "accumulated", "seconds"
    )


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing day in order, and report when each post and its comments arrived."""
    output_dir = work_folder(spark, "days")
    for day in daily.landing_days(read_table(spark, data_dir, "landed_pages")):
        run_log_df = daily.ingest_day(spark, day, data_dir, output_dir)
        if failed_run := run_log_df.filter(run_log_df.status == FAILED).first():
            raise RuntimeError(
                f"Ingesting {failed_run.source} failed on {day}: {failed_run.error}"
            )
    return daily.read_arrivals(spark, output_dir)


def audit_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the active sources, and count the posts, comments and errors in the output files."""
    output_dir = work_folder(spark, "ingests")
    sources = collection.ACTIVE_SOURCES
    ingest = partial(collection.ingest_source, spark, data_dir=data_dir)
    run_concurrently(
        spark,
        (partial(ingest, name, output=f"{output_dir}/{name}") for name in sources),
    )
    return audit.audit_archives(
        spark, output_dir, work_folder(spark, "audit"), sources
    ).totals


def quality_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest the active sources, then profile the resulting archives."""
    jobs = (
        partial(_ingest, spark, data_dir, source)
        for source in collection.ACTIVE_SOURCES
    )
    records_df = union_all(
        *(result.archive.records for result in run_concurrently(spark, jobs))
    )
    return report_quality(records_df, work_folder(spark, "quality")).profile
