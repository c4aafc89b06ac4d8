"""Queries that export, search and summarize the post archives."""

from pyspark.sql import DataFrame, SparkSession

from townwire.functions import dates
from townwire.functions.text import clean_text
from townwire.models import topics
from townwire.operators import archives, mentions, nesting, phrases
from townwire.plans import exports
from townwire.session import work_folder
from townwire.sources.tables import read_table, read_tables


def _read_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


def flat_post_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per post, with its comments concatenated into a single string."""
    return exports.export_flat_posts(
        _read_post_archive(spark, data_dir), work_folder(spark, "post-sheet")
    )


def unnest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archive to one row per comment, keeping posts without comments."""
    posts = nesting.Posts(_read_post_archive(spark, data_dir))
    return nesting.unnest_comments(posts, "record_no", "comment_no")


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each archive, drop records without a key, and number the rest newest first."""
    compacted = exports.compact_archive(
        _read_post_archive(spark, data_dir), work_folder(spark, "compacted")
    )
    return compacted.select(
        "dataset", "platform_id", "record_no", "created_at", "text", "copies", "sort_no"
    )


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags and symbols from stored comments and flag the rows that changed."""
    comments = read_table(spark, data_dir, "stored_comments")
    return comments.withColumn("cleaned", clean_text("comment_text")).selectExpr(
        "line_no", "cleaned", "coalesce(cleaned <> comment_text, false) AS changed"
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's ``created_at`` to a timestamp and flag values that look like dates."""
    return _read_post_archive(spark, data_dir).select(
        "record_no",
        "created_at",
        dates.looks_like_date("created_at").alias("looks_like_date"),
        dates.parse_created_at("created_at").alias("created_ts"),
    )


def keyword_search(
    spark: SparkSession, data_dir: str, term: str = "Zarnoçã"
) -> DataFrame:
    """Find archived posts whose title or text contains ``term``, ignoring case and accents."""
    matches = phrases.keyword_search(_read_post_archive(spark, data_dir), term)
    return matches.select(
        "record_no", "dataset", "municipality", "platform_id", "in_title", "in_text"
    )


def municipality_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each archived post with every tracked municipality that it mentions."""
    return mentions.municipality_mentions(
        *read_tables(spark, data_dir, "post_archive", "run_log")
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and comments per municipality, platform and day."""
    return archives.daily_activity(_read_post_archive(spark, data_dir))


def most_discussed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's top ten posts by comment count."""
    return archives.most_discussed_posts(_read_post_archive(spark, data_dir)).select(
        "municipality",
        "top_no",
        "record_no",
        "dataset",
        "platform_id",
        "n_comments",
        "n_commenters",
        "comment_likes",
    )


def news_shared_on_reddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived articles linked from Reddit posts, with their engagement totals."""
    return archives.news_shared_on_reddit(_read_post_archive(spark, data_dir))


def same_story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records of the same story by matching id, url or title."""
    return archives.cluster_same_story_records(_read_post_archive(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from archived posts and comments, with their weights per municipality."""
    return topics.post_topics(_read_post_archive(spark, data_dir))
