"""Queries on news feeds, their search periods and the linked articles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from townwire.models import article_body
from townwire.operators import articles, periods
from townwire.operators.periods import SearchCalendar
from townwire.plans import news as news_job
from townwire.platforms import news
from townwire.session import work_folder
from townwire.sources import landing
from townwire.sources.endpoints import NEWS_FEED
from townwire.sources.tables import read_table, read_tables

# A fixed as-of date keeps results reproducible. Pass another calendar to advance the date.
CALENDAR = SearchCalendar(as_of=date(2026, 7, 6))
FEED_SEARCH = "https://news.example/rss/search?q="


def _read_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    pages_df = read_table(spark, data_dir, "landed_pages")
    return news.parse_feed_entries(landing.unnest_pages(pages_df, [NEWS_FEED]))


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed feed entry with its publisher and any error that blocks ingestion."""
    return _read_feed_entries(spark, data_dir).selectExpr(
        "fetch_id",
        "pos",
        "municipality",
        "link",
        "title",
        "created_at AS published",
        "source_name",
        "problem",
    )


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article body from each downloaded page using HTML tag rules."""
    return articles.extract_article_text(read_table(spark, data_dir, "article_pages"))


def detect_article_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the article body in each downloaded page using a layout-independent model."""
    return article_body.detect_article_body(
        read_table(spark, data_dir, "article_pages")
    )


def publisher_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article coverage per publisher by stage: URL resolution, download and extraction."""
    links_df, downloads_df = read_tables(spark, data_dir, "news_links", "article_pages")
    return news.publisher_coverage(
        _read_feed_entries(spark, data_dir), links_df, downloads_df
    )


def article_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed links that still need to be resolved or downloaded."""
    links_df, downloads_df = read_tables(spark, data_dir, "news_links", "article_pages")
    return news.article_fetch_worklist(
        _read_feed_entries(spark, data_dir), links_df, downloads_df
    )


def backfill_news(
    spark: SparkSession, data_dir: str, calendar: SearchCalendar = CALENDAR
) -> DataFrame:
    """Backfill the news archive and report article counts per month."""
    *input_dfs, archive_df = read_tables(
        spark, data_dir, "landed_pages", "news_links", "article_pages", "post_archive"
    )
    return news_job.backfill_news(
        *input_dfs, work_folder(spark, "news"), calendar, archive_df
    )


def news_search_urls(
    spark: SparkSession, data_dir: str, calendar: SearchCalendar = CALENDAR
) -> DataFrame:
    """Build the feed search URL for each monitored municipality and period."""
    return periods.plan_feed_requests(
        read_table(spark, data_dir, "run_log"), calendar, FEED_SEARCH
    )


def assign_periods(
    spark: SparkSession, data_dir: str, calendar: SearchCalendar = CALENDAR
) -> DataFrame:
    """Assign each archived post to the search periods that contain its creation date."""
    with_periods_df = periods.assign_periods(
        read_table(spark, data_dir, "post_archive"), calendar
    )
    return with_periods_df.select(
        "record_no", "mode", "period_start", "period_end", "dataset", "created_day"
    )
