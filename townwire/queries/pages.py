"""Queries over the landed pages of all sources and the runs that fetched them."""

from pyspark.sql import DataFrame, SparkSession

from townwire.operators import crawls, runs
from townwire.plans import exports
from townwire.platforms import bluesky, unified
from townwire.session import checkpoint, work_folder
from townwire.sources import landing
from townwire.sources.endpoints import ALL_ENDPOINTS, BLUESKY_SEARCH, REDDIT_LISTING
from townwire.sources.landing import CRAWL_KEY, REQUEST_KEY
from townwire.sources.tables import read_table, read_tables


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted pages into one row per item, numbered in arrival order per crawl."""
    pages = read_table(spark, data_dir, "landed_pages")
    accepted = checkpoint(landing.accepted_pages(pages, ALL_ENDPOINTS, ["item_id"]))
    items = landing.number_items(accepted, CRAWL_KEY, "item_no")
    return items.select("fetch_id", "pos", *REQUEST_KEY, "item_no", "item_id")


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined pages with the reason and whether another fetch recovered them."""
    pages = read_table(spark, data_dir, "landed_pages")
    rejected = exports.quarantine_pages(pages, work_folder(spark, "rejected-pages"))
    return rejected.select(
        "fetch_id", "run_id", "source", "kind", "status", "reason", "recovered"
    )


def unify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the common post table with the latest version of each post on all seven platforms."""
    pages = read_table(spark, data_dir, "landed_pages")
    return exports.write_common_posts(pages, work_folder(spark, "posts"))


def unify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the landed comments from six platforms into one flat table."""
    return unified.unify_comments(read_table(spark, data_dir, "landed_pages"))


def unseen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed posts that are not yet in the archives or the ingest state."""
    pages, *stored_tables = read_tables(
        spark, data_dir, "landed_pages", "post_archive", "stored_videos", "ingest_state"
    )
    return unified.unseen_posts(pages, unified.known_post_keys(*stored_tables))


def ingest_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched, existing, new and cumulative posts per source and run."""
    pages, *stored_tables = read_tables(
        spark, data_dir, "landed_pages", "post_archive", "stored_videos"
    )
    return unified.ingest_counts_per_run(
        pages, unified.stored_post_keys(*stored_tables)
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in likes for posts seen in multiple runs."""
    return unified.engagement_growth(read_table(spark, data_dir, "landed_pages"))


def top_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top N items of each Reddit listing and Bluesky search."""
    pages = read_table(spark, data_dir, "landed_pages")
    items = landing.unnest_pages(pages, [REDDIT_LISTING, BLUESKY_SEARCH], ["item_id"])
    return crawls.top_per_listing(items).selectExpr(
        *CRAWL_KEY, "item_no", "item_id AS platform_id"
    )


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts per Bluesky search page and flag pages that were fetched unnecessarily."""
    return bluesky.count_new_posts_per_page(
        *read_tables(spark, data_dir, "landed_pages", "ingest_state")
    )


def reconcile_seen_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bluesky posts that are in either the seen ids or the archive, but not both."""
    tables = read_tables(
        spark, data_dir, "ingest_state", "post_archive", "landed_pages"
    )
    return bluesky.reconcile_seen_state(*tables)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields present in item payloads per endpoint and run."""
    return crawls.profile_payload_fields(read_table(spark, data_dir, "landed_pages"))


def unfinished_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawls that are missing pages or stopped early, with the page to resume from."""
    return crawls.find_unfinished_crawls(read_table(spark, data_dir, "landed_pages"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collection run's attempts, failures and duration, per source and in total."""
    return runs.run_summary(read_table(spark, data_dir, "run_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that failed for a municipality in two or more consecutive runs."""
    return runs.failure_streaks(read_table(spark, data_dir, "run_log"))
