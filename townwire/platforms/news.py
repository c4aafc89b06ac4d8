"""News: join feed entries to resolved links and downloaded pages, and extract article text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import build_metrics_struct
from townwire.functions.text import publisher_from_title
from townwire.operators import articles
from townwire.operators.joins import prefilter_by_batch_keys, skew_join
from townwire.operators.keys import keep_first
from townwire.operators.nesting import Posts
from townwire.platforms.common import to_post_records
from townwire.schemas import POST
from townwire.session import checkpoint
from townwire.sources.endpoints import NEWS_FEED
from townwire.sources.landing import ARRIVAL_ORDER

SOURCE = NEWS_FEED.source


def parse_feed_entries(items: DataFrame) -> DataFrame:
    """Return feed items with their ``link``, publisher and any validation error in ``problem``."""
    problem_expr = """
        CASE WHEN item_id IS NULL THEN 'no_link'
             WHEN title IS NULL THEN 'no_title'
             WHEN created_at IS NULL THEN 'no_date' END"""
    derived_cols = {
        "source_name": publisher_from_title("title"),
        "problem": F.expr(problem_expr),
    }
    return items.withColumns(derived_cols).withColumnRenamed("item_id", "link")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return the first entry for each non-null link, by arrival order."""
    return keep_first(entries.filter("link IS NOT NULL"), "link", ARRIVAL_ORDER)


def join_article_bodies(
    entries: DataFrame, links: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Add each entry's resolved ``url``, extraction ``method`` and ``text``, null if unavailable.

    Pages are parsed during the scan. For a small batch, only the pages it references are parsed.
    """
    urls = links.groupBy("link").agg(F.expr("min(url) AS url"))
    resolved = checkpoint(entries.join(urls, "link", "left"))
    bodies = articles.extract_article_text(
        prefilter_by_batch_keys(downloads, resolved, "url")
    )
    return skew_join(resolved, bodies.drop("download_id"), "url", "left")


def news_posts(entries: DataFrame, links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build archive records from distinct entries, using empty text when the page is missing."""
    posts = join_article_bodies(entries, links, downloads).fillna("", ["text"])
    posts = posts.selectExpr(
        "*",
        "link AS item_id",
        "0L AS n_comments",
        f"CAST(array() AS {POST['comments']}) AS comments",
    )
    return to_post_records(Posts(posts), SOURCE, build_metrics_struct()).records


def publisher_coverage(
    entries: DataFrame, links: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Count the links resolved, downloaded and successfully extracted for each publisher."""
    deduplicated = deduplicate_entries(
        entries.select("link", "source_name", *ARRIVAL_ORDER)
    )
    return (
        join_article_bodies(deduplicated, links, downloads)
        .groupBy("source_name")
        .agg(
            F.expr("count(*) AS n_links"),
            F.expr("count(url) AS n_resolved"),
            F.expr("count(method) AS n_downloaded"),
            F.expr("count_if(method = 'primary') AS n_primary"),
            F.expr("count_if(method = 'fallback') AS n_fallback"),
        )
    )


def article_fetch_worklist(
    entries: DataFrame, links: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return links without a usable page, with the ``step`` to retry and its attempt count."""
    resolve_stats = links.groupBy("link").agg(
        F.expr("min(url) AS url"), F.expr("count(*) AS resolves")
    )
    download_stats = downloads.groupBy("url").agg(
        F.expr(f"bool_or({articles.IS_USABLE}) AS has_page"),
        F.expr("count(*) AS downloads"),
    )
    feed_links = (
        entries.select("link").dropna().distinct().join(resolve_stats, "link", "left")
    )
    return (
        skew_join(feed_links, download_stats, "url", "left")
        .filter("has_page IS NOT TRUE")
        .selectExpr(
            "link",
            "url",
            "if(url IS NULL, 'resolve', 'download') AS step",
            "coalesce(if(url IS NULL, resolves, downloads), 0) AS n_attempts",
        )
    )
