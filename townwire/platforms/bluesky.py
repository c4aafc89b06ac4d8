"""Bluesky: search results, each with a thread page containing its replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import list_length, build_metrics_struct
from townwire.operators.joins import skew_join
from townwire.operators.keys import (
    details_for_ids,
    keep_first_unseen,
    get_distinct_keys,
    drop_empty_keys,
    union_all,
    filter_unseen,
)
from townwire.operators.nesting import Posts
from townwire.platforms.common import to_post_records, attach_paged_comments
from townwire.session import checkpoint
from townwire.sources import landing
from townwire.sources.endpoints import BLUESKY_SEARCH
from townwire.sources.landing import ARRIVAL_ORDER, CRAWL_KEY, PARENT_JOIN_KEY

SOURCE = BLUESKY_SEARCH.source


def seen_ids(state: DataFrame) -> DataFrame:
    """Return the ingest state rows that mark a Bluesky post as seen."""
    return state.filter(f"source = '{SOURCE}' AND seen_id <> ''")


def get_new_posts(
    items: DataFrame, thread_pages: DataFrame, state: DataFrame, measure: bool = False
) -> DataFrame:
    """Return the first occurrence of each unseen post whose thread was fetched in the same run.

    A post whose thread fetch failed stays unseen so that a later run can ingest it. See
    ``keep_first_unseen`` for ``measure``.
    """
    thread_keys = thread_pages.selectExpr(
        "run_id", "municipality", "parent_key AS item_id"
    )
    items_with_threads = details_for_ids(items, thread_keys, PARENT_JOIN_KEY)
    seen = seen_ids(state).selectExpr("seen_id AS item_id")
    return keep_first_unseen(
        items_with_threads, seen, "item_id", ARRIVAL_ORDER, measure
    )


def _visible_replies(thread_pages: DataFrame) -> DataFrame:
    return landing.unnest_items(thread_pages).filter("has_post")


def filter_with_late_replies(
    items: DataFrame, thread_pages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return items that were archived with fewer replies than their thread pages contain.

    ``stored`` has the archived posts' arrival order columns and ``n_comments``. It is filtered to
    the pages' ``run_id`` range, which lets the scan skip almost all of its files.
    """
    run_range = thread_pages.selectExpr("min(run_id)", "max(run_id)").first()
    archived = stored.filter(F.col("run_id").between(*run_range)).select(
        *ARRIVAL_ORDER, "n_comments"
    )
    replies = _visible_replies(thread_pages).withColumn("item_id", F.col("parent_key"))
    reply_counts = replies.groupBy(*PARENT_JOIN_KEY).count()
    with_counts = items.join(archived, list(ARRIVAL_ORDER)).join(
        reply_counts, list(PARENT_JOIN_KEY)
    )
    return with_counts.filter("count > n_comments").select(*items.columns)


def bluesky_posts(
    items: DataFrame, thread_pages: DataFrame, keep: Sequence[str] = ()
) -> Posts:
    """Build archive records from distinct posts and direct replies, excluding blocked replies."""
    nested = attach_paged_comments(
        items, _visible_replies(thread_pages), posts_repeat=False
    )
    return to_post_records(
        nested,
        SOURCE,
        build_metrics_struct(likes="likes", replies="comment_count"),
        keep,
    )


def count_new_posts_per_page(pages: DataFrame, state: DataFrame) -> DataFrame:
    """Count new posts per search page and flag whether an earlier page of its crawl had none."""
    accepted_pages = checkpoint(
        landing.accepted_pages(pages, [BLUESKY_SEARCH], ["item_id"])
    )
    items = drop_empty_keys(landing.unnest_items(accepted_pages), "item_id")
    first_runs = items.groupBy("item_id").agg(F.expr("min(run_id) AS run_id"))
    first_runs = filter_unseen(first_runs, seen_ids(state), "item_id", "seen_id")
    new_items = skew_join(items, first_runs, ["item_id", "run_id"], "left_semi")
    page_counts = (
        accepted_pages.select(
            "fetch_id", *CRAWL_KEY, "page_no", list_length("items").alias("n_items")
        )
        .join(
            new_items.groupBy("fetch_id").agg(F.expr("count(*) AS n_new")),
            "fetch_id",
            "left",
        )
        .fillna(0, ["n_new"])
    )
    stop_pages = (
        page_counts.filter("n_new = 0")
        .groupBy(*CRAWL_KEY)
        .agg(F.expr("min(page_no) AS stop_page"))
    )
    return skew_join(page_counts, stop_pages, CRAWL_KEY, "left").selectExpr(
        "fetch_id",
        "run_id",
        "municipality",
        "page_no",
        "n_items",
        "n_new",
        "coalesce(page_no > stop_page, false) AS after_stop",
    )


def reconcile_seen_state(
    state: DataFrame, archive: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ids in only the state or only the archive, with the last run that can restore each."""
    seen = get_distinct_keys(seen_ids(state), "seen_id", "platform_id")
    stored = get_distinct_keys(archive.filter(f"dataset = '{SOURCE}'"), "platform_id")
    unmatched_ids = (
        union_all(seen, stored, rank="side")
        .groupBy("platform_id")
        .agg(F.expr("count(*) AS sides"), F.expr("min(side) = 0 AS is_seen"))
        .filter("sides = 1")
        .selectExpr(
            "platform_id",
            "if(is_seen, 'seen_not_stored', 'stored_not_seen') AS problem",
        )
    )
    last_runs = (
        landing.sightings(pages, endpoints=[BLUESKY_SEARCH])
        .groupBy(F.expr("item_id AS platform_id"))
        .agg(F.expr("max(run_id) AS last_run_id"))
    )
    return unmatched_ids.join(last_runs, "platform_id", "left")
