"""Reddit: incremental listing ingestion using a high-water mark, with a comment tree per post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import format_epoch
from townwire.functions.records import (
    build_comment_struct,
    field_defaults,
    build_metrics_struct,
)
from townwire.functions.text import clean_text
from townwire.operators import marks, trees
from townwire.operators.keys import details_for_ids, keep_first, filter_unseen
from townwire.operators.nesting import MAX_COLLECTED_COMMENTS, Posts, attach_comments
from townwire.platforms.common import to_post_records
from townwire.sources.endpoints import REDDIT_LISTING
from townwire.sources.landing import ARRIVAL_ORDER, unnest_items

SOURCE = REDDIT_LISTING.source
# Placeholder author for deleted accounts.
DELETED_AUTHOR = "Deleted"
# Reposts get a new id, so the clean archive deduplicates on these fields instead.
STORY_KEY = ("title", "author", "url")
TREE_KEY = ("post_id", "run_id", "municipality")
SIBLING_ORDER = ("fetch_id", "pos")


def normalized_fields() -> dict[str, Column]:
    """Return expressions that normalize a post's or comment's ``author`` and ``text``."""
    return {**field_defaults({"author": DELETED_AUTHOR}), "text": clean_text("text")}


def get_stored_watermarks(state: DataFrame) -> DataFrame:
    """Return the ingest state rows that hold each municipality's Reddit high-water mark."""
    return state.filter(f"source = '{SOURCE}'")


def filter_by_watermark(
    observations: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return observations newer than their municipality's watermark, and the updated state."""
    new_observations, updated_watermarks = marks.apply_high_water_mark(
        observations, get_stored_watermarks(state), "municipality", "created_utc"
    )
    return new_observations, updated_watermarks.withColumn("source", F.lit(SOURCE))


def to_tree_nodes(items: DataFrame, *keep: str) -> DataFrame:
    """Convert comment items to the tree operators' node schema, dropping "more" stubs."""
    return items.filter("NOT is_more").selectExpr(
        "run_id",
        "municipality",
        "parent_key AS post_id",
        "item_id AS comment_id",
        "parent_id",
        *SIBLING_ORDER,
        *keep,
    )


def reddit_posts(
    observations: DataFrame, comment_pages: DataFrame, keep: Sequence[str] = ()
) -> Posts:
    """Build archive records with comments in breadth-first order, plus any ``keep`` columns."""
    post_keys = observations.selectExpr(
        "item_id AS parent_key", "run_id", "municipality"
    )
    items = unnest_items(details_for_ids(comment_pages, post_keys, post_keys.columns))
    comment = build_comment_struct(
        comment_id="item_id",
        parent_id="parent_id",
        likes="likes",
        **normalized_fields(),
    )
    nodes = to_tree_nodes(items.withColumn("comment", comment), "comment")
    comment_lists, viral_comments = trees.breadth_first_lists(
        nodes, TREE_KEY, SIBLING_ORDER, MAX_COLLECTED_COMMENTS
    )
    post_columns = {
        "post_id": F.col("item_id"),
        "created_at": format_epoch("created_utc"),
    }
    posts = observations.withColumns(normalized_fields() | post_columns)
    metrics = build_metrics_struct(upvotes="likes", comments="comment_count")
    nested = attach_comments(posts, comment_lists, viral_comments, TREE_KEY)
    return to_post_records(nested, SOURCE, metrics, keep)


def find_late_posts(
    observations: DataFrame, state: DataFrame, archive: DataFrame
) -> DataFrame:
    """Find unarchived, late-arriving posts dropped by the watermark, with their lag in seconds."""
    timestamped = observations.filter("created_utc IS NOT NULL")
    with_watermark = marks.with_previous_high_water_mark(
        timestamped, get_stored_watermarks(state), "municipality", "created_utc"
    )
    ever_passed = F.expr(
        f"bool_or({marks.exceeds_high_water_mark('created_utc')}) AS ever_passed"
    )
    late_posts = keep_first(
        with_watermark, "item_id", ARRIVAL_ORDER, ever_passed
    ).filter("NOT ever_passed")
    stored = archive.filter(f"dataset = '{SOURCE}'")
    return filter_unseen(late_posts, stored, "item_id", "platform_id").selectExpr(
        "item_id AS platform_id",
        "run_id",
        "municipality",
        "title",
        "mark_before - created_utc AS seconds_behind",
    )
