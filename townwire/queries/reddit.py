"""Queries over Reddit comment trees and high-water marks."""

from pyspark.sql import DataFrame, SparkSession

from townwire.functions.records import field_defaults
from townwire.operators import trees
from townwire.platforms import reddit
from townwire.platforms.reddit import SIBLING_ORDER, TREE_KEY
from townwire.session import checkpoint
from townwire.sources import landing
from townwire.sources.endpoints import REDDIT_COMMENTS, REDDIT_LISTING
from townwire.sources.tables import read_table, read_tables

_COMMENT = ("run_id", "municipality", "post_id", "comment_id")


def _read_comment_nodes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    pages = read_table(spark, data_dir, "landed_pages")
    fields = ["item_id", "parent_id", "is_more", *columns]
    return reddit.to_tree_nodes(
        landing.unnest_pages(pages, [REDDIT_COMMENTS], fields), *columns
    )


def flatten_comment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments reachable from the root of their tree, numbered breadth-first."""
    nodes = _read_comment_nodes(spark, data_dir, "author", "likes")
    return (
        trees.flatten_comment_tree(nodes, TREE_KEY, SIBLING_ORDER)
        .withColumns(field_defaults({"author": reddit.DELETED_AUTHOR}))
        .selectExpr(
            *_COMMENT, "parent_id", "depth", "comment_no", "author", "likes AS upvotes"
        )
    )


def reply_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the descendant count, height and total upvotes of each comment's subtree."""
    totals = trees.subtree_totals(
        _read_comment_nodes(spark, data_dir, "likes"), TREE_KEY, SIBLING_ORDER, "likes"
    )
    return totals.withColumnRenamed("subtree_total", "subtree_upvotes").select(
        *_COMMENT, "root_id", "n_descendants", "height", "subtree_upvotes"
    )


def posts_lost_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving posts that the high-water mark filtered out."""
    pages, *stored_tables = read_tables(
        spark, data_dir, "landed_pages", "ingest_state", "post_archive"
    )
    observations = checkpoint(
        landing.sightings(pages, ["title", "created_utc"], [REDDIT_LISTING])
    )
    return reddit.find_late_posts(observations, *stored_tables)


def reddit_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's updated high-water mark, the cutoff for its next run."""
    pages, state = read_tables(spark, data_dir, "landed_pages", "ingest_state")
    observations = landing.sightings(pages, ["created_utc"], [REDDIT_LISTING])
    _, watermarks = reddit.filter_by_watermark(observations, state)
    return watermarks.select("municipality", "mark")
