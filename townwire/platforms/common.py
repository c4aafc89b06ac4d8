"""Transformations shared across platforms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import build_comment_struct
from townwire.operators.nesting import Posts, nest_comments
from townwire.schemas import COMMENT, POST, conform_to_schema
from townwire.sources import landing

# Maps each comment field to its source item column.
_COMMENT_SOURCES = {**{name: name for name in COMMENT}, "comment_id": "item_id"}


def to_post_records(
    posts: Posts, source: str, metrics: Column, extra_cols: Sequence[str] = ()
) -> Posts:
    """Convert a source's items and their comments to ``POST`` records, keeping ``extra_cols``."""
    records = posts.records.withColumns(
        {
            "dataset": F.lit(source),
            "source": F.lit(source),
            "platform_id": F.col("item_id"),
            "metrics": metrics,
        }
    )
    extra_schema = {
        name: dtype
        for name, dtype in records.dtypes
        if name in (*extra_cols, "list_id")
    }
    return posts.with_records(conform_to_schema(records, POST | extra_schema))


def attach_paged_comments(
    posts: DataFrame, items: DataFrame, posts_repeat: bool = True
) -> Posts:
    """Attach child page ``items`` to each post in arrival order (see ``nest_comments``)."""
    available_cols = set(items.columns)
    comment = build_comment_struct(
        **{
            field: column
            for field, column in _COMMENT_SOURCES.items()
            if column in available_cols
        }
    )
    comments = items.withColumn("comment", comment).selectExpr(
        "run_id", "municipality", "parent_key AS item_id", "fetch_id", "pos", "comment"
    )
    order_by = ["fetch_id", "pos"]
    return nest_comments(
        posts, comments, landing.PARENT_JOIN_KEY, order_by, posts_repeat=posts_repeat
    )
