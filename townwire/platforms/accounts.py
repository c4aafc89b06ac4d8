"""Facebook, Instagram and Threads: each run is a full snapshot of a municipality's account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import (
    build_comment_struct,
    list_length,
    build_metrics_struct,
)
from townwire.operators.joins import skew_join
from townwire.operators.nesting import Posts
from townwire.platforms.common import to_post_records, attach_paged_comments
from townwire.sources import landing

SNAPSHOT_RUN_KEY = ("municipality", "run_id")


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the highest ``run_id`` for each municipality."""
    return df.groupBy("municipality").agg(F.expr("max(run_id) AS run_id"))


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return rows whose ``(municipality, run_id)`` appears in ``runs``."""
    return skew_join(df, runs, SNAPSHOT_RUN_KEY, "left_semi")


def _number_posts(post_pages: DataFrame) -> DataFrame:
    return landing.number_items(post_pages, SNAPSHOT_RUN_KEY, "record_no").fillna(
        "", ["text"]
    )


def facebook_posts(post_pages: DataFrame) -> Posts:
    """Build archive records numbered per municipality, with each post's embedded comments."""

    def to_comment_struct(raw_comment: Column) -> Column:
        return build_comment_struct(
            comment_id=raw_comment["id"],
            author=raw_comment["from"]["name"],
            text=raw_comment["message"],
            created_at=raw_comment["created_time"],
        )

    comment_cols = {
        "comments": F.transform(
            F.coalesce("embedded_comments", F.array()), to_comment_struct
        ),
        "n_comments": list_length("embedded_comments"),
    }
    nested = Posts(_number_posts(post_pages).withColumns(comment_cols))
    return to_post_records(nested, "facebook", build_metrics_struct())


def instagram_posts(post_pages: DataFrame, comment_pages: DataFrame) -> Posts:
    """Build archive records numbered per municipality, with their separately paginated comments."""
    nested = attach_paged_comments(
        _number_posts(post_pages), landing.unnest_items(comment_pages)
    )
    return to_post_records(
        nested,
        "instagram",
        build_metrics_struct(likes="likes", comments="comment_count"),
    )


def threads_posts(post_pages: DataFrame, reply_pages: DataFrame) -> Posts:
    """Build archive records numbered per municipality, with their replies as comments."""
    nested = attach_paged_comments(
        _number_posts(post_pages), landing.unnest_items(reply_pages)
    )
    metrics = build_metrics_struct(
        likes="likes", replies="comment_count", reposts="reposts", quotes="quotes"
    )
    return to_post_records(nested, "threads", metrics)
