"""YouTube: searches return video ids, whose details and comments are stored in two flat tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import build_comment_struct, build_metrics_struct
from townwire.operators.joins import skew_join
from townwire.operators.keys import (
    details_for_ids,
    keep_first_unseen,
    keep_first,
    get_distinct_keys,
    upsert_by_key,
    drop_empty_keys,
    filter_unseen,
)
from townwire.operators.nesting import Posts, comment_hash, nest_comments
from townwire.operators.ordering import number_rows, top_rows
from townwire.platforms.common import to_post_records
from townwire.session import checkpoint
from townwire.sources import landing
from townwire.sources.endpoints import YOUTUBE_REPLIES, YOUTUBE_THREADS, YOUTUBE_VIDEOS
from townwire.sources.landing import ARRIVAL_ORDER, PARENT_JOIN_KEY

SOURCE = YOUTUBE_VIDEOS.source
WATCH_URL = "https://www.youtube.com/watch?v="
# Maximum videos per municipality archive, and maximum ids per video details request.
ARCHIVE_CAP = 800
IDS_PER_REQUEST = 50

# Sorts comment rows by thread, with each top-level comment before its replies.
THREAD_ORDER = (
    "run_id",
    "thread_fetch_id",
    "thread_pos",
    "is_reply",
    "fetch_id",
    "pos",
)


def youtube_videos(observations: DataFrame, *keep: str) -> DataFrame:
    """Map observations to the video table schema, plus the arrival order and ``keep`` columns.

    Missing counts default to 0.
    """
    return observations.selectExpr(
        *ARRIVAL_ORDER,
        *keep,
        "municipality",
        "item_id AS video_id",
        f"concat('{WATCH_URL}', item_id) AS video_url",
        "title",
        "text AS description",
        "author AS channel",
        "created_at AS published_date",
        "coalesce(views, 0) AS views",
        "coalesce(likes, 0) AS likes",
        "coalesce(comment_count, 0) AS comments_count",
    )


def deduplicate_videos(videos: DataFrame) -> DataFrame:
    """Deduplicate the append-only video table, keeping the first row for each video."""
    return keep_first(drop_empty_keys(videos, "video_id"), "video_id", ["line_no"])


def new_videos(
    observations: DataFrame,
    search_items: DataFrame,
    stored: DataFrame,
    measure: bool = False,
    within_cap: DataFrame | None = None,
) -> DataFrame:
    """Return the first observation of each unstored video found by a search in the same run.

    If ``within_cap`` (the output of ``limit_to_cap``) is given, matching observations take priority
    and videos with no match are flagged ``over_cap``. See ``keep_first_unseen`` for ``measure``.
    """
    if within_cap is None:
        requested = details_for_ids(observations, search_items, PARENT_JOIN_KEY)
        requested = requested.selectExpr("*", "false AS over_cap")
    else:
        within_cap = within_cap.selectExpr(
            "video_id AS item_id", "municipality", "admit_no"
        )
        ranked_items = skew_join(
            search_items, within_cap, ["item_id", "municipality"], "left"
        )
        requests = ranked_items.selectExpr(
            *PARENT_JOIN_KEY, "admit_no IS NULL AS over_cap"
        ).distinct()
        requested = skew_join(observations, requests, PARENT_JOIN_KEY)
    video_rows = youtube_videos(requested, "over_cap")
    return keep_first_unseen(
        video_rows, stored, "video_id", ["over_cap", *ARRIVAL_ORDER], measure
    )


def parents_with_children(
    parents: DataFrame, count_col: str = "comment_count"
) -> DataFrame:
    """Filter to videos or threads that report comments or replies, treating null counts as zero."""
    return parents.filter(f"{count_col} > 0")


def youtube_comments(threads: DataFrame, replies: DataFrame) -> DataFrame:
    """Map thread and reply items to the comment table schema, plus the ``THREAD_ORDER`` columns.

    Replies are dropped unless they match a thread that reports replies. Rows are deduplicated by
    comment id, keeping the first in ``THREAD_ORDER``.
    """
    return keep_first(_build_comment_rows(threads, replies), "comment_id", THREAD_ORDER)


def _build_comment_rows(threads: DataFrame, replies: DataFrame) -> DataFrame:
    threads = threads.selectExpr(
        "*",
        "parent_key AS video_id",
        "fetch_id AS thread_fetch_id",
        "pos AS thread_pos",
    )
    thread_columns = ["video_id", "thread_fetch_id", "thread_pos"]
    # Deduplicate threads on the join key so that each reply matches at most one thread.
    parent_threads = keep_first(
        parents_with_children(threads).select(*PARENT_JOIN_KEY, *thread_columns),
        PARENT_JOIN_KEY,
        thread_columns[1:],
    )
    parent_threads = parent_threads.withColumnRenamed("item_id", "parent_key")
    matched_replies = skew_join(
        replies, parent_threads, ["parent_key", "run_id", "municipality"]
    )
    comment_columns = (
        *ARRIVAL_ORDER,
        *thread_columns,
        "item_id AS comment_id",
        "author",
        "text AS comment_text",
        "likes",
        "created_at AS published_date",
    )
    comment_rows = threads.selectExpr(
        *comment_columns, "string(NULL) AS parent_id", "false AS is_reply"
    ).union(
        matched_replies.selectExpr(
            *comment_columns, "parent_key AS parent_id", "true AS is_reply"
        )
    )
    return drop_empty_keys(comment_rows, "comment_id")


def new_comments(
    videos: DataFrame,
    threads: DataFrame,
    replies: DataFrame,
    stored: DataFrame,
    measure: bool,
) -> DataFrame:
    """Return the first occurrence of each unstored comment fetched with the given videos.

    See ``keep_first_unseen`` for ``measure``.
    """
    videos_with_comments = parents_with_children(videos, "comments_count")
    video_keys = videos_with_comments.selectExpr(
        "video_id AS parent_key", "run_id", "municipality"
    )
    comment_rows = _build_comment_rows(
        details_for_ids(threads, video_keys, video_keys.columns), replies
    )
    if measure:
        comment_rows = checkpoint(comment_rows)
    order_by = (*ARRIVAL_ORDER, "thread_fetch_id", "thread_pos")
    return keep_first_unseen(comment_rows, stored, "comment_id", order_by, measure)


def comment_stats_per_video(comments: DataFrame) -> DataFrame:
    """Return the comment ``count`` and maximum ``line_no`` per ``video_id``, including null ids."""
    aggregations = (F.expr("count(*) AS count"), F.expr("max(line_no) AS line_no"))
    return comments.groupBy("video_id").agg(*aggregations)


def youtube_posts(
    videos: DataFrame,
    comments: DataFrame,
    hashed: bool = False,
    counts: DataFrame | None = None,
) -> Posts:
    """Build the nested archive from the flat tables: one post per video, comments in stored order.

    Set ``hashed`` when comparing archives to shuffle only the ``comment_hash`` of each comment.
    ``counts`` holds the comment counts per ``video_id``; see ``nest_comments``.
    """
    posts = deduplicate_videos(videos).withColumnsRenamed(
        {
            "video_id": "item_id",
            "video_url": "url",
            "channel": "author",
            "description": "text",
            "published_date": "created_at",
            "line_no": "record_no",
        }
    )
    comment = build_comment_struct(
        comment_id="comment_id",
        parent_id=F.expr("nullif(parent_id, '')"),
        author="author",
        text="comment_text",
        likes="likes",
        created_at="published_date",
    )
    if hashed:
        comment = comment_hash(comment)
    comment_rows = drop_empty_keys(comments, "video_id").select(
        F.expr("video_id AS item_id"), "line_no", comment.alias("comment")
    )
    metrics = build_metrics_struct(
        views="views", likes="likes", comments="comments_count"
    )
    if counts is not None:
        counts = drop_empty_keys(counts, "video_id").selectExpr(
            "video_id AS item_id", "count"
        )
    nested = nest_comments(
        posts, comment_rows, "item_id", ["line_no"], posts_repeat=False, counts=counts
    )
    return to_post_records(nested, SOURCE, metrics)


def with_comment_totals(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each observed video's arrival order, ``source``, ``platform_id`` and ``n_comments``."""
    return videos.join(
        comments.groupBy("video_id").count(), "video_id", "left"
    ).selectExpr(
        *ARRIVAL_ORDER,
        f"'{SOURCE}' AS source",
        "video_id AS platform_id",
        "coalesce(count, 0) AS n_comments",
    )


def refresh_videos(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert each video's latest observation into the stored rows and record the ``action`` taken.

    ``line_no`` comes from the video's first stored row and is null for inserted videos.
    """
    merged = upsert_by_key(
        stored,
        youtube_videos(observations),
        "video_id",
        [*landing.latest_run_first(), "line_no"],
        F.expr("min(line_no) AS first_line_no"),
    )
    action_expr = """
        CASE WHEN fetch_id IS NULL THEN 'kept'
             WHEN first_line_no IS NULL THEN 'inserted'
             ELSE 'updated' END AS action"""
    merged = merged.selectExpr("* EXCEPT (line_no)", action_expr)
    return merged.withColumnRenamed("first_line_no", "line_no")


def unseen_search_results(search_items: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each municipality's distinct unstored video ids with their first arrival position."""
    results = drop_empty_keys(search_items, "item_id").selectExpr(
        "municipality", "item_id AS video_id", *ARRIVAL_ORDER
    )
    return keep_first(
        filter_unseen(results, stored, "video_id"),
        ["municipality", "video_id"],
        ARRIVAL_ORDER,
    )


def limit_to_cap(
    candidates: DataFrame, stored: DataFrame, cap: int = ARCHIVE_CAP
) -> DataFrame:
    """Keep each municipality's earliest candidates, up to its remaining archive capacity."""
    stored_counts = (
        drop_empty_keys(stored, "video_id")
        .groupBy("municipality")
        .agg(F.expr("count(DISTINCT video_id) AS n_known"))
    )
    return (
        top_rows(candidates, "municipality", ARRIVAL_ORDER, cap, "admit_no")
        .join(stored_counts, "municipality", "left")
        .selectExpr(
            "municipality", "video_id", "admit_no", "coalesce(n_known, 0) AS n_known"
        )
        .filter(f"admit_no + n_known <= {cap}")
    )


def flag_fetched_details(videos: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``has_details``, which is true if any run has fetched the video's details."""
    fetched = get_distinct_keys(observations, "item_id", "video_id").selectExpr(
        "*", "true AS has_details"
    )
    flagged = skew_join(videos, fetched, "video_id", "left")
    return flagged.selectExpr(*videos.columns, "has_details IS TRUE AS has_details")


def batch_video_ids(
    candidates: DataFrame, batch_size: int = IDS_PER_REQUEST
) -> DataFrame:
    """Split each municipality's candidate ids into comma-separated batches, in arrival order."""
    return (
        number_rows(candidates, "municipality", ARRIVAL_ORDER, "place")
        .groupBy("municipality", F.expr(f"(place - 1) DIV {batch_size} AS batch_no"))
        .agg(
            F.expr("sort_array(collect_list(struct(place, video_id))).video_id AS ids")
        )
        .selectExpr(
            "* EXCEPT (ids)",
            "bigint(size(ids)) AS n_ids",
            "array_join(ids, ',') AS ids",
        )
    )


def comment_fetch_worklist(pages: DataFrame) -> DataFrame:
    """List videos and threads that report comments or replies, with their fetched page counts."""
    endpoints = [YOUTUBE_VIDEOS, YOUTUBE_THREADS, YOUTUBE_REPLIES]
    accepted = landing.accepted_pages(pages, endpoints, ["item_id", "comment_count"])
    # A page can complete one fetch task and create others, so emit both kinds in a single pass.
    entries_expr = """
        inline(array_append(
            transform(
                filter(coalesce(items, array()), it -> it.comment_count > 0 AND it.item_id <> ''),
                it -> struct(if(kind = 'videos', 'comment_threads', 'replies') AS kind,
                             it.item_id AS parent_key, it.comment_count AS declared)),
            struct(kind, parent_key, bigint(NULL) AS declared)))"""
    return (
        accepted.selectExpr(entries_expr)
        .groupBy("kind", "parent_key")
        .agg(
            F.expr("max(declared) AS declared"),
            F.expr("count_if(declared IS NULL) AS n_pages"),
        )
        .filter("declared IS NOT NULL")
        .selectExpr("*", "n_pages = 0 AS pending")
    )


def comment_coverage(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Reconcile each video's reported and stored comment counts, and count orphaned replies."""
    reported_counts = deduplicate_videos(
        videos.select("video_id", "line_no", "comments_count")
    ).selectExpr("video_id", "coalesce(comments_count, 0) AS declared")
    # Unpivot comment_id and parent_id, then count both per id to find orphans without a self-join.
    counts_per_id = (
        drop_empty_keys(comments, "video_id")
        .selectExpr(
            "video_id", "stack(2, comment_id, true, parent_id, false) AS (id, is_own)"
        )
        .filter("is_own OR id <> ''")
        .groupBy("video_id", "id")
        .agg(
            F.expr("count_if(is_own) AS lines"),
            F.expr("count_if(NOT is_own) AS replies"),
        )
    )
    stored_counts = counts_per_id.groupBy("video_id").agg(
        F.expr("sum(lines) AS n_lines"),
        F.expr("count_if(lines > 0 AND id <> '') AS n_comments"),
        F.expr("sum(if(lines = 0, replies, 0)) AS n_orphan_replies"),
    )
    status_expr = """
        CASE WHEN declared IS NULL THEN 'no_video'
             WHEN n_comments < declared THEN 'short'
             WHEN n_comments > declared THEN 'over'
             ELSE 'complete' END AS verdict"""
    joined = reported_counts.join(stored_counts, "video_id", "full").fillna(
        0, stored_counts.columns[1:]
    )
    return joined.selectExpr("*", status_expr)
