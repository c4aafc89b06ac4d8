"""Cross-platform tables, each built from a single scan of the landed pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townwire.functions.dates import format_epoch, parse_created_at
from townwire.functions.records import field_defaults
from townwire.operators.keys import keep_first, drop_empty_keys, union_all
from townwire.platforms import bluesky, news, reddit, youtube
from townwire.sources import landing
from townwire.sources.endpoints import COMMENT_ENDPOINTS, FACEBOOK_POSTS, POST_ENDPOINTS
from townwire.sources.landing import ARRIVAL_ORDER

POST_KEY = ("source", "platform_id")


def _post_observations(
    pages: DataFrame, *columns: str, endpoints=POST_ENDPOINTS
) -> DataFrame:
    return landing.sightings(pages, columns, endpoints).withColumnRenamed(
        "item_id", "platform_id"
    )


def _override_for_source(source: str, columns: dict[str, Column]) -> dict[str, Column]:
    matches_source = F.col("source") == source
    return {
        name: F.when(matches_source, value).otherwise(F.col(name))
        for name, value in columns.items()
    }


def unify_posts(pages: DataFrame) -> DataFrame:
    """Return the latest version of each landed post in the cross-platform schema."""
    fields = (
        "title",
        "author",
        "text",
        "created_at",
        "created_utc",
        "likes",
        "comment_count",
    )
    observations = _post_observations(pages, *fields).select(
        *POST_KEY, *ARRIVAL_ORDER, "municipality", *fields
    )
    reddit_overrides = {
        **reddit.normalized_fields(),
        "created_at": format_epoch("created_utc"),
    }
    return (
        keep_first(observations, POST_KEY, landing.latest_run_first())
        .withColumns(
            _override_for_source(reddit.SOURCE, reddit_overrides)
            | _override_for_source(
                youtube.SOURCE, field_defaults({"likes": 0, "comment_count": 0})
            )
        )
        .withColumn("created_ts", parse_created_at("created_at"))
        .selectExpr(
            *POST_KEY,
            "run_id",
            "municipality",
            "title",
            "author",
            "coalesce(text, '') AS text",
            "created_at",
            "created_ts",
            "likes",
            "comment_count",
        )
    )


def unify_comments(pages: DataFrame) -> DataFrame:
    """Return all landed comments, including duplicates, in the cross-platform schema."""
    fields = ("item_id", "author", "text", "likes", "created_at")
    items = landing.unnest_pages(
        pages,
        [*COMMENT_ENDPOINTS, FACEBOOK_POSTS],
        [*fields, "has_post", "is_more", "embedded_comments"],
    )
    comments_expr = f"""
        posexplode(if(
            source = '{FACEBOOK_POSTS.source}',
            transform(embedded_comments, it -> struct(
                item_id AS parent_key, it.id AS comment_id, it.from.name AS author,
                it.message AS text, bigint(NULL) AS likes, it.created_time AS created_at)),
            array(struct(parent_key, item_id AS comment_id, author, text, likes, created_at))
        )) AS (sub_pos, comment)"""
    return (
        items.filter("has_post IS NOT FALSE AND is_more IS NOT TRUE")
        .selectExpr("fetch_id", "pos", "source", comments_expr)
        .selectExpr("fetch_id", "pos", "sub_pos", "source", "comment.*")
        .withColumns(_override_for_source(reddit.SOURCE, reddit.normalized_fields()))
    )


def stored_post_keys(archive: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the ``source`` and ``platform_id`` of stored posts, including duplicates.

    News is keyed by its feed link, and YouTube keys come from the video table.
    """
    archive_keys = archive.filter(f"dataset <> '{youtube.SOURCE}'").selectExpr(
        "dataset AS source",
        f"if(dataset = '{news.SOURCE}', link, platform_id) AS platform_id",
    )
    video_keys = videos.selectExpr(
        f"'{youtube.SOURCE}' AS source", "video_id AS platform_id"
    )
    return drop_empty_keys(archive_keys.union(video_keys), "platform_id")


def known_post_keys(
    archive: DataFrame, videos: DataFrame, state: DataFrame
) -> DataFrame:
    """Return keys of already processed posts: seen ids for Bluesky, stored keys for the rest."""
    stored = stored_post_keys(archive.filter(f"dataset <> '{bluesky.SOURCE}'"), videos)
    return stored.union(bluesky.seen_ids(state).select("source", "seen_id"))


def unseen_posts(pages: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the first observation and observation count of each post not in ``known_keys``."""
    observations = _post_observations(pages).select(
        *POST_KEY, *ARRIVAL_ORDER, "municipality"
    )
    return (
        keep_first(
            observations, POST_KEY, ARRIVAL_ORDER, F.expr("count(*) AS n_sightings")
        )
        .join(known_keys.distinct(), list(POST_KEY), "left_anti")
        .drop("fetch_id", "pos")
    )


def ingest_counts_per_run(pages: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Count observed, previously known, new and cumulative posts per source and run."""
    # Stored posts have a null run_id. Nulls sort first, so they count as the earliest arrivals.
    post_runs = union_all(
        _post_observations(pages).select(*POST_KEY, "run_id"), stored_keys
    ).distinct()
    # In both windows, each partition holds at most one row per run.
    post_window = Window.partitionBy(*POST_KEY).orderBy("run_id")
    source_window = Window.partitionBy("source").orderBy("run_id")
    return (
        post_runs.withColumn("is_first", F.row_number().over(post_window) == 1)
        .groupBy("source", "run_id")
        .agg(F.expr("count(*) AS n_sighted"), F.expr("count_if(is_first) AS n_new"))
        .withColumn("n_accumulated", F.sum("n_new").over(source_window))
        .filter("run_id IS NOT NULL")
        .selectExpr(
            "source",
            "run_id",
            "n_sighted",
            "n_accumulated - n_new AS n_existing",
            "n_new",
            "n_accumulated",
        )
    )


def engagement_growth(pages: DataFrame) -> DataFrame:
    """Compute the change in likes from first to last observation for posts in multiple runs."""
    endpoints_with_likes = [
        endpoint for endpoint in POST_ENDPOINTS if "likes" in endpoint.fields
    ]
    snapshot_expr = (
        f"struct({', '.join(ARRIVAL_ORDER)}, likes, unix_micros(fetched_at) AS micros)"
    )
    post_stats = (
        _post_observations(pages, "likes", endpoints=endpoints_with_likes)
        .filter("likes IS NOT NULL")
        .groupBy(*POST_KEY)
        .agg(
            F.expr("count(DISTINCT run_id) AS n_runs"),
            F.expr(f"min({snapshot_expr}) AS earliest"),
            F.expr(f"max({snapshot_expr}) AS latest"),
        )
        .filter("n_runs > 1")
    )
    gain = "(latest.likes - earliest.likes)"
    days = "((latest.micros - earliest.micros) / 864e8)"
    return post_stats.selectExpr(
        *POST_KEY,
        "n_runs",
        "earliest.likes AS first_likes",
        "latest.likes AS last_likes",
        f"{gain} AS gain",
        f"if({days} > 0, {gain} / {days}, NULL) AS gain_per_day",
    )
