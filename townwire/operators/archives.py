"""Archive compaction and reporting.

Reports accept stored records (``POST_ARCHIVE``) or job output from ``read_all_archives``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townwire.functions.dates import parse_created_at, utc_day
from townwire.functions.records import list_length
from townwire.functions.text import ColumnOrName
from townwire.operators.components import find_connected_components
from townwire.operators.joins import Keys, as_list, skew_join
from townwire.operators.keys import keep_first, drop_empty_keys
from townwire.operators.nesting import Posts
from townwire.operators.ordering import number_rows, sort_rows, top_rows


def combine_archives(*archives: Posts) -> Posts:
    """Union the archives written by jobs and reassign ``record_no`` to be unique per post.

    Stored order is preserved within each dataset.
    """
    combined = Posts.union(*archives)
    tiebreakers = ("municipality", "run_id", "platform_id", "title", "author", "url")
    sort_keys = ["dataset", F.asc_nulls_last("record_no"), *tiebreakers]
    return combined.with_records(
        number_rows(combined.records, (), sort_keys, "record_no")
    )


def sort_newest_first(
    posts: DataFrame, tiebreaker: ColumnOrName, group_by: Keys = ()
) -> DataFrame:
    """Sort each group's posts by parsed timestamp, descending, nulls last (see ``sort_rows``)."""
    timestamped = posts.withColumn("_time", parse_created_at("created_at"))
    return sort_rows(
        timestamped, [*as_list(group_by), F.desc_nulls_last("_time"), tiebreaker]
    ).drop("_time")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per dataset and platform ID, counting occurrences in ``copies``."""
    valid_records = drop_empty_keys(records, "platform_id")
    key = ["dataset", "platform_id"]
    return keep_first(valid_records, key, ["record_no"], F.expr("count(*) AS copies"))


def _posts_per_municipality(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    key = ["municipality", "dataset", "platform_id"]
    posts = drop_empty_keys(_posts(records), "platform_id")
    return keep_first(
        posts.select(*key, "record_no", "n_comments", *columns), key, ["record_no"]
    )


def _posts(records: DataFrame) -> DataFrame:
    """Add an ``n_comments`` column if it is missing."""
    if "n_comments" in records.columns:
        return records
    # Get the array size from one small nested field so that column pruning skips the comment text.
    return records.withColumn("n_comments", list_length("comments.likes"))


def daily_activity(records: DataFrame) -> DataFrame:
    """Count posts and comments per municipality, dataset and day, plus rolling 7-day posts."""
    day = utc_day(parse_created_at("created_at")).alias("created_day")
    daily_counts = (
        _posts_per_municipality(records, day)
        .filter("created_day IS NOT NULL")
        .groupBy("municipality", "dataset", "created_day")
        .agg(F.expr("count(*) AS n_posts"), F.expr("sum(n_comments) AS n_comments"))
    )
    # Posts are already aggregated, so each window partition has at most one row per calendar day.
    window = Window.partitionBy("municipality", "dataset").orderBy(
        F.unix_date("created_day")
    )
    return daily_counts.withColumns(
        {
            "n_posts_7d": F.sum("n_posts").over(window.rangeBetween(-6, 0)),
            "days_since_previous": F.datediff(
                "created_day", F.lag("created_day").over(window)
            ),
        }
    )


def most_discussed_posts(archive: DataFrame | Posts, limit: int = 10) -> DataFrame:
    """Return each municipality's most commented posts across platforms, ranked by ``top_no``."""
    archive = Posts.of(archive)
    posts = _posts_per_municipality(archive.records).filter("n_comments > 0")
    top_posts = top_rows(
        posts, "municipality", [F.desc("n_comments"), "record_no"], limit, "top_no"
    )
    # Explode comment arrays only for the top-ranked posts.
    comment_arrays = archive.ordinary().select(
        "record_no", "comments.author", "comments.likes"
    )
    if archive.long_lists is not None:
        singleton_exprs = ("record_no", "array(comment.author)", "array(comment.likes)")
        comment_arrays = comment_arrays.union(
            archive.long_rows().selectExpr(*singleton_exprs)
        )
    return (
        skew_join(
            comment_arrays.filter("array_size(likes) > 0"), top_posts, "record_no"
        )
        .selectExpr(*top_posts.columns, "inline(arrays_zip(author, likes))")
        .groupBy(*top_posts.columns)
        .agg(
            F.expr("count(DISTINCT author) AS n_commenters"),
            F.expr("coalesce(sum(likes), 0) AS comment_likes"),
        )
    )


def news_shared_on_reddit(records: DataFrame) -> DataFrame:
    """Return the articles linked from Reddit, with their post, upvote and comment totals."""
    base_url_expr = "substring_index(substring_index(url, '?', 1), '#', 1) AS address"
    articles = records.filter("dataset = 'news'").selectExpr(
        base_url_expr, "record_no", "title", "source_name"
    )
    articles = keep_first(
        drop_empty_keys(articles, "address"), "address", ["record_no"]
    )
    posts = drop_empty_keys(
        _posts(records).filter("dataset = 'reddit'"), "platform_id"
    ).selectExpr(
        "platform_id", "record_no", base_url_expr, "metrics.upvotes", "n_comments"
    )
    engagement = (
        keep_first(posts, "platform_id", ["record_no"])
        .groupBy("address")
        .agg(
            F.expr("count(*) AS n_posts"),
            F.expr("coalesce(sum(upvotes), 0) AS upvotes"),
            F.expr("sum(n_comments) AS n_comments"),
        )
    )
    return articles.drop("record_no").join(engagement, "address")


def cluster_same_story_records(records: DataFrame) -> DataFrame:
    """Cluster records into connected components by shared ID, URL or title.

    IDs match within a dataset, titles within a municipality and dataset, and URLs globally.
    """
    keys_expr = """
        explode(array(
            if(platform_id <> '', array(platform_id, dataset), NULL),
            if(url <> '', array(url), NULL),
            if(title <> '', array(title, dataset, municipality), NULL))) AS key"""
    components = find_connected_components(
        records.selectExpr("record_no AS node", keys_expr).filter("key IS NOT NULL")
    )
    clustered = (
        records.select("record_no", "dataset")
        .join(components.withColumnRenamed("node", "record_no"), "record_no", "left")
        .selectExpr("record_no", "dataset", "coalesce(lowest, record_no) AS group_no")
    )
    cluster_sizes = clustered.groupBy("group_no").agg(
        F.expr("count(*) AS n_records"), F.expr("count(DISTINCT dataset) AS n_datasets")
    )
    joined = skew_join(clustered, cluster_sizes, "group_no")
    return joined.select("record_no", "group_no", "n_records", "n_datasets")
