"""Jobs that migrate stored posts between collector files, archives and analysis tables."""

from pyspark.sql import DataFrame, SparkSession

from townwire.operators.joins import add_optimizer_barrier, skew_join
from townwire.operators.keys import union_all
from townwire.operators.nesting import Posts
from townwire.operators.ordering import number_rows
from townwire.plans import collection, handover, takeover, warehouse
from townwire.session import work_folder
from townwire.sources.collectors import SNAPSHOT_FILE_SPECS, parse_entries
from townwire.sources.tables import read_table, read_tables

# Normalize entries from any collector file to a common schema.
_ENTRY_VALUES = (
    "coalesce(platform_id, comment_id, seen_id) AS id",
    "video_id",
    "parent_id",
    "title",
    "coalesce(author, channel) AS author",
    "coalesce(text, description, comment_text, street) AS text",
    "coalesce(created_at, published_date) AS created_at",
    "coalesce(url, video_url) AS url",
    "link",
    "coalesce(likes, metrics.likes, metrics.upvotes) AS likes",
    "coalesce(views, metrics.views) AS views",
    "parish",
    "mark",
)
_METRICS_TEXT = """array_join(
    transform(map_entries(counts), it -> concat(it.key, '=', coalesce(it.value, 'null'))), ','
) AS metrics"""


def _describe_exported_objects(
    posts: Posts, file_specs: handover.FileShapes
) -> DataFrame:
    """Return each exported object's position, ``field_names``, ``value`` and ``counts``."""
    file_keys = ["municipality", "dataset"]
    numbered_df = number_rows(
        posts.records, file_keys, ["record_no"], "place", measure=True
    )
    json_df = handover.serialize_posts_and_comments(
        posts.with_records(numbered_df), file_specs, *file_keys, "place"
    )
    parsed_df = add_optimizer_barrier(
        json_df.selectExpr("*", "from_json(json, 'map<string, string>') AS value")
    )
    return parsed_df.selectExpr(
        *file_keys,
        "place - 1 AS pos",
        "comment_no",
        "array_join(map_keys(value), ',') AS field_names",
        "value",
        "from_json(value.metrics, 'map<string, string>') AS counts",
    )


def take_over_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the collector files and return one row per entry and per nested comment."""
    files_df = read_table(spark, data_dir, "collector_files")
    imported_df = takeover.take_over(spark, files_df, work_folder(spark, "tables"))
    file_cols = ("municipality", "target", "platform")
    position_cols = ("file_id", "bigint(pos) AS pos", "0L AS comment_no")
    entries_df = imported_df.selectExpr(*position_cols, *file_cols, *_ENTRY_VALUES)
    comments_df = (
        imported_df.selectExpr(
            "file_id", "pos", *file_cols, "posexplode(comments) AS (place, comment)"
        )
        .selectExpr(
            "file_id", "pos", *file_cols, "place + 1 AS comment_no", "comment.*"
        )
        .withColumnRenamed("comment_id", "id")
    )
    return union_all(entries_df, comments_df)


def export_collector_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives as JSON array files and return one row per record and per comment."""
    records_df = read_table(spark, data_dir, "post_archive")
    posts = handover.export_collector_archives(
        records_df, work_folder(spark, "collectors")
    )
    likes_expr = "coalesce(value.likes, value.comment_likes, value.comment_upvotes)"
    return _describe_exported_objects(posts, handover.ARCHIVE_SHAPES).selectExpr(
        "* EXCEPT (value, counts)",
        _METRICS_TEXT,
        "coalesce(value.platform_id, value.comment_id) AS id",
        "value.title",
        "coalesce(value.author, value.comment_author) AS author",
        "coalesce(value.text, value.comment_text) AS text",
        "value.created_at",
        f"bigint({likes_expr}) AS comment_likes",
    )


def export_clean_reddit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated Reddit archive and return one row per record and per comment."""
    history_df = read_table(spark, data_dir, "post_archive")
    posts = handover.export_clean_reddit_archive(
        history_df, work_folder(spark, "collectors")
    )
    return _describe_exported_objects(posts, handover.CLEAN_REDDIT_SHAPES).selectExpr(
        "* EXCEPT (dataset, value, counts)",
        "value.platform_id",
        "value.title",
        "coalesce(value.author, value.comment_author) AS author",
        "value.url",
        "coalesce(value.text, value.comment_text) AS text",
        "value.created_at",
        "bigint(coalesce(counts.upvotes, value.comment_upvotes)) AS upvotes",
        "bigint(counts.comments) AS comment_count",
    )


def export_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Instagram and Threads snapshots and return one row per post, comment and reply."""
    snapshots = collection.ingest_snapshots(
        spark, data_dir, work_folder(spark, "accounts")
    )
    posts = handover.export_account_snapshots(
        snapshots, work_folder(spark, "collectors")
    )
    fields = ("author", "text", "created_at", "url", "media_type", "media_url")
    exported_df = _describe_exported_objects(
        posts, SNAPSHOT_FILE_SPECS
    ).withColumnRenamed("dataset", "source")
    return exported_df.selectExpr(
        "* EXCEPT (value, counts)",
        _METRICS_TEXT,
        "coalesce(value.platform_id, value.comment_id, value.reply_id) AS id",
        *(f"value.{name}" for name in fields),
        "bigint(value.likes) AS comment_likes",
    )


def export_collector_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables, street lists and state files, and return entries parsed as on import."""
    tables = read_tables(spark, data_dir, *handover.STORED_TABLES)
    file_keys = ["municipality", "name"]
    exported_df = handover.export_collector_tables(
        *tables, work_folder(spark, "collectors")
    )
    entries_df = number_rows(
        exported_df, file_keys, handover.ENTRY_ORDER, "place", measure=True
    ).selectExpr(
        *file_keys,
        "place - 1 AS pos",
        "if(endswith(name, '.json'), parse_json(text), NULL) AS json",
        "if(endswith(name, '.csv'), text, NULL) AS line",
    )
    return parse_entries(entries_df).selectExpr(*file_keys, "pos", *_ENTRY_VALUES)


def import_post_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and union the post and comment tables, returning one row per post and per comment."""
    tables = read_tables(
        spark, data_dir, "post_archive", "stored_videos", "stored_comments"
    )
    posts_df, comments_df = warehouse.import_post_tables(
        *tables, work_folder(spark, "warehouse")
    )
    join_keys = warehouse.POST_KEY
    enriched_df = skew_join(
        comments_df, posts_df.select(*join_keys, "municipality"), join_keys
    )
    return union_all(posts_df.selectExpr("*", "0L AS comment_no"), enriched_df).select(
        *join_keys,
        "comment_no",
        "municipality",
        "comment_id",
        "parent_id",
        "title",
        "author",
        "text",
        "likes",
        "created_ts",
    )
