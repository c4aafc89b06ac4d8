"""Explicit schemas for the input tables and output archives.

A schema maps column names to Spark SQL types, in column order. Schemas are never inferred.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL struct type."""
    return f"struct<{to_ddl(schema)}>"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS `{name}`"
            )
            for name, data_type in schema.items()
        )
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty, typed DataFrame that the optimizer prunes from joins and unions."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


LANDED_PAGES = {
    **_bigint_fields("fetch_id", "run_id"),
    **_text("municipality", "source", "kind", "parent_key"),
    "page_no": "int",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "status": "int",
    "payload": "string",
}
NEWS_LINKS = _text("link", "url")
ARTICLE_PAGES = {
    "download_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "status": "int",
    "html": "string",
}
INGEST_STATE = {**_text("source", "municipality", "seen_id"), "mark": "double"}
RUN_LOG = {
    **_bigint_fields("entry_id", "run_id"),
    **_text("municipality", "source"),
    "started_at": "timestamp",
    "status": "string",
    "seconds": "double",
    "error": "string",
}

STORED_METRICS = _bigint_fields("likes", "replies", "upvotes", "comments", "views")
STORED_COMMENT = {
    **_text("comment_id", "parent_id", "author", "text"),
    "likes": "bigint",
    "created_at": "string",
}
_RECORD_FIELDS = {
    "record_no": "bigint",
    **_text(
        "dataset", "municipality", "source", "platform_id", "title", "author", "text"
    ),
    **_text("created_at", "url", "link", "source_name"),
}
POST_ARCHIVE = {
    **_RECORD_FIELDS,
    "metrics": to_struct_ddl(STORED_METRICS),
    "comments": f"array<{to_struct_ddl(STORED_COMMENT)}>",
}

# Output schema shared by all ingest jobs. ``run_id`` identifies the run that ingested the post;
# ``fetch_id`` and ``pos`` identify its source page and its position within that page.
METRICS = {**STORED_METRICS, **_bigint_fields("reposts", "quotes")}
COMMENT = {**STORED_COMMENT, "url": "string"}
POST = {
    **_RECORD_FIELDS,
    **_text("media_type", "media_url"),
    **_bigint_fields("run_id", "fetch_id"),
    "pos": "int",
    "metrics": to_struct_ddl(METRICS),
    "n_comments": "bigint",
    "comments": f"array<{to_struct_ddl(COMMENT)}>",
}

# Flat export schemas: one row per post and one row per comment, respectively.
POST_SHEET = {
    **_text("created_at", "author", "text"),
    **_bigint_fields("likes", "replies"),
    "comments": "string",
}
COMMENT_SHEET = _text("post_id", "post_date", "post_text", "comment_id", "comment_text")

VIDEO_ROW = {
    **_text(
        "video_id", "video_url", "title", "description", "channel", "published_date"
    ),
    **_bigint_fields("views", "likes", "comments_count"),
}
COMMENT_ROW = {
    **_text("video_id", "comment_id", "parent_id", "author", "comment_text"),
    "likes": "bigint",
    "published_date": "string",
}
STORED_VIDEOS = {"line_no": "bigint", "municipality": "string", **VIDEO_ROW}
STORED_COMMENTS = {"line_no": "bigint", **COMMENT_ROW}

# The 17 fields of the national postcode file, in file order.
REGISTRY_ROW = {
    **_text("dd", "cc", "llll", "localidade"),
    **_text(
        "art_cod",
        "art_tipo",
        "pri_prep",
        "art_titulo",
        "seg_prep",
        "art_desig",
        "art_local",
    ),
    **_text("troco", "porta", "cliente", "cp4", "cp3", "cpalf"),
}
POSTAL_REGISTRY = {"line_no": "bigint", **REGISTRY_ROW}
POSTCODE_PARISHES = {
    **_bigint_fields("line_no", "postcode"),
    **_text("district", "municipality", "parish"),
}
PARISH_LOOKUPS = {
    "line_no": "bigint",
    **_text("municipality", "kind"),
    "postcode": "bigint",
    **_text("name", "parish"),
}
STREET_ROW = _text("street", "parish")
GAZETTEER = {"municipality": "string", **STREET_ROW}
STORED_STREETS = {"line_no": "bigint", **GAZETTEER}
COLLECTOR_FILES = {"file_id": "bigint", **_text("municipality", "name", "content")}

INPUT_TABLES = {
    "landed_pages": LANDED_PAGES,
    "news_links": NEWS_LINKS,
    "article_pages": ARTICLE_PAGES,
    "post_archive": POST_ARCHIVE,
    "stored_videos": STORED_VIDEOS,
    "stored_comments": STORED_COMMENTS,
    "ingest_state": INGEST_STATE,
    "run_log": RUN_LOG,
    "postal_registry": POSTAL_REGISTRY,
    "postcode_parishes": POSTCODE_PARISHES,
    "parish_lookups": PARISH_LOOKUPS,
    "stored_streets": STORED_STREETS,
    "collector_files": COLLECTOR_FILES,
}
