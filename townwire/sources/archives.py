"""Readers for archives written by the jobs or by single-file collectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.functions.records import build_comment_struct, list_length
from townwire.schemas import COMMENT, POST, conform_to_schema, to_struct_ddl
from townwire.sources.files import read_json_archive, read_json_snapshot
from townwire.sources.formats import JSON_LINES
from townwire.sources.post_tables import read_posts
from townwire.sources.store import Store, Table, resolve_current_paths

# Alternative comment field names used by collectors, keyed by canonical name.
COMMENT_ALIASES = {
    "comment_id": ("reply_id",),
    "author": ("comment_author",),
    "text": ("comment_text",),
    "likes": ("comment_likes", "comment_upvotes"),
}
_ALIAS_FIELDS = {
    alias: COMMENT[name]
    for name, aliases in COMMENT_ALIASES.items()
    for alias in aliases
}
_ALIASED_COMMENTS_TYPE = f"array<{to_struct_ddl(COMMENT | _ALIAS_FIELDS)}>"
_ARRAY_ELEMENT_SCHEMA = {
    **POST,
    "comments": _ALIASED_COMMENTS_TYPE,
    "replies": _ALIASED_COMMENTS_TYPE,
}
_RECORD_SCHEMA = {**POST, "is_record": "boolean", "file": "string"}


def _normalize_comment(stored: Column) -> Column:
    source_fields = {name: (name, *COMMENT_ALIASES.get(name, ())) for name in COMMENT}
    return build_comment_struct(
        **{
            name: F.coalesce(*map(stored.getField, source_fields[name]))
            for name in source_fields
        }
    )


def read_array_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read ``POST`` records from JSON array files, normalizing platform-specific comment schemas.

    A missing ``record_no`` defaults to the record's 1-based position in its ``file``.
    """
    comments = F.transform(F.coalesce("comments", "replies"), _normalize_comment)
    records_df = read_json_archive(spark, location, _ARRAY_ELEMENT_SCHEMA).withColumn(
        "comments", comments
    )
    derived_columns = {
        "record_no": F.expr("coalesce(record_no, element_no + 1)"),
        "n_comments": list_length("comments"),
    }
    return conform_to_schema(records_df.withColumns(derived_columns), _RECORD_SCHEMA)


def read_archive(spark: SparkSession, location: str, dataset: str) -> DataFrame:
    """Read a dataset's ``POST`` records with an ``is_record`` flag.

    The location holds a committed table or JSON array files. A missing location yields no rows.
    """
    location = str(location).rstrip("/")
    if resolve_current_paths(spark, location) == [location]:
        records_df = read_array_archive(spark, location)
    else:
        root, _, table_name = location.rpartition("/")
        store = Store(spark, root or ".")
        table = Table(table_name, POST, JSON_LINES)
        if store.has(table):
            records_df = read_posts(store, table).nested()
        else:
            records_df = read_json_snapshot(spark, location, POST)
        records_df = records_df.withColumn("is_record", F.lit(True))
    return records_df.withColumn("dataset", F.lit(dataset))
