"""Specs, readers and parsers for files written by single-machine collectors."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire import schemas
from townwire.functions.delimited import csv_cells, csv_records
from townwire.operators.joins import add_optimizer_barrier, skew_join
from townwire.schemas import INPUT_TABLES, Schema, to_struct_ddl
from townwire.session import configure
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.payloads import json_document


@dataclass(frozen=True)
class FileSpec:
    """Layout of a collector file: its top-level ``keys`` (or CSV header) and nested field names."""

    target: str
    platform: str | None
    keys: str
    metrics: str = ""
    comment: str = ""
    separator: str = ","
    # Name of a preferred file. If set, this file is a fallback used only when that one is missing.
    unless: str | None = None
    list_key: str = "comments"

    def names(self, attribute: str = "keys") -> list[str]:
        return [name for name in getattr(self, attribute).split(self.separator) if name]


@dataclass(frozen=True)
class FileCatalog:
    """Specs for files that are imported together, keyed by file name, and their target schemas."""

    shapes: Mapping[str, FileSpec]
    fields: Schema
    metrics: Schema
    comment: Schema

    def per_file(self, attribute: str) -> Column:
        """Look up a ``FileSpec`` attribute by the file name in the ``name`` column."""
        return lookup_by_file_name(
            {name: getattr(spec, attribute) for name, spec in self.shapes.items()}
        )

    def by_separator(
        self, split_fn: Callable[[Column, str], Column], text: Column
    ) -> Column:
        is_semicolon = self.per_file("separator") == ";"
        return F.when(is_semicolon, split_fn(text, ";")).otherwise(split_fn(text, ","))


_NEWS_KEYS = (
    "source,platform_id,title,link,url,source_name,created_at,text,metrics,comments"
)
_STREET_HEADER = "Nome da rua;Freguesia"
SEEN_IDS_FILE = "bluesky_ids_vistos.json"
WATERMARK_FILE = "last_run_reddit.json"
STREETS_FILE = "streets.csv"
CLEAN_REDDIT_FILE = "reddit_posts_clean.json"

# Collector file formats, keyed by file name.
FILE_SPECS = {
    "bluesky_posts.json": FileSpec(
        "post_archive",
        "bluesky",
        "source,platform_id,author,text,created_at,metrics,comments",
        "likes,replies",
        "comment_author,comment_text,comment_likes",
    ),
    "reddit_posts.json": FileSpec(
        "post_archive",
        "reddit",
        "source,platform_id,title,author,text,created_at,url,metrics,comments",
        "upvotes,comments",
        "comment_author,comment_text,comment_upvotes",
    ),
    "youtube_posts.json": FileSpec(
        "post_archive",
        "youtube",
        "source,platform_id,url,title,author,text,created_at,metrics,comments",
        "views,likes,comments",
        "comment_id,parent_id,author,text,likes,created_at",
    ),
    "facebook_posts.json": FileSpec(
        "post_archive",
        "facebook",
        "source,platform_id,author,text,created_at,metrics,comments",
        comment="comment_id,author,text,created_at",
    ),
    "news_posts.json": FileSpec("post_archive", "news", _NEWS_KEYS),
    "news_posts.csv": FileSpec(
        "post_archive", "news", _NEWS_KEYS, unless="news_posts.json"
    ),
    "youtube_videos.csv": FileSpec(
        "stored_videos",
        "youtube",
        "video_id,video_url,title,description,channel,published_date,views,likes,comments_count",
    ),
    "youtube_comments.csv": FileSpec(
        "stored_comments",
        "youtube",
        "video_id,comment_id,parent_id,author,comment_text,likes,published_date",
    ),
    SEEN_IDS_FILE: FileSpec("ingest_state", "bluesky", ""),
    WATERMARK_FILE: FileSpec("ingest_state", "reddit", "ultimo_post"),
    STREETS_FILE: FileSpec("stored_streets", None, _STREET_HEADER, separator=";"),
    "streets_registry.csv": FileSpec(
        "stored_streets", None, _STREET_HEADER, separator=";", unless=STREETS_FILE
    ),
}
SNAPSHOT_FILE_SPECS = {
    "instagram_posts.json": FileSpec(
        "snapshot",
        "instagram",
        "source,platform_id,url,text,created_at,media_type,media_url,metrics,comments",
        "likes,comments",
        "comment_id,author,text,created_at,likes",
    ),
    "threads_posts.json": FileSpec(
        "snapshot",
        "threads",
        "source,platform_id,author,url,text,created_at,media_type,metrics,replies",
        "likes,replies,reposts,quotes",
        "reply_id,author,text,created_at,url,likes",
        list_key="replies",
    ),
}
# Map source keys to target field names where they differ.
RECORD_FIELDS = {"ultimo_post": "mark", "Nome da rua": "street", "Freguesia": "parish"}
COMMENT_FIELDS = {
    "comment_author": "author",
    "comment_text": "text",
    "comment_likes": "likes",
    "comment_upvotes": "likes",
    "reply_id": "comment_id",
}

TARGETS = tuple(dict.fromkeys(spec.target for spec in FILE_SPECS.values()))
TABLE_FILES = FileCatalog(
    FILE_SPECS,
    {
        name: data_type
        for target in TARGETS
        for name, data_type in INPUT_TABLES[target].items()
    },
    schemas.STORED_METRICS,
    schemas.STORED_COMMENT,
)
SNAPSHOT_FILES = FileCatalog(
    SNAPSHOT_FILE_SPECS, schemas.POST, schemas.METRICS, schemas.COMMENT
)

_READERS_PER_CORE = 4


def lookup_by_file_name(values: Mapping[str, str | None]) -> Column:
    """Look up the ``name`` column in ``values``, returning null for unknown file names."""
    literals = (F.lit(item).cast("string") for pair in values.items() for item in pair)
    return F.try_element_at(F.create_map(*literals), F.col("name"))


def folder_name(municipality: Column) -> Column:
    """Return a municipality's folder name, percent-encoded if it is not path-safe."""
    encoded = F.url_encode(municipality)
    for character, code in {"+": "%20", ".": "%2E", "_": "%5F", "*": "%2A"}.items():
        encoded = F.replace(encoded, F.lit(character), F.lit(code))
    is_unsafe = municipality.rlike(r"^[._]|[/\\:%*?\[\]{}\p{Cntrl}]")
    return (
        F.when(municipality == "", "%").when(is_unsafe, encoded).otherwise(municipality)
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_collector_folders(
    spark: SparkSession, root: str, catalog: FileCatalog = TABLE_FILES
) -> DataFrame:
    """Recursively read catalog files under ``<root>/<municipality>`` as ``collector_files`` rows.

    Each file is read in full by one task, as in the collectors. Spark skips zero-byte files.

    By default, Spark launches a task for every few dozen files, however small, and assigns the
    largest files to the same task. To avoid this overhead and skew, the scan is coalesced into a
    few tasks and then repartitioned for downstream processing.
    """
    root_depth = (
        HadoopFileSystem(spark, str(root))
        .address(str(root))
        .replace(":///", ":/")
        .rstrip("/")
        .count("/")
    )
    glob_pattern = "{" + ",".join(catalog.shapes) + "}"
    files_df = configure(spark).read.text(
        str(root), wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    folder = _percent_decode(F.split("_metadata.file_path", "/")[root_depth + 1])
    contents_df = files_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.when(folder == "%", "")
        .otherwise(_percent_decode(folder))
        .alias("municipality"),
        F.col("_metadata.file_name").alias("name"),
        F.make_valid_utf8("value").alias("content"),
    )
    n_read_tasks = _READERS_PER_CORE * spark.sparkContext.defaultParallelism
    return add_optimizer_barrier(contents_df.coalesce(n_read_tasks)).repartition(
        "file_id"
    )


def parse_collector_files(
    files_df: DataFrame, catalog: FileCatalog = TABLE_FILES
) -> DataFrame:
    """Parse files into one row per entry, skipping unknown files and superseded fallbacks.

    Rows have the target fields (see ``parse_entries``) plus ``file_id``, ``municipality``,
    ``name``, ``target``, ``platform`` and ``pos``. An unparseable file yields one row with a null
    ``pos``, an error ``reason`` and its content in ``payload``.
    """
    entries_df = (
        _split_into_entries(_select_effective_files(files_df, catalog), catalog)
        .selectExpr("* EXCEPT (entries)", "posexplode_outer(entries) AS (pos, entry)")
        .filter("pos IS NOT NULL OR reason IS NOT NULL")
    )
    metadata_columns = ("file_id", "municipality", "name", "target", "platform", "pos")
    file_error_columns = ("reason AS file_reason", "payload AS content")
    parsed_df = parse_entries(
        entries_df.selectExpr(*metadata_columns, *file_error_columns, "entry.*"),
        catalog,
    )
    error_columns = {
        "reason": F.coalesce("file_reason", "reason"),
        "payload": F.nvl("content", "payload"),
    }
    return parsed_df.withColumns(error_columns).drop("file_reason", "content")


def parse_entries(
    entries_df: DataFrame, catalog: FileCatalog = TABLE_FILES
) -> DataFrame:
    """Parse each ``json`` value or CSV ``line`` into target fields, using the spec for ``name``.

    The raw columns are dropped. Invalid entries get a ``reason`` and keep their text in ``payload``.
    """
    parsed_columns = {
        "record": F.try_variant_get("json", "$", _record_type(catalog)),
        "cells": catalog.by_separator(csv_cells, F.col("line")),
    }
    is_seen_id = F.col("name") == SEEN_IDS_FILE
    record = F.col("record")
    reason = F.when(
        is_seen_id, F.when(F.schema_of_variant("json") != "STRING", "no_string")
    ).when(F.expr("line IS NULL AND record IS NULL"), "no_object")
    list_keys = sorted({spec.list_key for spec in catalog.shapes.values()})
    comments = F.transform(
        F.coalesce(
            *(
                F.when(catalog.per_file("list_key") == key, record[key])
                for key in list_keys
            )
        ),
        lambda comment: _build_stored_struct(
            catalog, "comment", COMMENT_FIELDS, comment
        ),
    )
    target_columns = _map_stored_fields(
        catalog, catalog.fields, "keys", RECORD_FIELDS, record
    ) | {
        "seen_id": F.when(is_seen_id, F.try_variant_get("json", "$", "string")),
        "metrics": _build_stored_struct(catalog, "metrics", {}, record["metrics"]),
        "comments": F.when(catalog.per_file("comment") == "", F.array()).otherwise(
            comments
        ),
    }
    return add_optimizer_barrier(entries_df.withColumns(parsed_columns)).select(
        *entries_df.drop("json", "line").columns,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json("json")).alias("payload"),
        *(column.alias(name) for name, column in target_columns.items()),
    )


def _select_effective_files(files_df: DataFrame, catalog: FileCatalog) -> DataFrame:
    known_df = files_df.filter(F.col("name").isin(*catalog.shapes))
    if not (
        preferred_names := [
            spec.unless for spec in catalog.shapes.values() if spec.unless
        ]
    ):
        return known_df
    preferred_df = known_df.filter(F.col("name").isin(preferred_names))
    preferred_df = preferred_df.selectExpr("municipality", "name AS unless").distinct()
    tagged_df = known_df.withColumn("unless", catalog.per_file("unless"))
    fallback_df = skew_join(
        tagged_df.filter("unless IS NOT NULL"),
        preferred_df,
        preferred_df.columns,
        "left_anti",
    )
    return tagged_df.filter("unless IS NULL").unionByName(fallback_df)


def _split_into_entries(files_df: DataFrame, catalog: FileCatalog) -> DataFrame:
    """Split each file into ``entries`` (JSON values or CSV lines), or set ``reason`` on failure."""
    is_json = F.col("name").endswith(".json")
    files_df = add_optimizer_barrier(
        files_df.withColumn("text", F.regexp_replace("content", "^\ufeff", ""))
    )
    parsed_columns = {
        "json": F.when(is_json, F.expr(json_document("text"))),
        "lines": F.when(~is_json, catalog.by_separator(csv_records, F.col("text"))),
        "header": catalog.per_file("keys"),
    }
    elements_sql = f"""
        CASE WHEN try_variant_get(json, '$[1]', 'string') IS DISTINCT FROM 'end'
               OR try_variant_get(json, '$[2]', 'variant') IS NOT NULL THEN NULL
             WHEN name <> '{WATERMARK_FILE}' THEN try_variant_get(json, '$[0]', 'array<variant>')
             WHEN try_variant_get(json, '$[0]', 'struct<>') IS NOT NULL
             THEN array(variant_get(json, '$[0]')) END"""
    entries_sql = f"""
        if(get(lines, 0) <=> header,
           transform(filter(lines, (line, n) -> n > 0 AND line <> ''),
                     line -> named_struct('json', CAST(NULL AS variant), 'line', line)),
           transform({elements_sql}, it -> named_struct('json', it, 'line', string(NULL)))
        ) AS entries"""
    reason_sql = """
        CASE WHEN entries IS NOT NULL THEN NULL
             WHEN content IS NULL THEN 'no_content'
             WHEN endswith(name, '.json') THEN 'malformed'
             ELSE 'wrong_header' END AS reason"""
    file_columns = ("file_id", "municipality", "name")
    return add_optimizer_barrier(
        add_optimizer_barrier(files_df.withColumns(parsed_columns)).selectExpr(
            *file_columns, "content", entries_sql
        )
    ).select(
        *file_columns,
        catalog.per_file("target").alias("target"),
        catalog.per_file("platform").alias("platform"),
        F.expr(reason_sql),
        F.expr("if(entries IS NULL, content, NULL) AS payload"),
        "entries",
    )


def _record_type(catalog: FileCatalog) -> str:
    """Merge the keys of all JSON file specs into one struct type, reading scalars as strings."""
    json_specs = [
        spec for name, spec in catalog.shapes.items() if name.endswith(".json")
    ]

    def string_fields(attribute: str) -> dict[str, str]:
        return {key: "string" for spec in json_specs for key in spec.names(attribute)}

    array_fields = {
        spec.list_key: f"array<{to_struct_ddl(string_fields('comment'))}>"
        for spec in json_specs
    }
    return to_struct_ddl(
        string_fields("keys")
        | {"metrics": to_struct_ddl(string_fields("metrics"))}
        | array_fields
    )


def _map_stored_fields(
    catalog: FileCatalog,
    schema: Schema,
    attribute: str,
    field_mapping: dict[str, str],
    record: Column,
) -> dict[str, Column]:
    """Map each file's source keys to typed scalar columns of ``schema``, omitting unmapped fields."""
    json_sources: dict[str, dict[str, list[str]]] = {}
    csv_sources: dict[str, list[Column]] = {}
    for name, spec in catalog.shapes.items():
        for index, key in enumerate(spec.names(attribute)):
            field = field_mapping.get(key, key)
            if name.endswith(".json"):
                json_sources.setdefault(field, {}).setdefault(key, []).append(name)
            else:
                cell = F.expr(f"if(name = '{name}', get(cells, {index}), NULL)")
                csv_sources.setdefault(field, []).append(cell)
    columns = {}
    for field, data_type in schema.items():
        field_sources = json_sources.get(field, {}).items()
        candidates = [
            F.when(F.col("name").isin(file_names), record[key])
            for key, file_names in field_sources
        ]
        if "<" not in data_type and (
            candidates := candidates + csv_sources.get(field, [])
        ):
            raw_value = F.coalesce(*candidates)
            validated_value = (
                F.regexp_substr(raw_value, F.lit(r"^-?\d+\z"))
                if data_type == "bigint"
                else raw_value
            )
            columns[field] = validated_value.try_cast(data_type)
    return columns


def _build_stored_struct(
    catalog: FileCatalog, attribute: str, field_mapping: dict[str, str], record: Column
) -> Column:
    schema = getattr(catalog, attribute)
    columns = _map_stored_fields(catalog, schema, attribute, field_mapping, record)
    return F.struct(
        *(
            columns.get(field, F.lit(None).cast(schema[field])).alias(field)
            for field in schema
        )
    )
