"""Export files in the formats used by the single-machine collectors and their downstream consumers.

Every export writes to ``<output>/<municipality>/<name>``, so exports can share an output directory.
Rerunning an export atomically replaces each of its own files and leaves all others untouched. A
file with no entries is not created. If the same export wrote it previously, it is emptied instead,
because files are never deleted.

Each file is written by a single task, but its content is streamed, including long comment lists.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.delimited import format_csv_record
from townwire.functions.records import as_json
from townwire.operators.joins import skew_join
from townwire.operators.keys import keep_first, drop_empty_keys, union_all
from townwire.operators.nesting import Posts, build_post_json_fragment
from townwire.platforms import bluesky, news, reddit
from townwire.session import stage
from townwire.sources.collectors import (
    CLEAN_REDDIT_FILE,
    COMMENT_FIELDS,
    WATERMARK_FILE,
    RECORD_FIELDS,
    SEEN_IDS_FILE,
    FILE_SPECS,
    SNAPSHOT_FILE_SPECS,
    STREETS_FILE,
    FileSpec,
    lookup_by_file_name,
    folder_name,
)
from townwire.sources.formats import BYTE_ORDER_MARK
from townwire.sources.store import Store, Table
from townwire.sources.text_files import LINE_END, write_text_files

FileShapes = Mapping[str, FileSpec]

ARCHIVE_SHAPES = {
    name: spec
    for name, spec in FILE_SPECS.items()
    if name == f"{spec.platform}_posts.json"
}
CLEAN_REDDIT_SHAPES = {CLEAN_REDDIT_FILE: FILE_SPECS["reddit_posts.json"]}
# Input tables of ``export_collector_tables``, in argument order.
STORED_TABLES = (
    "post_archive stored_videos stored_comments stored_streets ingest_state".split()
)
# Sort columns for the entries in the exported table files. Each file populates only a subset.
ENTRY_ORDER = ("line_no", "parish", "street", "seen_id")

_HEADERS = {
    name: BYTE_ORDER_MARK * (name == STREETS_FILE) + spec.keys
    for name, spec in FILE_SPECS.items()
    if name.endswith(".csv")
}


def export_collector_archives(archive: DataFrame | Posts, output: str) -> Posts:
    """Write each municipality's ``<dataset>_posts.json`` and return the exported posts.

    Each file is a JSON array of records in its platform's schema, ordered by ``record_no``.
    Datasets without a file spec are skipped.
    """
    return _export_json_arrays("archives", Posts.of(archive), ARCHIVE_SHAPES, output)


def export_clean_reddit_archive(history: DataFrame | Posts, output: str) -> Posts:
    """Write each municipality's ``reddit_posts_clean.json``, and return its posts.

    Of the municipality's Reddit records with the same title, author and url, it holds the one with
    the lowest ``record_no``. The raw history beside it comes from ``export_collector_archives``.
    """
    posts = Posts.of(history)
    reddit_records = posts.records.filter(F.col("dataset") == reddit.SOURCE)
    deduplicated = posts.with_records(
        keep_first(reddit_records, ["municipality", *reddit.STORY_KEY], ["record_no"])
    )
    return _export_json_arrays(
        "clean_reddit", deduplicated, CLEAN_REDDIT_SHAPES, output
    )


def export_account_snapshots(snapshots: DataFrame | Posts, output: str) -> Posts:
    """Write each municipality's Instagram and Threads snapshots and return the exported posts."""
    return _export_json_arrays(
        "snapshots", Posts.of(snapshots), SNAPSHOT_FILE_SPECS, output
    )


def export_collector_tables(
    archive: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    streets: DataFrame,
    state: DataFrame,
    output: str,
) -> DataFrame:
    """Write each municipality's CSV tables, street list and state files from the stored tables.

    Videos, comments and news keep their order and duplicates, and a comment is exported to every
    municipality that has its video. Streets and seen ids are deduplicated and sorted. Returns each
    written entry's ``municipality``, file ``name`` and ``text``, with the ``ENTRY_ORDER`` columns.
    """
    video_municipalities = (
        drop_empty_keys(videos, "video_id")
        .select("video_id", "municipality")
        .distinct()
    )
    articles = archive.filter(F.col("dataset") == news.SOURCE).withColumns(
        {"line_no": F.col("record_no"), "metrics": F.lit("{}"), "comments": F.lit("[]")}
    )
    distinct_streets = (
        streets.select("municipality", "street", "parish")
        .fillna("", ["parish"])
        .distinct()
    )
    seen_ids = state.filter(f"source = '{bluesky.SOURCE}' AND seen_id IS NOT NULL")
    seen_ids = seen_ids.select("municipality", "seen_id").distinct()
    watermarks = reddit.get_stored_watermarks(state).filter("mark IS NOT NULL")
    latest_watermarks = watermarks.groupBy("municipality").agg(
        F.max("mark").alias(FILE_SPECS[WATERMARK_FILE].keys)
    )
    entries = union_all(
        _to_csv_entries(videos, "youtube_videos.csv", "line_no"),
        _to_csv_entries(
            skew_join(comments, video_municipalities, "video_id"),
            "youtube_comments.csv",
            "line_no",
        ),
        _to_csv_entries(articles, "news_posts.csv", "line_no"),
        _to_csv_entries(distinct_streets, STREETS_FILE, "parish", "street"),
        _to_file_entries(
            seen_ids,
            SEEN_IDS_FILE,
            F.to_json(F.col("seen_id").cast("variant")),
            "seen_id",
        ),
        _to_file_entries(
            latest_watermarks,
            WATERMARK_FILE,
            as_json(F.struct(FILE_SPECS[WATERMARK_FILE].keys)),
        ),
    )
    # Materialize the entries so that downstream actions do not repeat the joins and serialization.
    entries = stage(entries)
    _publish_fragments("tables", entries, ENTRY_ORDER, output)
    return entries


def serialize_posts_and_comments(
    posts: Posts, specs: FileShapes, *extra_cols: str
) -> DataFrame:
    """Return one row per exported post and comment with ``extra_cols``, ``comment_no`` and ``json``.

    ``comment_no`` 0 is the post itself, serialized with an empty comment list.
    """
    # Filter by dataset, since filtering on the JSON would make Spark serialize every object twice.
    has_spec = F.col("dataset").isin([spec.platform for spec in specs.values()])
    supports_comments = F.col("dataset").isin(
        [spec.platform for spec in specs.values() if spec.comment]
    )
    post_records = posts.records.filter(has_spec).withColumn(
        "comments", F.slice("comments", 1, 0)
    )
    comments = posts.comment_rows().filter(supports_comments).filter("comment_no > 0")
    return union_all(
        post_records.select(
            *extra_cols,
            F.expr("0L AS comment_no"),
            _serialize_post(specs).alias("json"),
        ),
        comments.select(
            *extra_cols, "comment_no", _serialize_comment(specs).alias("json")
        ),
    )


def _to_file_entries(
    df: DataFrame, file_name: str, text: Column, *sort_cols: str
) -> DataFrame:
    return df.select(
        "municipality", F.lit(file_name).alias("name"), text.alias("text"), *sort_cols
    )


def _to_csv_entries(df: DataFrame, file_name: str, *sort_cols: str) -> DataFrame:
    values = (
        F.col(RECORD_FIELDS.get(key, key)) for key in FILE_SPECS[file_name].names()
    )
    return _to_file_entries(
        df,
        file_name,
        format_csv_record(values, FILE_SPECS[file_name].separator),
        *sort_cols,
    )


def _export_json_arrays(
    export_name: str, posts: Posts, specs: FileShapes, output: str
) -> Posts:
    file_names = {spec.platform: F.lit(name) for name, spec in specs.items()}
    posts = posts.with_records(posts.records.filter(F.col("dataset").isin(*file_names)))
    position_cols = (
        "municipality",
        _case_by_dataset(file_names).alias("name"),
        "record_no",
    )
    post_json = _serialize_post(specs).alias("text")
    fragments = posts.ordinary().select(
        *position_cols, F.expr("0L AS comment_no"), post_json
    )
    if posts.long_lists is not None:
        fragment_json = build_post_json_fragment(
            _serialize_post(specs), _serialize_comment(specs)
        )
        fragments = fragments.union(
            posts.long_rows().select(*position_cols, "comment_no", fragment_json)
        )
    _publish_fragments(export_name, fragments, ("record_no", "comment_no"), output)
    return posts


def _case_by_dataset(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("dataset") == dataset, value)
            for dataset, value in values.items()
        )
    )


def _comment_struct(spec: FileSpec, comment: Column) -> Column:
    keys = spec.names("comment")
    return F.struct(*(comment[COMMENT_FIELDS.get(key, key)].alias(key) for key in keys))


def _serialize_comment(specs: FileShapes) -> Column:
    comment_specs = (spec for spec in specs.values() if spec.comment)
    return _case_by_dataset(
        {
            spec.platform: as_json(_comment_struct(spec, F.col("comment")))
            for spec in comment_specs
        }
    )


def _serialize_post(specs: FileShapes) -> Column:
    def build_post_struct(spec: FileSpec) -> Column:
        comments = F.transform(
            "comments", lambda comment: _comment_struct(spec, comment)
        )
        nested_fields = {
            "metrics": F.struct(
                *(F.col(f"metrics.{key}") for key in spec.names("metrics"))
            ),
            spec.list_key: (
                F.coalesce(comments, F.array()) if spec.comment else F.array()
            ),
        }
        return F.struct(
            *(nested_fields.get(key, F.col(key)).alias(key) for key in spec.names())
        )

    return _case_by_dataset(
        {spec.platform: as_json(build_post_struct(spec)) for spec in specs.values()}
    )


def _add_file_delimiters(is_first: Column, is_last: Column) -> Column:
    """Add the CSV header or JSON brackets and commas to a fragment, based on its file position."""
    text = F.col("text")
    header = lookup_by_file_name(_HEADERS)
    prefix = F.when(is_first, F.concat(F.coalesce(header, F.lit("[")), F.lit(LINE_END)))
    suffix = F.when(is_last, LINE_END + "]").when(~text.endswith(","), ",")
    delimited_text = F.concat_ws("", prefix, text, F.when(header.isNull(), suffix))
    return F.when(F.col("name") == WATERMARK_FILE, text).otherwise(delimited_text)


def _publish_fragments(
    export_name: str, fragments: DataFrame, sort_cols: tuple[str, ...], output: str
) -> None:
    """Write one file per ``municipality`` and ``name``, and list them in the export's manifest."""
    spark = fragments.sparkSession
    store = Store(spark, f"{output}/_exports")
    manifest = Table(export_name, {"path": "string"})
    path = F.concat_ws("/", folder_name(F.coalesce("municipality", F.lit(""))), "name")
    written_paths = write_text_files(
        fragments.withColumn("path", path),
        output,
        sort_cols,
        LINE_END,
        _add_file_delimiters,
    )
    if store.has(manifest):
        stale_paths = store.read(manifest).join(written_paths, "path", "left_anti")
        stale_files = stale_paths.withColumn("name", F.substring_index("path", "/", -1))
        empty_content = F.coalesce(
            lookup_by_file_name(_HEADERS | {WATERMARK_FILE: "{}"}), F.lit("[]")
        )
        write_text_files(
            stale_files.withColumn("text", empty_content), output, (), LINE_END
        )
    store.commit(manifest.replace(written_paths))
