"""Jobs that transform and export a single table."""

from pyspark.sql import DataFrame

from townwire.operators import archives, crawls
from townwire.operators.nesting import Posts, flat_post_export
from townwire.operators.ordering import number_sorted
from townwire.platforms.unified import unify_posts
from townwire.schemas import POST_SHEET
from townwire.sources.formats import COMMA, JSON_LINES, PARQUET
from townwire.sources.post_tables import replace_sorted_posts
from townwire.sources.store import Store, Table, infer_table


def _publish_table(table: Table, df: DataFrame, output: str) -> DataFrame:
    store = Store(df.sparkSession, output)
    store.commit(table.replace(df))
    return store.read(table)


def quarantine_pages(pages: DataFrame, output: str) -> DataFrame:
    """Write and return the rejected pages from all sources, with payload and rejection reason."""
    rejected = crawls.rejected_pages(pages)
    return _publish_table(infer_table(rejected, "quarantine"), rejected, output)


def write_common_posts(pages: DataFrame, output: str) -> DataFrame:
    """Write and return the unified post table, partitioned by source."""
    posts = unify_posts(pages)
    return _publish_table(infer_table(posts, "posts", PARQUET, "source"), posts, output)


def export_flat_posts(archive: DataFrame | Posts, output: str) -> DataFrame:
    """Write the flattened posts as CSV and return them with their ``record_no``."""
    flat_posts = flat_post_export(archive, "record_no")
    Store(flat_posts.sparkSession, output).commit(
        Table("export", POST_SHEET, COMMA).replace(flat_posts)
    )
    return flat_posts


def compact_archive(archive: DataFrame | Posts, output: str) -> DataFrame:
    """Write each dataset sorted newest first, dropping duplicates and records without a key.

    Returns the retained records with ``copies`` and ``sort_no``, their position in the dataset.
    """
    posts = Posts.of(archive)
    store = Store(posts.records.sparkSession, output)
    sorted_records = archives.sort_newest_first(
        archives.deduplicate_records(posts.records), "record_no", "dataset"
    )
    table = infer_table(posts.ordinary(), "archive", JSON_LINES, "dataset")
    store.commit(replace_sorted_posts(table, posts.with_records(sorted_records)))
    return posts.with_records(
        number_sorted(sorted_records, "dataset", "sort_no", measure=True)
    ).nested()
