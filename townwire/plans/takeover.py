"""Migrate files from the single-machine collectors into the jobs' initial tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.functions.records import list_length
from townwire.operators.joins import skew_join
from townwire.operators.nesting import Posts
from townwire.operators.ordering import with_prefix_sum
from townwire.plans.ingest import ARCHIVE
from townwire.schemas import INPUT_TABLES, POST, conform_to_schema
from townwire.session import checkpoint, run_concurrently, stage
from townwire.sources import collectors
from townwire.sources.collectors import SNAPSHOT_FILES, TABLE_FILES, FileCatalog
from townwire.sources.post_tables import read_posts, replace_posts
from townwire.sources.store import Store, Table

# ``pos`` is null when an entire file is quarantined.
QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        "pos": "int",
        **dict.fromkeys(("municipality", "name", "reason", "payload"), "string"),
    },
)
# Snapshots need a separate table because their ingest job already has its own quarantine.
FILE_QUARANTINE = Table("file_quarantine", QUARANTINE.schema)


def take_over(spark: SparkSession, files: DataFrame | str, data_dir: str) -> DataFrame:
    """Migrate collector files to tables under ``data_dir`` in a single commit.

    ``files`` is a ``collector_files`` table or a directory with one subdirectory per municipality.
    Other jobs read the tables from ``data_dir`` as regular inputs. Unreadable files and invalid
    entries go to ``quarantine``. Rerunning overwrites the tables, so it creates no duplicates.
    Returns the migrated entries (see ``parse_collector_files``).
    """
    entries = stage(_read_collector_entries(spark, files, TABLE_FILES), "target")
    valid_entries = entries.filter("reason IS NULL")
    derived_cols = {
        "line_no": F.col("record_no"),
        "source": F.expr("if(target = 'ingest_state', platform, source)"),
    }
    records = _to_archive_records(valid_entries).withColumns(derived_cols)
    changes = (
        Table(target, INPUT_TABLES[target]).replace(
            records.filter(F.col("target") == target)
        )
        for target in collectors.TARGETS
    )
    Store(spark, data_dir).commit(
        *changes, QUARANTINE.replace(entries.filter("reason IS NOT NULL"))
    )
    return valid_entries


def take_over_snapshots(
    spark: SparkSession, files: DataFrame | str, output: str
) -> Posts:
    """Migrate Instagram and Threads files to the snapshot locations used by ``run_all_ingests``.

    See ``take_over`` for ``files``. A municipality's posts overwrite those from an earlier
    migration, but never a snapshot written by an ingest job. Ingest jobs retain migrated posts
    until a run returns posts. Invalid input goes to each source's ``file_quarantine``. Returns the
    snapshots of both sources.
    """
    entries = stage(_read_collector_entries(spark, files, SNAPSHOT_FILES), "platform")
    records = _to_archive_records(
        entries.filter("reason IS NULL"), ["platform", "municipality"]
    )
    with_counts = records.withColumn("n_comments", list_length("comments"))

    def migrate_source(source: str) -> Posts:
        store = Store(spark, f"{output}/{source}")
        stored = read_posts(store, ARCHIVE)
        matches_source = F.col("platform") == source
        candidates = conform_to_schema(with_counts.filter(matches_source), POST)
        migrated = _exclude_covered_municipalities(
            candidates, stored.records.filter("run_id IS NOT NULL")
        )
        snapshot = stored.with_records(
            _exclude_covered_municipalities(stored.records, migrated)
        ).union(Posts(migrated))
        quarantine_change = FILE_QUARANTINE.replace(
            entries.filter(matches_source).filter("reason IS NOT NULL")
        )
        store.commit(*replace_posts(store, ARCHIVE, snapshot), quarantine_change)
        return read_posts(store, ARCHIVE)

    sources = (file_spec.platform for file_spec in SNAPSHOT_FILES.shapes.values())
    return Posts.union(
        *run_concurrently(
            spark, (partial(migrate_source, source) for source in sources)
        )
    )


def _read_collector_entries(
    spark: SparkSession, files: DataFrame | str, catalog: FileCatalog
) -> DataFrame:
    if not isinstance(files, DataFrame):
        files = collectors.read_collector_folders(spark, files, catalog)
    return collectors.parse_collector_files(files, catalog)


def _to_archive_records(
    entries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``dataset`` and a ``record_no`` that preserves file order and is unique per group."""
    sizes = checkpoint(
        entries.groupBy(*group_cols, "file_id").agg(F.expr("max(pos) + 1 AS size"))
    )
    offsets = with_prefix_sum(sizes, group_cols, "file_id", "size", "earlier").select(
        "file_id", "earlier"
    )
    derived_cols = {
        "record_no": F.expr("earlier + pos + 1"),
        "dataset": F.col("platform"),
    }
    return skew_join(entries, checkpoint(offsets), "file_id", measure=True).withColumns(
        derived_cols
    )


def _exclude_covered_municipalities(
    records: DataFrame, other_records: DataFrame
) -> DataFrame:
    """Return records whose municipality does not appear in ``other_records``."""
    municipalities = checkpoint(other_records.select("municipality").distinct())
    return skew_join(records, municipalities, "municipality", "left_anti", measure=True)
