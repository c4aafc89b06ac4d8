"""Jobs that report on archive data quality and quarantine invalid records."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from townwire.operators import quality
from townwire.operators.keys import union_all
from townwire.operators.nesting import Posts
from townwire.session import checkpoint
from townwire.sources.archives import read_archive
from townwire.sources.store import Store, infer_table


class QualityReport(NamedTuple):
    """Per-dataset counts, nonzero problem counts, and a single row of overall totals."""

    profile: DataFrame
    problems: DataFrame
    summary: DataFrame


def report_quality(
    records: DataFrame, output: str, datasets: Sequence[str] = quality.ACTIVE_DATASETS
) -> QualityReport:
    """Profile the given datasets in one scan and write the three report tables."""
    profile = checkpoint(quality.quality_profile(records, datasets))
    report = QualityReport(
        profile,
        quality.quality_problems(profile),
        quality.quality_summary(profile, (), datasets),
    )
    changes = (
        infer_table(df, name).replace(df) for name, df in report._asdict().items()
    )
    Store(records.sparkSession, output).commit(*changes)
    return report


def report_archive_files(
    spark: SparkSession, locations: Mapping[str, str], output: str
) -> QualityReport:
    """Run ``report_quality`` on each dataset's JSON archive, treating missing archives as empty."""
    archives = (
        read_archive(spark, location, dataset)
        for dataset, location in locations.items()
    )
    return report_quality(union_all(*archives), output, list(locations))


def quarantine_invalid_posts(archive: DataFrame | Posts, output: str) -> DataFrame:
    """Split records into ``clean`` and ``quarantine`` (with ``reasons``) and return the latter.

    DataFrame records are written whole. Comment arrays in ``Posts`` may be too large for a Parquet
    row, so all their comments go to a separate ``comments`` table, linked by ``record_no``.
    """
    records, comment_changes = archive, []
    if isinstance(archive, Posts):
        records = archive.records.drop("comments", "list_id")
        comments = archive.comment_rows().filter("comment_no > 0")
        comments = comments.select("record_no", "comment_no", "comment")
        comment_changes = [infer_table(comments, "comments").replace(comments)]
    store = Store(records.sparkSession, output)
    validated = quality.validate_records(records)
    quarantine = infer_table(validated, "quarantine")
    store.commit(
        quarantine.replace(validated.filter("reasons <> ''")),
        infer_table(records, "clean").replace(validated.filter("reasons = ''")),
        *comment_changes,
    )
    return store.read(quarantine)
