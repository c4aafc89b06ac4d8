"""Data quality queries over the post archives."""

from pyspark.sql import DataFrame, SparkSession

from townwire.operators import quality
from townwire.plans import quality as quality_job
from townwire.session import work_folder
from townwire.sources.tables import read_table

_LOCAL_ARCHIVE = ("municipality", "dataset")


def _read_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing fields, invalid dates, duplicate ids and text lengths per active archive."""
    output_dir = work_folder(spark, "quality")
    return quality_job.report_quality(
        _read_post_archive(spark, data_dir), output_dir
    ).profile


def quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quality report into one row of totals across all active archives."""
    return quality.quality_summary(
        quality.quality_profile(_read_post_archive(spark, data_dir))
    )


def quality_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality problems by type for each municipality and archive."""
    profile = quality.profile_by(_read_post_archive(spark, data_dir), _LOCAL_ARCHIVE)
    return quality.quality_problems(profile, _LOCAL_ARCHIVE)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid record percentage, problem count and empty datasets per municipality."""
    profile = quality.profile_by(_read_post_archive(spark, data_dir), _LOCAL_ARCHIVE)
    return quality.quality_summary(profile, ["municipality"])


def quarantine_invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with the checks they failed."""
    output_dir = work_folder(spark, "validated")
    invalid_posts = quality_job.quarantine_invalid_posts(
        _read_post_archive(spark, data_dir), output_dir
    )
    return invalid_posts.select("record_no", "dataset", "platform_id", "reasons")


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in each archive and any columns with conflicting values."""
    return quality.duplicate_id_conflicts(_read_post_archive(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate text length quantiles for each archive."""
    return quality.text_length_quantiles(_read_post_archive(spark, data_dir))
