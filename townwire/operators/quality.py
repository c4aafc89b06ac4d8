"""Data quality profiling and validation for archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.dates import looks_like_date
from townwire.functions.text import is_non_empty, null_to_empty, strip
from townwire.operators.joins import skew_join
from townwire.operators.keys import drop_empty_keys
from townwire.operators.nesting import Posts

# The archives that are kept up to date, in report order.
ACTIVE_DATASETS = ("news", "reddit", "bluesky", "youtube")
# A text with fewer characters than this counts as short.
SHORT_TEXT = 20

# Checks that a record must pass, in the order in which failures are reported.
REQUIRED_CHECKS = (
    "missing_source",
    "missing_id",
    "missing_text",
    "missing_date",
    "invalid_date",
)
QUALITY_FLAGS = (
    "missing_text",
    "short_text",
    "missing_date",
    "invalid_date",
    "missing_source",
    "missing_id",
)
PROBLEM_COUNTERS = (*QUALITY_FLAGS, "duplicate_ids")
COMPARED_FIELDS = (
    "title",
    "author",
    "text",
    "created_at",
    "url",
    "metrics",
    "comments",
)


def with_quality_flags(records: DataFrame) -> DataFrame:
    """Add the stripped ``text_length`` and one boolean column for each of ``QUALITY_FLAGS``.

    Rows where ``is_record`` is false (non-record elements of a JSON array) are never flagged.
    """
    has_date = is_non_empty("created_at")
    flags = {
        "missing_text": F.expr("text_length = 0"),
        "short_text": F.expr(f"text_length > 0 AND text_length < {SHORT_TEXT}"),
        "missing_date": ~has_date,
        "invalid_date": has_date & ~looks_like_date("created_at"),
        "missing_source": ~is_non_empty("source"),
        "missing_id": ~is_non_empty("platform_id"),
    }
    if "is_record" in records.columns:
        flags = {name: F.col("is_record") & flag for name, flag in flags.items()}
    with_length = records.withColumn(
        "text_length", F.length(strip(null_to_empty("text"))).cast("bigint")
    )
    return with_length.withColumns(flags)


def completeness_counts() -> list[Column]:
    """Return aggregates counting the ``with_quality_flags`` rows missing each required field."""
    return [
        F.expr(f"count_if({flag}) AS {flag}")
        for flag in QUALITY_FLAGS
        if flag.startswith("missing_")
    ]


def invalid_date_counts() -> list[Column]:
    """Return aggregates counting the ``with_quality_flags`` rows with a non-empty, malformed date."""
    return [F.expr("count_if(invalid_date) AS invalid_date")]


def text_length_stats() -> list[Column]:
    """Return length aggregates for the non-blank texts in ``with_quality_flags`` rows."""
    return [
        F.expr("count_if(short_text) AS short_text"),
        F.expr("count_if(text_length > 0) AS n_texts"),
        F.expr("sum(text_length) AS text_total"),
        F.expr("min(nullif(text_length, 0)) AS text_min"),
        F.expr("max(text_length) AS text_max"),
    ]


def duplicate_id_counts() -> list[Column]:
    """Return aggregates counting id occurrences after the first, given a ``total`` per id."""
    return [F.expr("sum(if(platform_id <> '', total - 1, 0)) AS duplicate_ids")]


def _valid_pct(valid_expr: str, total_expr: str) -> str:
    return f"bround(try_divide(1000 * {valid_expr}, {total_expr})) / 10 AS valid_pct"


def profile_by(records: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the quality counters for each group of records in a single scan.

    ``valid`` subtracts missing texts and missing sources from the total, so a record missing both
    is subtracted twice; ``valid_rows`` counts the records that have both. Counters are
    pre-aggregated per id, which distributes even a heavily skewed group across the cluster.
    """
    per_id = (
        with_quality_flags(records)
        .groupBy(*group_by, "platform_id")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count_if(NOT missing_text AND NOT missing_source) AS valid_rows"),
            *completeness_counts(),
            *invalid_date_counts(),
            *text_length_stats(),
        )
    )
    valid_expr = "sum(total - missing_text - missing_source)"
    return per_id.groupBy(*group_by).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("total", *QUALITY_FLAGS)),
        *duplicate_id_counts(),
        F.expr("coalesce(min(text_min), 0) AS text_min"),
        F.expr("max(text_max) AS text_max"),
        F.expr(
            "bigint(bround(sum(text_total) / greatest(sum(n_texts), 1))) AS text_mean"
        ),
        F.expr(f"{valid_expr} AS valid"),
        F.expr("sum(valid_rows) AS valid_rows"),
        F.expr(_valid_pct(valid_expr, "sum(total)")),
    )


def quality_profile(
    records: DataFrame, datasets: Sequence[str] = ACTIVE_DATASETS
) -> DataFrame:
    """Return one row of counters per listed dataset. Empty ones get zeros and a null percentage."""
    profile = profile_by(records.filter(F.col("dataset").isin(*datasets)), ["dataset"])
    datasets_df = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(datasets))).alias("dataset")
    )
    counter_cols = [
        name for name in profile.columns if name not in ("dataset", "valid_pct")
    ]
    return datasets_df.join(profile, "dataset", "left").fillna(0, counter_cols)


def quality_problems(
    profile: DataFrame, group_by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Unpivot a profile to one row per problem counter above zero."""
    unpivoted = profile.unpivot(
        [*group_by, "total"], list(PROBLEM_COUNTERS), "problem", "n_records"
    )
    return unpivoted.filter("n_records > 0").select(
        *group_by, "problem", "n_records", "total"
    )


def quality_summary(
    profile: DataFrame,
    group_by: Sequence[str] = (),
    datasets: Sequence[str] = ACTIVE_DATASETS,
) -> DataFrame:
    """Aggregate a profile over the given datasets and list those with no records."""
    is_active = F.col("dataset").isin(*datasets) & (F.col("total") > 0)
    totals = (
        profile.withColumn("active", is_active)
        .groupBy(*group_by)
        .agg(
            F.expr("sum(if(active, total, 0)) AS total"),
            F.expr("sum(if(active, valid, 0)) AS valid"),
            F.expr(
                "sum(if(active, missing_text + missing_source + duplicate_ids, 0)) AS problems"
            ),
            F.expr("collect_set(if(active, dataset, NULL)) AS active"),
        )
    )
    empty_datasets = F.array_join(F.array_except(F.lit(list(datasets)), "active"), ", ")
    return totals.withColumn("empty_datasets", empty_datasets).selectExpr(
        *group_by,
        "total",
        "valid",
        _valid_pct("valid", "total"),
        "problems",
        "bigint(size(active)) AS active_datasets",
        "empty_datasets",
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reasons``: the ``REQUIRED_CHECKS`` that a record fails, or ``''`` if it passes."""
    failures = ", ".join(f"if({check}, '{check}', NULL)" for check in REQUIRED_CHECKS)
    reasons = f"concat_ws(',', {failures}) AS reasons"
    return with_quality_flags(records).selectExpr(*records.columns, reasons)


def duplicate_id_conflicts(archive: DataFrame | Posts) -> DataFrame:
    """Return each dataset's duplicate ids and the fields in which the duplicates differ."""
    posts = Posts.of(archive)
    keys = ["dataset", "platform_id"]
    keyed = drop_empty_keys(posts.records, "platform_id")
    duplicate_keys = keyed.groupBy(*keys).count().filter("count > 1").select(*keys)
    duplicates = skew_join(keyed, duplicate_keys, keys, "left_semi")
    if posts.long_lists is not None:
        duplicates = posts.with_records(duplicates).digested()
    # Wrapping in a struct makes the comparison null-safe. All values are equal if min equals max.
    conflict_exprs = ", ".join(
        f"if(min(struct({name})) = max(struct({name})), NULL, '{name}')"
        for name in COMPARED_FIELDS
    )
    return duplicates.groupBy(*keys).agg(
        F.expr("count(*) AS copies"),
        F.expr("min(record_no) AS first_record_no"),
        F.expr("max(record_no) AS last_record_no"),
        F.expr(f"concat_ws(',', {conflict_exprs}) AS differing"),
    )


def text_length_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate text length percentiles per dataset, with relative rank error ``1 / accuracy``."""
    lengths = records.select(
        "dataset", F.length(strip("text")).cast("bigint").alias("length")
    )
    nonzero_length = F.expr("nullif(length, 0)")
    quantiles = lengths.groupBy("dataset").agg(
        F.count(nonzero_length).alias("n_texts"),
        F.percentile_approx(
            nonzero_length, [p / 100 for p in percentiles], accuracy
        ).alias("text_length"),
    )
    return (
        quantiles.filter("n_texts > 0")
        .withColumn("percent", F.lit(list(percentiles)))
        .selectExpr("dataset", "n_texts", "inline(arrays_zip(percent, text_length))")
        .select("dataset", "percent", "n_texts", "text_length")
    )
