"""DuckDB SQL equivalents of the queries in ``quality``."""

from townwire.queries.common_sql import looks_like_date, strip_whitespace

_ACTIVE_DATASETS = "['news', 'reddit', 'bluesky', 'youtube']"
_QUALITY_FLAGS = (
    "missing_text",
    "short_text",
    "missing_date",
    "invalid_date",
    "missing_source",
    "missing_id",
)
_COMPARED_COLUMNS = (
    "title",
    "author",
    "text",
    "created_at",
    "url",
    "metrics",
    "comments",
)
_QUARANTINE_FLAGS = (
    "missing_source",
    "missing_id",
    "missing_text",
    "missing_date",
    "invalid_date",
)

# Defines the `flagged` CTE: every record with its text length and data quality flags.
FLAGGED_CTE = f"""
flagged AS (
    SELECT *, nullif(length({strip_whitespace("text")}), 0) AS size, size IS NULL AS missing_text,
           size < 20 AS short_text, coalesce(created_at, '') = '' AS missing_date,
           NOT missing_date AND NOT {looks_like_date("created_at")} AS invalid_date,
           coalesce(source, '') = '' AS missing_source, coalesce(platform_id, '') = '' AS missing_id
    FROM post_archive)"""
COUNTERS = f"""
    count(record_no) AS total, {", ".join(f"count(*) FILTER ({flag}) AS {flag}" for flag in _QUALITY_FLAGS)},
    count(nullif(platform_id, '')) - count(DISTINCT nullif(platform_id, '')) AS duplicate_ids"""
_TOTALS = f"""
    sum(total)::BIGINT AS total, sum(total - missing_text - missing_source)::BIGINT AS valid,
    sum(missing_text + missing_source + duplicate_ids)::BIGINT AS problems,
    count(*) FILTER (total > 0) AS active_datasets,
    string_agg(dataset, ', ' ORDER BY list_position({_ACTIVE_DATASETS}, dataset)) FILTER (total = 0)
    AS idle"""
_VALID_PCT = "round_even(1000 * valid / nullif(total, 0), 0) / 10 AS valid_pct"

QUALITY_REPORT = f"""
WITH {FLAGGED_CTE}
SELECT *, {_VALID_PCT} FROM (
    SELECT dataset, {COUNTERS}, coalesce(min(size), 0) AS text_min,
           coalesce(max(size), 0) AS text_max,
           coalesce(round_even(avg(size), 0), 0)::BIGINT AS text_mean,
           count(record_no) - count(*) FILTER (missing_text) - count(*) FILTER (missing_source)
           AS valid,
           count(*) FILTER (NOT missing_text AND NOT missing_source) AS valid_rows
    FROM (SELECT unnest({_ACTIVE_DATASETS}) AS dataset) LEFT JOIN flagged USING (dataset)
    GROUP BY dataset)"""

QUALITY_OVERVIEW = f"""
SELECT total, valid, {_VALID_PCT}, problems, active_datasets, coalesce(idle, '') AS empty_datasets
FROM (SELECT {_TOTALS} FROM ({QUALITY_REPORT}))"""

QUALITY_PROBLEMS = f"""
WITH {FLAGGED_CTE},
counted AS (SELECT municipality, dataset, {COUNTERS} FROM flagged GROUP BY municipality, dataset)
SELECT municipality, dataset, problem, n_records, total
FROM counted UNPIVOT (n_records FOR problem IN ({", ".join(_QUALITY_FLAGS)}, duplicate_ids))
WHERE n_records > 0"""

QUALITY_SUMMARY = f"""
WITH {FLAGGED_CTE},
counted AS (
    SELECT municipality, dataset, {COUNTERS}
    FROM (SELECT DISTINCT municipality, unnest({_ACTIVE_DATASETS}) AS dataset FROM post_archive)
    LEFT JOIN flagged USING (municipality, dataset) GROUP BY municipality, dataset),
summed AS (SELECT municipality, {_TOTALS} FROM counted GROUP BY municipality)
SELECT municipality, total, valid, {_VALID_PCT}, problems, active_datasets,
       coalesce(idle, '') AS empty_datasets
FROM summed"""

QUARANTINE_INVALID_POSTS = f"""
WITH {FLAGGED_CTE}
SELECT record_no, dataset, platform_id,
       concat_ws(',', {", ".join(f"if({flag}, '{flag}', NULL)" for flag in _QUARANTINE_FLAGS)}) AS reasons
FROM flagged WHERE reasons <> ''"""

_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
    for column in _COMPARED_COLUMNS
)
DUPLICATE_ID_CONFLICTS = f"""
SELECT dataset, platform_id, count(*) AS copies, min(record_no) AS first_record_no,
       max(record_no) AS last_record_no, concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing
FROM post_archive WHERE platform_id <> '' GROUP BY dataset, platform_id HAVING count(*) > 1"""
