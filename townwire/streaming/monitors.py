"""Streaming aggregations for data quality and fetch health metrics.

Spark keeps the counts in its state store. The results are small (one row per dataset, or per source
and hour), so every batch overwrites the whole table, which makes the write idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from townwire.functions.dates import utc_hour
from townwire.operators.keys import drop_empty_keys, union_all
from townwire.operators.quality import with_quality_flags
from townwire.sources.store import Store, Table
from townwire.streaming.posts import deduplicate_stream
from townwire.streaming.runtime import commit_each_batch

_QUALITY_FLAGS = (
    "missing_text",
    "short_text",
    "missing_date",
    "missing_source",
    "missing_id",
)
QUALITY_COUNTERS = Table(
    "quality_counters",
    {
        "dataset": "string",
        **dict.fromkeys(("total", *_QUALITY_FLAGS, "duplicate_ids"), "bigint"),
    },
)
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "source": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(("n_fetches", "n_failed", "n_throttled", "n_late"), "bigint"),
    },
)


def _publish_counts(
    counts: DataFrame, table: Table, output: str, interval: str | None
) -> StreamingQuery:
    def overwrite_table(store: Store, batch: DataFrame) -> None:
        store.commit(table.replace(batch))

    return commit_each_batch(counts, overwrite_table, output, interval, mode="complete")


def stream_quality_counters(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact ``QUALITY_COUNTERS`` for a stream of archive records.

    Structured Streaming does not support distinct counts, so IDs are deduplicated separately. The
    duplicate count is the total number of IDs minus the number of distinct IDs.
    """
    flagged = with_quality_flags(records).select("dataset", *_QUALITY_FLAGS)
    distinct_ids = (
        drop_empty_keys(records, "platform_id")
        .select("dataset", "platform_id")
        .distinct()
    )
    counts = (
        union_all(flagged, distinct_ids)
        .groupBy("dataset")
        .agg(
            F.expr("count(missing_id) AS total"),
            *(F.expr(f"count_if({flag}) AS {flag}") for flag in _QUALITY_FLAGS),
            F.expr("count_if(NOT missing_id) - count(platform_id) AS duplicate_ids"),
        )
    )
    return _publish_counts(counts, QUALITY_COUNTERS, output, interval)


def stream_fetch_health(
    pages: DataFrame,
    output: str,
    interval: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain ``FETCH_HEALTH``: total, failed, throttled and late fetches per source and hour.

    Each fetch is counted once, in the hour of its ``fetched_at``, even if it arrives late or more
    than once. See ``deduplicate_stream`` for ``horizon``.
    """
    fetches = pages.select("fetch_id", "source", "status", "fetched_at", "landed_at")
    counts = (
        deduplicate_stream(fetches, ["fetch_id"], horizon=horizon)
        .groupBy("source", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_fetches"),
            F.expr("count_if(status IS DISTINCT FROM 200) AS n_failed"),
            F.expr("count_if(status = 429) AS n_throttled"),
            F.expr(
                "count_if(unix_micros(landed_at) - unix_micros(fetched_at) > 36e8) AS n_late"
            ),
        )
    )
    return _publish_counts(counts, FETCH_HEALTH, output, interval)
