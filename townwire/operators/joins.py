"""Join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName
from townwire.session import checkpoint

Keys = str | Sequence[str]

MAX_BROADCAST_BYTES = 32 * 2**20


def as_list(keys: Keys) -> list[str]:
    """Convert a column name or a sequence of column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier.

    The barrier blocks predicate pushdown, so an expensive column is not evaluated in both the
    filter and the projection. It also discards Spark's partitioning information. Select the
    required columns first.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame to estimate its size and return whether it can be broadcast."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_bytes_expr = "octet_length(string(struct(*))) + 64"
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes ``fits_broadcast``."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
    measure: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions of ``rows`` across tasks. Splitting requires both join inputs to come directly from a
    shuffle. A lookup just aggregated by the join key would skip its shuffle, so an optimizer
    barrier forces one.

    Spark learns the lookup's size only after it starts shuffling ``rows``. For wide rows, such as
    full archives or payloads, set ``measure`` to check a checkpointed lookup's size up front.
    """
    keys = as_list(keys)
    lookup = add_optimizer_barrier(broadcast_if_small(lookup) if measure else lookup)
    if nulls_match:
        rows = rows.withColumn("_key", F.struct(*keys))
        lookup = lookup.withColumn("_key", F.struct(*keys)).drop(*keys)
        keys = ["_key"]
    joined = rows.join(lookup, keys, how)
    return joined.drop("_key") if nulls_match else joined


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Filter ``existing`` to the keys in ``batch`` if they can be broadcast, else keep all rows.

    A daily batch is usually much smaller than an archive. A broadcast semi join drops unmatched
    rows during the scan, minimizing the downstream shuffle at the cost of reading ``batch`` twice.
    """
    keys = batch.select(key)
    return (
        existing.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else existing
    )


def split_by_group_size(
    rows: DataFrame,
    keys: Keys,
    limit: int,
    weight: ColumnOrName | None = None,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough to collect and oversized groups (``None`` if absent).

    A group is oversized if its row count or total ``weight`` exceeds ``limit``. Finding these
    groups reads only the keys and any weight, so the usual case costs one lightweight aggregation.
    To skip that scan, pass ``counts``: key columns and a ``count`` that sums to each group's size.
    """
    if counts is not None:
        size_source, group_size = counts, F.sum("count")
    elif weight is not None:
        size_source = rows
        group_size = F.greatest(F.count("*"), F.sum(weight))
    else:
        size_source, group_size = rows, F.count("*")
    groups = size_source.groupBy(*as_list(keys)).agg(
        (group_size > limit).alias("_oversized")
    )
    oversized = checkpoint(groups.filter("_oversized"))
    if oversized.isEmpty():
        return rows, None
    flagged = skew_join(rows, oversized, keys, "left", nulls_match=True, measure=True)
    small = flagged.filter("_oversized IS NULL")
    large = flagged.filter("_oversized")
    return small.drop("_oversized"), large.drop("_oversized")
