"""Deduplicate, merge and compare DataFrames by key.

DataFrames are unordered, so functions that keep the first row take explicit ordering columns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName
from townwire.operators.joins import Keys, as_list, prefilter_by_batch_keys, skew_join


def drop_empty_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose string key is null or empty."""
    return df.filter(f"`{key}` <> ''")


def get_distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-empty values of a key column, optionally renamed to ``alias``."""
    return (
        drop_empty_keys(df, key).selectExpr(f"`{key}` AS `{alias or key}`").distinct()
    )


def filter_unseen(
    batch: DataFrame, existing: DataFrame, key: str, existing_key: str | None = None
) -> DataFrame:
    """Return batch rows whose key is not in ``existing``, matched on ``existing_key`` if given."""
    return skew_join(
        batch, get_distinct_keys(existing, existing_key or key, key), key, "left_anti"
    )


def details_for_ids(details: DataFrame, ids: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``details`` whose keys appear in ``ids``. Unmatched IDs are ignored."""
    return skew_join(details, ids.select(*as_list(keys)).distinct(), keys, "left_semi")


def aggregate_by(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, optimized for string and struct aggregates.

    Spark uses sort-based aggregation for these types, which is fast only when the first sort column
    has high cardinality. Composite keys often start with a low-cardinality column, so a hash of
    the full key is prepended.
    """
    keys = as_list(keys)
    if len(keys) == 1:
        return df.groupBy(*keys).agg(*aggregates)
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def keep_first(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``, adding any per-key ``aggregates``.

    Null keys are treated as equal. Partial aggregation means each task shuffles one row per key,
    regardless of the number of duplicates.
    """
    keys = as_list(keys)
    columns = df.columns
    value_columns = ", ".join(f"`{name}`" for name in columns if name not in keys)
    first_row = F.min_by(F.expr(f"struct({value_columns})"), F.struct(*order_by)).alias(
        "_first"
    )
    grouped = aggregate_by(df, keys, first_row, *aggregates)
    return grouped.selectExpr(
        *(f"`{name}`" if name in keys else f"_first.`{name}`" for name in columns),
        *grouped.columns[len(keys) + 1 :],
    )


def keep_first_unseen(
    batch: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    measure: bool = False,
) -> DataFrame:
    """Return the first batch row for each key that is not in ``existing``.

    Both sides are partially aggregated to one row per key before a single shuffle, avoiding skew.
    With ``measure``, existing keys are first filtered to those in the batch if it is small (see
    ``prefilter_by_batch_keys``).
    """
    existing = existing.select(key)
    if measure:
        existing = prefilter_by_batch_keys(existing, batch, key)
    return keep_first(batch, key, order_by).join(existing.distinct(), key, "left_anti")


def union_all(*dfs: DataFrame, rank: str | None = None) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    If given, ``rank`` names an added column with the zero-based index of each row's source.
    """
    if rank:
        dfs = [df.withColumn(rank, F.lit(index)) for index, df in enumerate(dfs)]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and remove duplicate rows."""
    return union_all(*dfs).distinct()


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames with the same columns have equal rows, counting duplicates."""
    count_diff = F.expr("sum(if(_side = 0, 1, -1)) AS _balance")
    row_diffs = (
        union_all(left, right, rank="_side").groupBy(*left.columns).agg(count_diff)
    )
    return row_diffs.filter("_balance <> 0").isEmpty()


def _merge_with_priority(
    preferred: DataFrame,
    fallback: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    combined = union_all(preferred, fallback, rank="_table")
    return keep_first(combined, keys, ["_table", *order_by], *aggregates).drop("_table")


def upsert_by_key(
    archive: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Upsert into the archive, keeping the first row per non-empty key and preferring the batch."""
    return _merge_with_priority(
        drop_empty_keys(batch, key),
        drop_empty_keys(archive, key),
        key,
        order_by,
        *aggregates,
    )


def merge_insert_only(
    archive: DataFrame, batch: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Insert new keys from the batch, keeping the first row per key and preferring the archive."""
    return _merge_with_priority(archive, batch, keys, order_by)


def apply_overrides(base: DataFrame, overrides: DataFrame, keys: Keys) -> DataFrame:
    """Replace all rows for each overridden key and insert keys missing from ``base``.

    A key may have multiple rows on either side. Null keys are treated as equal.
    """
    override_keys = overrides.select(*as_list(keys)).distinct()
    return union_all(
        skew_join(base, override_keys, keys, "left_anti", nulls_match=True), overrides
    )
