"""Skew-tolerant row numbers and prefix sums over groups of any size.

A window function processes a whole group in one task. These operators use a global sort instead,
which splits a large group into blocks of consecutive rows. Each block is summed independently, and
only the per-block totals are combined.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName
from townwire.operators.joins import (
    Keys,
    as_list,
    broadcast_if_small,
    split_by_group_size,
)
from townwire.session import checkpoint

# Groups whose total weight is at most this use a plain window function.
BLOCK_SIZE = 50_000

POSITION = "_position"
# ``monotonically_increasing_id`` stores the partition id above its lowest 33 bits.
_PARTITION_ID = f"({POSITION} DIV {2**33})"
_OFFSET_IN_PARTITION = f"({POSITION} % {2**33})"


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, add a monotonically increasing ``POSITION`` and checkpoint.

    The range partitions serve as blocks for any ordering, and the checkpoint keeps them stable for
    all consumers. Output written from the result is sorted both within and across files.
    """
    return checkpoint(
        df.orderBy(*order_by).withColumn(POSITION, F.monotonically_increasing_id())
    )


def sorted_range_id() -> Column:
    """Return the range partition id of a ``sort_rows`` row. Ids increase with the sort order."""
    return F.expr(_PARTITION_ID)


def _with_block_id(sorted_df: DataFrame, group_by: Keys) -> DataFrame:
    block_id = F.struct(
        F.struct(*as_list(group_by)).alias("group"), F.expr(f"{_PARTITION_ID} AS part")
    )
    return sorted_df.withColumn("_block", block_id)


def _exclusive_prefix_sum(
    weight: ColumnOrName, group_by: Keys, order_by: str
) -> Column:
    window = Window.partitionBy(*as_list(group_by)).orderBy(order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    group_by: Keys,
    order_by: str,
    weight: ColumnOrName,
    output_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows of the same group.

    ``order_by`` must have no ties. ``df`` is read several times, so checkpoint it if it is costly.
    """

    def sum_in_blocks(subset: DataFrame) -> DataFrame:
        return with_prefix_sum_sorted(
            sort_rows(subset, [*as_list(group_by), order_by]),
            group_by,
            weight,
            output_col,
        )

    if not group_by:
        return sum_in_blocks(df)
    small, large = split_by_group_size(df, group_by, block_size, weight)
    summed = small.withColumn(
        output_col, _exclusive_prefix_sum(weight, group_by, order_by)
    )
    return summed if large is None else summed.unionByName(sum_in_blocks(large))


def with_prefix_sum_sorted(
    sorted_df: DataFrame, group_by: Keys, weight: ColumnOrName, output_col: str
) -> DataFrame:
    """Like ``with_prefix_sum``, for ``sort_rows`` output sorted by the group keys first."""
    with_blocks = _with_block_id(sorted_df, group_by)
    offsets = (
        with_blocks.groupBy("_block")
        .agg(F.sum(weight).alias("total"))
        .select(
            "_block",
            _exclusive_prefix_sum("total", "_block.group", "_block.part").alias(
                "_offset"
            ),
        )
    )
    return (
        with_blocks.withColumn(
            "_within", _exclusive_prefix_sum(weight, "_block", POSITION)
        )
        .join(offsets, "_block")
        .withColumn(output_col, F.expr("_offset + _within"))
        .drop("_block", "_offset", "_within", POSITION)
    )


def number_sorted(
    sorted_df: DataFrame, group_by: Keys, output_col: str, measure: bool = False
) -> DataFrame:
    """Number each group's rows from 1, given ``sort_rows`` output sorted by the group keys first.

    Without group keys, rows are numbered globally and keep their sort order. ``measure`` broadcasts
    the block offsets if they are small, avoiding a shuffle. Use it for wide rows in few groups.
    """
    if not group_by:
        return _number_globally(sorted_df, output_col)
    with_blocks = _with_block_id(sorted_df, group_by)
    offsets = (
        with_blocks.groupBy("_block")
        .agg(F.expr("count(*) AS size"), F.expr(f"min({POSITION}) AS start"))
        .withColumn(
            "earlier", _exclusive_prefix_sum("size", "_block.group", "_block.part")
        )
        .selectExpr("_block", "earlier + 1 - start AS _shift")
    )
    if measure:
        offsets = broadcast_if_small(checkpoint(offsets))
    numbered = with_blocks.join(offsets, "_block").withColumn(
        output_col, F.expr(f"{POSITION} + _shift")
    )
    return numbered.drop("_block", "_shift", POSITION)


def _number_globally(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Derive global row numbers from positions, collecting one count per partition to the driver."""
    sizes = dict(sorted_df.groupBy(F.expr(_PARTITION_ID)).count().collect())
    partition_starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    start_expr = (
        f"from_json('{list(partition_starts)}', 'array<bigint>')[int({_PARTITION_ID})]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{start_expr} + {_OFFSET_IN_PARTITION}")
    ).drop(POSITION)


def number_rows(
    df: DataFrame,
    group_by: Keys,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    measure: bool = False,
) -> DataFrame:
    """Number each group's rows from 1. ``order_by`` must have no ties (see ``number_sorted``)."""
    return number_sorted(
        sort_rows(df, [*as_list(group_by), *order_by]), group_by, output_col, measure
    )


def top_rows(
    df: DataFrame,
    group_by: Keys,
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit to each group within each task
    before the shuffle. Above that threshold, the rows are numbered in blocks.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(threshold):
        window = Window.partitionBy(*as_list(group_by)).orderBy(*order_by)
        numbered = df.withColumn(output_col, F.row_number().over(window))
    else:
        numbered = number_rows(df, group_by, order_by, output_col)
    return numbered.filter(f"{output_col} <= {limit}").withColumn(
        output_col, F.col(output_col).cast("bigint")
    )
