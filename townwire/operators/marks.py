"""High-water marks for incremental loads: track the latest timestamp instead of every seen ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townwire.operators.joins import skew_join
from townwire.operators.keys import union_all


def with_previous_high_water_mark(
    batch: DataFrame, marks: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``mark_before``: the maximum of the key's stored marks and timestamps from earlier runs.

    ``marks`` contains the key, ``mark`` and optionally the ``run_id`` that produced each mark.
    A batch may span any number of runs.
    """
    candidate_marks = union_all(
        marks, batch.selectExpr(key, "run_id", f"{time_col} AS mark")
    )
    # Each window partition has one row per run. Marks with a null run_id sort first.
    prior_runs = (
        Window.partitionBy(key)
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_marks = (
        candidate_marks.groupBy(key, "run_id")
        .agg(F.expr("max(mark) AS mark"))
        .select(key, "run_id", F.max("mark").over(prior_runs).alias("mark_before"))
    )
    return skew_join(batch, previous_marks, [key, "run_id"])


def exceeds_high_water_mark(time_col: str) -> str:
    """Build a SQL predicate: ``time_col`` is non-null and exceeds ``mark_before``, if set."""
    return f"({time_col} IS NOT NULL AND (mark_before IS NULL OR {time_col} > mark_before))"


def apply_high_water_mark(
    batch: DataFrame, marks: DataFrame, key: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return batch rows above their high-water mark and the updated marks, which never decrease."""
    new_rows = with_previous_high_water_mark(batch, marks, key, time_col).filter(
        exceeds_high_water_mark(time_col)
    )
    candidate_marks = marks.select(key, "mark").unionByName(
        batch.selectExpr(key, f"{time_col} AS mark")
    )
    return new_rows, candidate_marks.dropna().groupBy(key).agg(
        F.expr("max(mark) AS mark")
    )
