"""Find all name pairs within edit distance 2, avoiding all-pairs comparison in large groups.

Two such names become equal after deleting at most two characters from each (symmetric delete).
Each name is indexed by the hashes of its deletion variants, and only names that share a hash are
compared. A name's index entries are bounded by its length, however many other names resemble it.

A street name still produces about two hundred entries, so small groups skip the index. Each small
group goes to a single task, which compares its names pairwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townwire.operators.joins import split_by_group_size
from townwire.session import checkpoint

MAX_EDITS = 2
# Equal-length suffixes of similar names also share a variant, so indexing only the suffix of a very
# long name loses no pairs. This bounds its index entries; full names are still compared.
FILED_CHARACTERS = 64
# All-pairs comparison is quadratic in a group's total characters. Up to this limit, about a
# thousand street names, it is cheaper than generating and sorting the variants.
MAX_PAIRED_CHARACTERS = 20_000


def deletion_variants(names: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each name's ``id`` with every deletion ``variant``, hashed with the group keys."""
    # Delete two positions, where 0 means no deletion. In a run of identical characters, deleting
    # any position gives the same variant as deleting the first.
    starts_run = "({0} <= 1 OR substr(filed, {0} - 1, 1) <> substr(filed, {0}, 1))"
    without_second = "if(second = 0, filed, overlay(filed, '', second, 1)) AS shorter"
    variant = "if(first = 0, shorter, overlay(shorter, '', first, 1))"
    return (
        names.selectExpr("id", *group_by, f"right(name, {FILED_CHARACTERS}) AS filed")
        .selectExpr("*", "explode(sequence(0, length(filed))) AS second")
        .selectExpr("*", without_second, f"{starts_run.format('second')} AS starts_run")
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) AS first")
        .filter(f"{starts_run.format('first')} AND (starts_run OR first = second - 1)")
        .selectExpr("id", f"xxhash64({', '.join([*group_by, variant])}) AS variant")
    )


def _all_pairs(
    names: DataFrame, group_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Pair each distinct ``name`` with every greater ``other`` of similar length in its group."""
    distinct_names = names.repartition(num_partitions, *group_by).distinct()
    other_names = distinct_names.selectExpr(
        *group_by, "name AS other", "length(name) AS other_length"
    )
    return (
        distinct_names.withColumn("own_length", F.length("name"))
        # A sort-merge join reuses one shuffle for both sides and buffers only one group at a time.
        .join(other_names.hint("merge"), list(group_by))
        .filter(f"name < other AND abs(own_length - other_length) <= {MAX_EDITS}")
        .select(*group_by, "name", "other")
    )


def _pairs_sharing_a_variant(
    names: DataFrame, group_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the distinct pairs of ``name`` and ``other`` that share a deletion variant."""
    distinct_names = names.distinct().repartition(num_partitions, *group_by, "name")
    with_ids = checkpoint(
        distinct_names.selectExpr("*", "monotonically_increasing_id() AS id")
    )
    # Use a window because a self-join would generate, shuffle and sort all variants twice.
    candidate_ids = F.collect_list("id").over(Window.partitionBy("variant"))
    return (
        deletion_variants(with_ids, group_by)
        .withColumn("sharing", candidate_ids)
        .selectExpr("id", "explode(sharing) AS other_id")
        .filter("id < other_id")
        .distinct()
        .join(with_ids, "id")
        .join(with_ids.toDF(*group_by, "other", "other_id"), ["other_id", *group_by])
        .select(*group_by, "name", "other")
    )


def find_similar_names(names: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Find all pairs of distinct ``name`` values at edit distance 1 or 2 within each group.

    Returns the group columns, ``name_a`` (the one that sorts first), ``name_b`` and ``distance``.
    """
    # The data is small but CPU-intensive, so set a partition count that AQE will not coalesce.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.select(*group_by, "name").dropna()
    if group_by:
        names = checkpoint(names)
        small, large = split_by_group_size(
            names, group_by, MAX_PAIRED_CHARACTERS, F.length("name")
        )
        candidates = _all_pairs(small, group_by, num_partitions)
        if large is not None:
            candidates = candidates.union(
                _pairs_sharing_a_variant(large, group_by, num_partitions)
            )
    else:
        candidates = _pairs_sharing_a_variant(names, group_by, num_partitions)
    return candidates.selectExpr(
        *group_by,
        "least(name, other) AS name_a",
        "greatest(name, other) AS name_b",
        f"levenshtein(name, other, {MAX_EDITS}) AS distance",
    ).filter("distance > 0")
