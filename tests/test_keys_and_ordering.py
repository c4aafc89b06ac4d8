"""Tests for merges, row numbering and nesting, checked against plain Python results."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import table, values
from townwire.operators import joins, keys, marks, nesting, ordering

key_lists = st.lists(
    st.sampled_from([None, "", "a", "A", "a ", "b", "c"]), min_size=4, max_size=12
)


def make_keyed_df(spark, key_values: list[str | None], origin: str):
    rows = [(key, position, origin) for position, key in enumerate(key_values)]
    return table(spark, "key string, place int, origin string", rows).repartition(3)


def get_first_occurrences(key_values: list[str | None], origin: str) -> dict:
    return {key: (key_values.index(key), origin) for key in key_values}


def collect_by_key(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.key for row in rows})
    return {row.key: (row.place, row.origin) for row in rows}


@given(old=key_lists, new=key_lists)
def test_merges_select_expected_row_and_are_idempotent(spark, old, new):
    archive = make_keyed_df(spark, old, "old")
    batch = make_keyed_df(spark, new, "new")

    upserted = keys.upsert_by_key(archive, batch, "key", ["place"])
    expected = get_first_occurrences(old, "old") | get_first_occurrences(new, "new")
    assert collect_by_key(upserted) == {
        key: row for key, row in expected.items() if key
    }
    assert collect_by_key(
        keys.upsert_by_key(upserted, batch, "key", ["place"])
    ) == collect_by_key(upserted)

    inserted = keys.merge_insert_only(archive, batch, "key", ["place"])
    assert collect_by_key(inserted) == get_first_occurrences(
        new, "new"
    ) | get_first_occurrences(old, "old")


def test_key_comparisons_ignore_duplicates_and_empty_keys(spark):
    batch = make_keyed_df(spark, ["a", "b", "b", "", None], "new")
    existing = make_keyed_df(spark, ["a", "a", "c", "", None], "old")
    assert values(keys.get_distinct_keys(existing, "key"), "key") == ["a", "c"]
    assert values(keys.filter_unseen(batch, existing, "key"), "key") == [
        None,
        "",
        "b",
        "b",
    ]
    assert values(keys.details_for_ids(batch, existing, "key"), "key") == ["", "a"]


@pytest.mark.parametrize(
    ("measure", "broadcast_bytes"), [(False, 0), (True, 0), (True, 10**6)]
)
def test_keeps_first_row_per_unseen_key(spark, monkeypatch, measure, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    batch = make_keyed_df(spark, ["a", "b", "b", "A", None, None], "new")
    existing = make_keyed_df(spark, ["a", "a", "c", None], "old")
    result = keys.keep_first_unseen(batch, existing, "key", ["place"], measure)
    assert collect_by_key(result) == {
        "b": (1, "new"),
        "A": (3, "new"),
        None: (4, "new"),
    }


def test_composite_keys_remain_distinct_on_hash_collision(spark):
    rows = [("x", None, 2), (None, "x", 3), ("x", None, 1), (None, None, 4)]
    deduped = keys.keep_first(
        table(spark, "a string, b string, n int", rows), ["a", "b"], ["n"]
    )
    assert values(deduped, *deduped.columns) == [
        (None, None, 4),
        (None, "x", 3),
        ("x", None, 1),
    ]


def test_overrides_replace_all_rows_with_matching_key(spark):
    base = make_keyed_df(spark, ["a", "a", "b", None], "old")
    merged = keys.apply_overrides(
        base, make_keyed_df(spark, ["a", "c", None], "new"), "key"
    )
    assert values(merged, "key", "origin") == [
        (None, "new"),
        ("a", "new"),
        ("b", "old"),
        ("c", "new"),
    ]


def test_unions_match_columns_by_name(spark):
    left = table(spark, "a int, b int", [(1, 2)] * 2)
    right = table(spark, "c int, a int", [(3, 4)])
    combined = keys.union_all(left, right, rank="n")
    assert values(combined, "n", "a", "b", "c") == [(0, 1, 2, None)] * 2 + [
        (1, 4, None, 3)
    ]
    assert keys.union_distinct(left, right, left).count() == 2


@pytest.fixture(scope="module")
def weighted_rows():
    """Return skewed (group, sparse sort key, weight) rows, with about half in one group."""
    rng = random.Random(5)
    sort_keys = sorted(rng.sample(range(-(10**15), 10**17), 300) + list(range(100)))
    return [
        (rng.choice(["hot"] * 3 + ["a", "b", None]), n, rng.randrange(4))
        for n in sort_keys
    ]


@pytest.mark.parametrize("block_size", [10, 200, 10**6])
def test_prefix_sum_is_independent_of_block_size(
    spark, weighted_rows, settings, block_size
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, running_totals = [], Counter()
    for group, sort_key, weight in weighted_rows:
        expected.append((sort_key, running_totals[group]))
        running_totals[group] += weight
    df = table(
        spark, "name string, place bigint, weight int", weighted_rows
    ).repartition(5)
    result = ordering.with_prefix_sum(
        df, "name", "place", "weight", "total", block_size
    )
    assert values(result, "place", "total") == expected


def test_row_numbers_are_consecutive_across_partitions(spark, weighted_rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, group_counts = {}, Counter()
    for group, sort_key, _ in reversed(weighted_rows):
        group_counts[group] += 1
        expected[sort_key] = group_counts[group]
    df = table(
        spark, "name string, place bigint, weight int", weighted_rows
    ).repartition(5)

    grouped = ordering.number_rows(df, "name", [F.desc("place")], "n")
    assert dict(values(grouped, "place", "n")) == expected
    ungrouped = ordering.number_rows(df, (), ["place"], "n")
    assert [row.n for row in ungrouped.collect()] == list(
        range(1, len(weighted_rows) + 1)
    )

    for threshold in ("1000", "2"):
        settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
        top = ordering.top_rows(df, "name", [F.desc("place")], 3, "n")
        assert dict(values(top, "place", "n")) == {
            key: n for key, n in expected.items() if n <= 3
        }


@pytest.mark.parametrize(
    "max_gathered, posts_repeat", [(3, True), (3, False), (100, True)]
)
def test_post_is_one_record_regardless_of_comment_count(
    spark, max_gathered, posts_repeat
):
    counts = {"none": 0, "full": 3, "long": 7, "orphan": 2}
    comments = [
        (post, n, f"{post}{n}") for post in counts for n in range(1, counts[post] + 1)
    ]
    posts = nesting.nest_comments(
        table(spark, "post string", [("none",), ("full",), ("long",), (None,)]),
        table(
            spark, "post string, comment_no bigint, comment string", comments
        ).repartition(4),
        "post",
        ["comment_no"],
        max_gathered=max_gathered,
        posts_repeat=posts_repeat,
    )
    assert values(posts.nested(), "post", "n_comments", "comments") == [
        (None, 0, []),
        ("full", 3, ["full1", "full2", "full3"]),
        ("long", 7, [f"long{n}" for n in range(1, 8)]),
        ("none", 0, []),
    ]
    assert max(values(posts.records, "size(comments)")) <= max_gathered
    flattened = posts.union(posts).comment_rows().filter("comment_no > 0")
    assert values(flattened, "post", "comment_no", "comment") == sorted(
        comments[:-2] * 2
    )


def test_high_water_marks_are_exclusive_and_never_decrease(spark):
    events = [
        ("a", 1, 99.0),
        ("a", 1, 100.0),
        ("a", 1, 102.0),
        ("a", 1, 101.0),
        ("a", 2, 101.5),
    ]
    events += [("b", 1, 90.0), ("c", 1, None), ("c", 2, 5.0)]
    new_events, updated_marks = marks.apply_high_water_mark(
        table(spark, "key string, run_id bigint, time double", events),
        table(
            spark,
            "key string, mark double",
            [("a", 100), ("a", 1), ("b", 100), ("c", None)],
        ),
        "key",
        "time",
    )
    assert values(new_events, "key", "time") == [("a", 101), ("a", 102), ("c", 5)]
    assert values(updated_marks, "key", "mark") == [("a", 102), ("b", 100), ("c", 5)]
