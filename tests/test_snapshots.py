"""Tests for replacing snapshots by municipality. All towns and posts are synthetic."""

import json
import random

import pytest

from tests.support import (
    read_csv_rows,
    list_data_files,
    read_json_records,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire.operators.nesting import Posts, nest_comments
from townwire.plans import accounts
from townwire.plans.ingest import ARCHIVE, ingest_counts
from townwire.schemas import COMMENT, POST, to_struct_ddl
from townwire.sources.post_tables import IndexedPosts, replace_posts
from townwire.sources.store import Store

TOWNS = ["Alvor", "Sé", "Luz", "it's"]


def make_listings_df(
    spark, endpoint: str, run_id: int, ids_by_town: dict[str, list[str]]
):
    pages = (
        page(
            10 * run_id + n,
            endpoint,
            {"data": [{"id": post_id} for post_id in ids]},
            municipality=town,
        )
        for n, (town, ids) in enumerate(ids_by_town.items())
    )
    return make_landed_pages_df(
        spark, *(listing | {"run_id": run_id} for listing in pages)
    )


def written(spark, output) -> list[tuple[str, str]]:
    records = read_json_records(spark, output / "archive")
    return sorted((record["municipality"], record["platform_id"]) for record in records)


@pytest.mark.parametrize(
    "ingest, endpoint",
    [
        (accounts.ingest_instagram, "instagram media"),
        (accounts.ingest_facebook, "facebook posts"),
    ],
)
def test_only_files_containing_replaced_towns_are_rewritten(
    spark, tmp_path, ingest, endpoint
):
    rng, snapshots, n_untouched = random.Random(2), {}, 0
    for run_id, towns in enumerate(
        [TOWNS[:3], TOWNS[:1], TOWNS[:1], TOWNS[2:]], start=1
    ):
        towns_by_file = {
            path: {json.loads(line)["municipality"] for line in path.open()}
            for path in list_data_files(spark, tmp_path / "archive")
        }
        n_before = sum(map(len, snapshots.values()))
        new_snapshots = {
            town: rng.choices("abcd", k=rng.randint(1, 5)) for town in towns
        }
        result = ingest(
            make_listings_df(spark, endpoint, run_id, new_snapshots), tmp_path
        )
        snapshots |= new_snapshots

        expected = sorted(
            (town, post_id) for town, ids in snapshots.items() for post_id in ids
        )
        assert written(spark, tmp_path) == expected
        n_added = sum(map(len, new_snapshots.values()))
        assert tuple(ingest_counts(result).first()) == (
            n_before,
            n_added,
            len(expected),
        )
        untouched = {
            path
            for path, file_towns in towns_by_file.items()
            if file_towns and file_towns.isdisjoint(towns)
        }
        assert (
            towns_by_file.keys() & list_data_files(spark, tmp_path / "archive")
            == untouched
        )
        n_untouched += len(untouched)
    assert n_untouched >= 2
    if ingest is accounts.ingest_facebook:
        exported_ids = [row[0] for row in read_csv_rows(spark, tmp_path / "export")]
        assert sorted(exported_ids) == sorted(post_id for _, post_id in expected)


def test_fully_replaced_files_are_not_read(spark, tmp_path):
    accounts.ingest_threads(
        make_listings_df(spark, "threads posts", 1, {"Sé": ["a", "b"]}), tmp_path
    )
    for path in list_data_files(spark, tmp_path / "archive"):
        # Corrupt the file so that any read fails checksum validation.
        path.write_bytes(bytes(path.stat().st_size))
    accounts.ingest_threads(
        make_listings_df(spark, "threads posts", 2, {"Sé": ["c"]}), tmp_path
    )
    assert written(spark, tmp_path) == [("Sé", "c")]


def test_table_is_reindexed_after_full_overwrite(spark, tmp_path):
    accounts.ingest_threads(
        make_listings_df(spark, "threads posts", 9, {"Sé": ["gone"]}), tmp_path
    )
    post_rows = [
        dict(municipality=town, platform_id=post_id)
        for town in TOWNS[:2]
        for post_id in "ab"
    ]
    replies = [("a", n, {"likes": n}) for n in range(3)]
    posts = nest_comments(
        table(spark, POST, post_rows).drop("comments"),
        table(
            spark,
            f"platform_id string, n int, comment {to_struct_ddl(COMMENT)}",
            replies,
        ),
        "platform_id",
        ["n"],
        max_gathered=2,
    )
    store = Store(spark, tmp_path)
    store.commit(*replace_posts(store, ARCHIVE, posts))

    for run_id in (1, 2):
        pages_df = make_listings_df(
            spark, "threads posts", run_id, {"Sé": [f"new {run_id}"]}
        )
        archive = accounts.ingest_threads(pages_df, tmp_path).archive
        assert written(spark, tmp_path) == [
            ("Alvor", "a"),
            ("Alvor", "b"),
            ("Sé", f"new {run_id}"),
        ]
        assert values(archive.nested(), "comments.likes") == [[], [], [0, 1, 2]]
    index_df = IndexedPosts(Store(spark, tmp_path), ARCHIVE, "municipality").entries()
    assert values(index_df, "municipality", "n_comments") == [
        ("Alvor", 0),
        ("Alvor", 3),
        ("Sé", 0),
    ]


def test_posts_with_null_municipality_form_separate_group(spark, tmp_path):
    def make_posts(*towns: str | None) -> Posts:
        return Posts(table(spark, POST, [{"municipality": town} for town in towns]))

    store = Store(spark, tmp_path)
    snapshots = IndexedPosts(store, ARCHIVE, "municipality")
    store.commit(*snapshots.exchange(None, make_posts(None, "Sé", None)))
    store.commit(
        *snapshots.exchange_groups(make_posts(None).records, make_posts("Luz"))
    )
    towns = sorted(
        record["municipality"]
        for record in read_json_records(spark, tmp_path / "archive")
    )
    assert towns == values(snapshots.entries(), "municipality") == ["Luz", "Sé"]
