"""Tests for upserting individual posts into an archive. All posts are synthetic."""

import json
import random
from pathlib import Path

from tests.support import list_data_files, read_json_records, table, values
from townwire.operators.nesting import Posts
from townwire.plans.upserts import UpsertedArchive
from townwire.schemas import POST
from townwire.sources.files import read_json_snapshot
from townwire.sources.store import Store


def posts(spark, run_id: int | None, titles: list, **fields: object):
    records = (
        dict(record_no=n, title=title, run_id=run_id, **fields)
        for n, title in enumerate(titles)
    )
    return table(spark, POST, records)


def test_upsert_keeps_one_record_per_key_and_rewrites_only_affected_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    titles = [None, *map(str, range(60))]
    store = Store(spark, tmp_path)
    archive_path = tmp_path / "archive"
    archive = UpsertedArchive(
        store, posts(spark, None, titles[:40] * 2), ["title", "author"]
    )
    expected = dict.fromkeys(titles[:40])
    n_untouched = 0
    batches = [["1"], [None], ["59"], *(rng.sample(titles, 3) for _ in range(4))]
    for run_id, batch in enumerate(batches):
        titles_by_file = {
            path: {json.loads(line)["title"] for line in path.open()}
            for path in list_data_files(spark, archive_path)
        }
        store.commit(*archive.upsert(Posts(posts(spark, run_id, batch)))[1])
        expected |= dict.fromkeys(batch, run_id)

        actual = [
            (record["title"], record["run_id"])
            for record in read_json_records(spark, archive_path)
        ]
        assert len(actual) == len(expected) and dict(actual) == expected
        untouched = {
            path
            for path, file_titles in titles_by_file.items()
            if file_titles.isdisjoint(batch)
        }
        assert titles_by_file.keys() & list_data_files(spark, archive_path) == untouched
        n_untouched += len(untouched)
    assert n_untouched > 20

    snapshot_df = read_json_snapshot(spark, archive_path, POST)
    for df in (archive.entries(), archive.posts().records, snapshot_df):
        assert sorted(values(df, "title", "run_id"), key=str) == sorted(actual, key=str)
    assert all(path.endswith(".parquet") for path in archive.entries().inputFiles())
    stale_paths = [
        Path(path) for path in store.superseded_paths() if f"{archive_path}/" in path
    ]
    stale_files = {
        file
        for path in stale_paths
        for file in (path.glob("part-*") if path.is_dir() else [path])
    }
    assert stale_files == set(archive_path.rglob("part-*")) - set(
        list_data_files(spark, archive_path)
    )


def test_multi_file_parts_are_replaced_as_a_unit(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "2"})
    store = Store(spark, tmp_path)
    archive = UpsertedArchive(store, posts(spark, None, list("abcdefg")), "title")
    for run_id, title in enumerate("aeg"):
        store.commit(*archive.upsert(Posts(posts(spark, run_id, [title])))[1])
    stored_titles = sorted(
        record["title"] for record in read_json_records(spark, tmp_path / "archive")
    )
    assert stored_titles == values(archive.entries(), "title") == list("abcdefg")


def test_upsert_applies_same_or_later_run_and_ignores_earlier_run(spark, tmp_path):
    store = Store(spark, tmp_path)
    archive = UpsertedArchive(store, posts(spark, None, []), "title")
    for run_id, text, expected_text in [
        (2, "a", "a"),
        (1, "b", "a"),
        (2, "c", "c"),
        (3, "d", "d"),
    ]:
        upserted, changes = archive.upsert(
            Posts(posts(spark, run_id, ["t"], text=text, fetch_id=run_id))
        )
        store.commit(*changes)
        assert upserted.records.count() == (text == expected_text)
        assert [
            record["text"] for record in read_json_records(spark, tmp_path / "archive")
        ] == [expected_text]
