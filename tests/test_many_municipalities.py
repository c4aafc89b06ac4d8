"""Tests for exporting files for many municipalities. All posts and places are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Row

from tests.support import table, values
from townwire.operators.nesting import Posts
from townwire.plans import handover
from townwire.schemas import INPUT_TABLES, POST, POST_ARCHIVE
from townwire.sources import text_files
from townwire.sources.collectors import (
    SNAPSHOT_FILES,
    SNAPSHOT_FILE_SPECS,
    read_collector_folders,
)
from townwire.sources.paths import HadoopFileSystem

TOWNS = [f"São João {number}" for number in range(40)]


@pytest.fixture
def renamed_by_driver(monkeypatch):
    """Record the destination path of each file that the Spark driver renames individually."""
    paths = []
    put_in_place = HadoopFileSystem.put_in_place

    def record_rename(fs: HadoopFileSystem, staged_path: str, path: str) -> None:
        paths.append(path)
        put_in_place(fs, staged_path, path)

    monkeypatch.setattr(HadoopFileSystem, "put_in_place", record_rename)
    return paths


def test_listing_and_reading_small_files_uses_few_tasks(spark, tmp_path):
    for number in range(3000):
        (tmp_path / str(number)).mkdir()
        (tmp_path / str(number) / "threads_posts.json").write_text(str(number))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        contents = values(
            read_collector_folders(spark, tmp_path, SNAPSHOT_FILES), "content"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(int, contents)) == list(range(3000))
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= max(64, 4 * sc.defaultParallelism)


def test_executor_writes_match_and_overwrite_hadoop_output(spark, mounted, tmp_path):
    def write_and_read(output_dir: object, last_text: str) -> bytes:
        rows = [
            ("a b/ç%20.txt", pos, text)
            for pos, text in enumerate(["é\r\0", None, "", last_text])
        ]
        fragments_df = table(spark, "path string, place int, text string", rows[::-1])
        written_df = text_files.write_text_files(
            fragments_df, output_dir, ["place"], "|"
        )
        assert values(written_df, "path") == ["a b/ç%20.txt"]
        return (tmp_path / "a b/ç%20.txt").read_bytes()

    assert (
        write_and_read(mounted, "old")
        == write_and_read(tmp_path.as_uri(), "old")
        == "é\r\0|||old|".encode()
    )
    assert write_and_read(tmp_path, "new") == HadoopFileSystem(
        spark, mounted
    ).read_bytes(f"{mounted}/a b/ç%20.txt")
    assert [path.name for path in tmp_path.iterdir()] == ["a b"]


def test_file_commit_is_idempotent_but_raises_on_lost_staged_file(tmp_path):
    (tmp_path / "draft").write_text("[]")
    for _ in range(2):
        text_files._commit_staged_file(
            tmp_path, Row(path="a/b", draft=f"{tmp_path}/draft", size=2)
        )
    assert (tmp_path / "a/b").read_text() == "[]"
    with pytest.raises(FileNotFoundError):
        text_files._commit_staged_file(
            tmp_path, Row(path="a/b", draft=f"{tmp_path}/lost", size=9)
        )


def test_staged_files_span_arrow_batches_and_share_one_manifest(tmp_path):
    batch = pa.record_batch(
        {"path": list("abbbbc"), "text": [b"1", b"2", b"", b"3", b"45", b"6"]}
    )
    (manifest,) = text_files._write_staged_files(
        tmp_path, iter([batch[:2], batch[2:4], batch[4:]])
    )
    actual = [
        (row["path"], Path(row["draft"]).read_bytes(), row["size"])
        for row in manifest.to_pylist()
    ]
    assert actual == [("a", b"1", 1), ("b", b"2345", 4), ("c", b"6", 1)]


def test_exported_archives_are_renamed_on_executors(spark, tmp_path, renamed_by_driver):
    posts = (
        dict(record_no=-n, municipality=town, dataset="bluesky", text=str(n))
        for n, town in enumerate(TOWNS * 2)
    )
    handover.export_collector_archives(table(spark, POST_ARCHIVE, posts), tmp_path)
    for n, town in enumerate(TOWNS):
        records = json.loads((tmp_path / town / "bluesky_posts.json").read_bytes())
        assert [int(record["text"]) for record in records] == [n + len(TOWNS), n]
    assert renamed_by_driver == []


def test_exported_and_truncated_tables_are_renamed_on_executors(
    spark, tmp_path, renamed_by_driver
):
    for towns in (TOWNS, TOWNS[:10]):
        rows = {
            "stored_streets": [
                dict(line_no=1, municipality=name, street=name) for name in towns
            ]
        }
        stored_dfs = (
            table(spark, INPUT_TABLES[name], rows.get(name, []))
            for name in handover.STORED_TABLES
        )
        handover.export_collector_tables(*stored_dfs, tmp_path)
        for town in TOWNS:
            lines = (tmp_path / town / "streets.csv").read_text("utf-8").splitlines()
            assert lines == ["﻿Nome da rua;Freguesia", *[f"{town};"] * (town in towns)]
    assert renamed_by_driver == []


def test_exported_snapshots_are_renamed_on_executors(
    spark, tmp_path, renamed_by_driver
):
    snapshot_keys = [
        (town, source) for town in TOWNS for source in ("instagram", "threads")
    ]
    posts = (
        dict(record_no=1, municipality=town, dataset=dataset, text=town)
        for town, dataset in snapshot_keys
    )
    handover.export_account_snapshots(table(spark, POST, posts), tmp_path)
    for town, source in snapshot_keys:
        (record,) = json.loads((tmp_path / town / f"{source}_posts.json").read_bytes())
        assert record["text"] == town
    assert renamed_by_driver == []


def make_snapshots(spark, n_towns: int):
    """Build three posts per town and source, with `record_no` in reverse text order."""
    posts = (
        dict(record_no=-n, municipality=f"São João {town}", dataset=source, text=str(n))
        for n in range(3)
        for town in range(n_towns)
        for source in ("instagram", "threads")
    )
    return table(spark, POST, posts)


def test_snapshot_export_to_mounted_filesystem_makes_few_py4j_calls_per_file(
    spark, mounted, tmp_path, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_command(command: str, *args, **kwargs):
        # Ignore object-release commands, whose timing depends on Python garbage collection.
        if not command.startswith("m\nd\n"):
            calls.append(command)
        return original_send(command, *args, **kwargs)

    def count_export_calls(n_towns: int) -> int:
        snapshots_df = make_snapshots(spark, n_towns)
        n_before = len(calls)
        handover.export_account_snapshots(snapshots_df, f"{mounted}/{n_towns}")
        return len(calls) - n_before

    monkeypatch.setattr(client, "send_command", record_command)
    small_export_calls = count_export_calls(20)
    large_export_calls = count_export_calls(120)
    assert (large_export_calls - small_export_calls) / 200 < 6
    files = list((tmp_path / "120").glob("*/*_posts.json"))
    assert len(files) == 240
    for file in files:
        assert [record["text"] for record in json.loads(file.read_bytes())] == [
            "2",
            "1",
            "0",
        ]


def test_small_snapshots_on_mounted_filesystem_are_written_in_parallel(
    spark, mounted, renamed_by_driver, monkeypatch
):
    dirs_by_task = {}
    put_in_place = HadoopFileSystem.put_in_place

    def record_task_dir(fs: HadoopFileSystem, staged_path: str, path: str) -> None:
        *_, task_dir, _, filename = staged_path.split("/")
        dirs_by_task.setdefault(filename.split("-")[1], set()).add(task_dir)
        put_in_place(fs, staged_path, path)

    monkeypatch.setattr(HadoopFileSystem, "put_in_place", record_task_dir)
    handover.export_account_snapshots(make_snapshots(spark, 60), mounted)
    assert len(set(renamed_by_driver)) == len(renamed_by_driver) == 120
    assert len(dirs_by_task) >= 8
    assert all(len(dirs) == 1 for dirs in dirs_by_task.values())
    assert len(set.union(*dirs_by_task.values())) == len(dirs_by_task)


def test_hadoop_writer_handles_special_characters_in_paths_and_empty_input(
    spark, mounted, tmp_path
):
    names = ["a=b/c+d", "path=x/part-1", "_e/.f", "g[1]/{h}*", "i\nj/%2F"]
    for paths in ([], names):
        fragments_df = table(
            spark, "path string, text string", [(path, path) for path in paths]
        )
        written_df = text_files.write_text_files(
            fragments_df, f"{mounted}/out [1]", (), "|"
        )
        assert values(written_df, "path") == sorted(paths)
    assert [(tmp_path / "out [1]" / name).read_text() for name in names] == [
        f"{name}|" for name in names
    ]


def test_posts_are_serialized_once_and_only_for_known_datasets(spark, tmp_path):
    posts = (
        dict(dataset=dataset, comments=[{"text": "olá"}])
        for dataset in ("threads", "news", None)
    )
    table(spark, POST, posts).write.parquet(posts_path := str(tmp_path / "posts"))
    stored_posts = Posts(spark.read.parquet(posts_path))
    serialized_df = handover.serialize_posts_and_comments(
        stored_posts, SNAPSHOT_FILE_SPECS, "dataset"
    )
    assert values(serialized_df, "dataset", "comment_no") == [
        ("threads", 0),
        ("threads", 1),
    ]
    plan = serialized_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [node for node in plan if "Filter" in node and "json" in node.lower()]
