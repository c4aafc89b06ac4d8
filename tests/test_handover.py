"""Tests for exporting collector files and importing collector snapshots.

All posts, accounts and files built by these tests are synthetic, including the malformed ones.
"""

import csv
import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_file_mtimes,
    read_json_records,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire import cli
from townwire.plans import accounts, handover, takeover
from townwire.schemas import INPUT_TABLES, POST_ARCHIVE
from townwire.sources.collectors import WATERMARK_FILE, SEEN_IDS_FILE, FILE_SPECS
from townwire.sources.store import Store
from townwire.sources.tables import read_table, read_tables


def contents(output: Path) -> dict[str, object]:
    """Parse the exported files with the standard library and key them by relative path."""
    csv.field_size_limit(10**8)
    parsed_files = {}
    for path in output.glob("[!_]*/*"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.reader(
                file, delimiter=";" if "streets" in path.name else ",", strict=True
            )
            relative_path = str(path.relative_to(output))
            parsed_files[relative_path] = (
                json.load(file) if path.suffix == ".json" else list(reader)
            )
    return parsed_files


def export_tables(spark, output: Path, **rows_by_table: list) -> None:
    stored_dfs = (
        table(spark, INPUT_TABLES[name], rows_by_table.get(name, []))
        for name in handover.STORED_TABLES
    )
    handover.export_collector_tables(*stored_dfs, output)


def reference_tables(input_dir: str) -> dict[str, object]:
    def read_sorted_rows(table_name: str) -> list[dict]:
        arrow_table = pq.read_table(f"{input_dir}/{table_name}.parquet")
        return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()

    def append_csv_row(town: str, file_name: str, row: dict) -> None:
        columns = FILE_SPECS[file_name].names()
        csv_row = [
            "" if row[column] is None else str(row[column]) for column in columns
        ]
        files.setdefault(f"{town}/{file_name}", [columns]).append(csv_row)

    files, towns_by_video = {}, defaultdict(set)
    for video in read_sorted_rows("stored_videos"):
        append_csv_row(video["municipality"], "youtube_videos.csv", video)
        towns_by_video[video["video_id"]].add(video["municipality"])
    for comment in (
        row for row in read_sorted_rows("stored_comments") if row["video_id"]
    ):
        for town in towns_by_video[comment["video_id"]]:
            append_csv_row(town, "youtube_comments.csv", comment)
    for record in (
        row for row in read_sorted_rows("post_archive") if row["dataset"] == "news"
    ):
        append_csv_row(
            record["municipality"],
            "news_posts.csv",
            record | {"metrics": {}, "comments": []},
        )
    streets = read_sorted_rows("stored_streets")
    distinct_streets = {
        (row["municipality"], row["parish"] or "", row["street"]) for row in streets
    }
    for town, parish, street in sorted(distinct_streets):
        header = ["\ufeffNome da rua", "Freguesia"]
        files.setdefault(f"{town}/streets.csv", [header]).append([street, parish])
    for source, town, seen_id, watermark in (
        row.values() for row in read_sorted_rows("ingest_state")
    ):
        seen_ids_path = f"{town}/{SEEN_IDS_FILE}"
        watermark_path = f"{town}/{WATERMARK_FILE}"
        if source == "bluesky" and seen_id is not None:
            files[seen_ids_path] = sorted({*files.get(seen_ids_path, []), seen_id})
        if source == "reddit" and watermark is not None:
            files[watermark_path] = {
                "ultimo_post": max([watermark, *files.get(watermark_path, {}).values()])
            }
    return files


@pytest.mark.parametrize("tables", ["given", "damaged", "empty"])
def test_exported_tables_match_reference_implementation(
    spark, folders, tables, tmp_path
):
    stored_dfs = read_tables(spark, folders[tables], *handover.STORED_TABLES)
    handover.export_collector_tables(*stored_dfs, tmp_path)
    assert contents(tmp_path) == reference_tables(folders[tables])


def test_edge_case_values_round_trip_through_export_and_import(spark, tmp_path):
    edge_cases = [
        " a,b;c ",
        '"',
        "a\r",
        "\r\n",
        "a\nb",
        "x\\",
        "ação e\u0301 😀",
        "\ufeff",
        "a,",
    ]
    export_tables(
        spark,
        tmp_path / "files",
        stored_videos=[
            (-n, "Sé", "v", None, text) for n, text in enumerate(edge_cases)
        ],
        stored_comments=[
            (n, "v", *[None] * 5, text) for n, text in enumerate(edge_cases)
        ],
        stored_streets=[(0, "Sé", text, text) for text in edge_cases],
        ingest_state=[
            *(("bluesky", "Sé", text) for text in edge_cases),
            ("reddit", "Sé", None, 17.25e8),
        ],
    )
    takeover.take_over(spark, tmp_path / "files", tmp_path / "tables")

    def read_imported(table_name: str, *columns: str) -> list:
        return values(read_table(spark, tmp_path / "tables", table_name), *columns)

    assert [
        text for _, text in read_imported("stored_videos", "line_no", "title")
    ] == edge_cases[::-1]
    assert [
        text
        for _, text in read_imported("stored_comments", "line_no", "published_date")
    ] == edge_cases
    assert read_imported("stored_streets", "street", "parish") == [
        (text, text) for text in sorted(edge_cases)
    ]
    watermark_row, *seen_id_rows = read_imported("ingest_state", "seen_id", "mark")
    assert (watermark_row, seen_id_rows) == (
        (None, 17.25e8),
        [(text, None) for text in sorted(edge_cases)],
    )


def test_reexport_overwrites_only_previously_exported_files(spark, tmp_path):
    state = [
        ("bluesky", "Sé", "a"),
        ("reddit", "Sé", None, 1.0),
        ("bluesky", "Alvor", "a"),
    ]
    export_tables(
        spark, tmp_path, ingest_state=state, stored_streets=[(1, "Sé", "Adro")]
    )
    (tmp_path / "Alvor" / WATERMARK_FILE).write_text('{"ultimo_post": 5}')
    export_tables(
        spark,
        tmp_path,
        ingest_state=[("bluesky", "Alvor", seen_id) for seen_id in "cbc"],
    )
    assert contents(tmp_path) == {
        f"Alvor/{SEEN_IDS_FILE}": ["b", "c"],
        f"Alvor/{WATERMARK_FILE}": {"ultimo_post": 5},
        f"Sé/{SEEN_IDS_FILE}": [],
        f"Sé/{WATERMARK_FILE}": {},
        "Sé/streets.csv": [["\ufeffNome da rua", "Freguesia"]],
    }


def test_failed_export_preserves_existing_files(spark, tmp_path):
    records = [
        dict(record_no=n, dataset="news", municipality=town)
        for n, town in enumerate("AB")
    ]
    archive_df = table(spark, POST_ARCHIVE, records).repartition(2)
    handover.export_collector_archives(archive_df, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    failing_expr = "if(record_no = 1, raise_error('disk full'), 'new') AS text"
    with pytest.raises(Exception, match="disk full"):
        handover.export_collector_archives(
            archive_df.selectExpr("* EXCEPT (text)", failing_expr), tmp_path
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_clean_reddit_export_deduplicates_without_modifying_raw_archive(
    spark, tmp_path
):
    post_keys = [
        ("Alvor", "t", None),
        ("Alvor", "t", ""),
        ("Alvor", "t", None),
        ("Sé", "t", None),
        ("Alvor", "T", None),
    ]
    records = [
        dict(
            record_no=n,
            dataset="reddit",
            platform_id=str(n),
            municipality=town,
            title=title,
        )
        | dict(url=url, comments=[None, {"text": "é", "likes": n}])
        for n, (town, title, url) in enumerate(post_keys)
    ]
    history_df = table(
        spark, POST_ARCHIVE, [*records[::-1], records[3] | {"dataset": "bluesky"}]
    )
    handover.export_collector_archives(
        history_df.filter("dataset = 'reddit'"), tmp_path
    )
    raw_mtimes = get_file_mtimes(tmp_path / "Alvor")
    clean_df = handover.export_clean_reddit_archive(history_df, tmp_path)
    first_export = contents(tmp_path)
    handover.export_clean_reddit_archive(clean_df, tmp_path)

    assert (
        contents(tmp_path) == first_export
        and raw_mtimes.items() < get_file_mtimes(tmp_path / "Alvor").items()
    )
    assert {
        name: "".join(post["platform_id"] for post in posts)
        for name, posts in first_export.items()
    } == {
        "Alvor/reddit_posts.json": "0124",
        "Alvor/reddit_posts_clean.json": "014",
        "Sé/reddit_posts.json": "3",
        "Sé/reddit_posts_clean.json": "3",
    }
    assert (
        first_export["Sé/reddit_posts_clean.json"]
        == first_export["Sé/reddit_posts.json"]
    )


def test_snapshots_round_trip_through_import_ingest_and_export(spark, tmp_path):
    reply = dict(reply_id="r", author="", text="olá", created_at=None, url="u", likes=2)
    metrics = {"likes": 1, "replies": 2, "reposts": None, "quotes": 4}
    thread = dict.fromkeys(("author", "url", "text", "created_at", "media_type"))
    thread |= {
        "source": "threads",
        "platform_id": "t",
        "metrics": metrics,
        "replies": [reply] * 2,
    }
    input_files = {
        "Alvor/threads_posts.json": json.dumps([thread, 7, thread]),
        "Alvor/instagram_posts.json": '[{"platform_id": "cut off"}',
        "Sé/raw/instagram_posts.json": '[{"platform_id": "i", "comments": [{"comment_id": 5}]}]',
        "Vila/instagram_posts.json": '[{"platform_id": "j"}]',
        "Vila/bluesky_posts.json": '[{"platform_id": "no snapshot"}]',
    }
    root = tmp_path / "collectors"
    output = tmp_path / "out"
    for name, text in input_files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    mtimes_before = get_file_mtimes(root)
    command = ["take-over-snapshots", str(root), str(output)]

    def read_instagram_archive() -> list[tuple]:
        records = read_json_records(spark, output / "instagram" / "archive")
        return sorted(
            (record["municipality"], record["platform_id"], record["n_comments"])
            for record in records
        )

    assert cli.main(command, spark) == 0
    assert read_instagram_archive() == [("Sé", "i", 1), ("Vila", "j", 0)]
    empty_page = page(1, "instagram media", {"data": []}, municipality="Sé")
    nonempty_page = page(
        2, "instagram media", {"data": [{"id": "new"}]}, municipality="Vila"
    )
    accounts.ingest_instagram(
        make_landed_pages_df(spark, empty_page, nonempty_page), output / "instagram"
    )
    assert cli.main(command, spark) == 0
    assert (
        read_instagram_archive() == [("Sé", "i", 1), ("Vila", "new", 0)]
        and get_file_mtimes(root) == mtimes_before
    )

    for source, expected in (
        ("instagram", (None, "malformed")),
        ("threads", (1, "no_object")),
    ):
        quarantine_df = Store(spark, output / source).read(takeover.FILE_QUARANTINE)
        assert values(quarantine_df, "pos", "reason") == [expected]
    cli.main(
        ["export-archives", str(output), str(tmp_path / "back"), "--ingested"], spark
    )
    assert contents(tmp_path / "back")["Alvor/threads_posts.json"] == [thread] * 2
