"""End-to-end tests for the incremental ingestion and reporting jobs."""

import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    data_dir,
    describe_row_diff,
    read_json_records,
    collect_row_counts,
    run_duckdb_query,
    values,
)
from townwire import cli
from townwire.plans import collection, gazetteer
from townwire.plans.ingest import ARCHIVE
from townwire.queries import ingests, ingests_sql, streets_sql
from townwire.schemas import INPUT_TABLES
from townwire.sources.archives import read_archive
from townwire.sources.post_tables import read_posts
from townwire.sources.store import Store

# For each source, maps reference SQL columns to the corresponding archive fields.
COMPARED_COLUMNS = {
    "bluesky": {
        "platform_id": "platform_id",
        "run_id": "run_id",
        "n_comments": "n_comments",
    },
    "news": {"link": "link", "sort_no": "record_no", "text": "text"},
    "reddit": {
        "platform_id": "platform_id",
        "run_id": "run_id",
        "n_comments": "n_comments",
    },
    "youtube": {
        "video_id": "platform_id",
        "title": "title",
        "n_comments": "n_comments",
    },
}


@pytest.fixture(scope="module")
def ingested_in_two_steps(spark, tmp_path_factory) -> Path:
    """Ingest the earlier runs, then incrementally the rest, and return the output directory."""
    first_batch_dir = tmp_path_factory.mktemp("earlier")
    output_dir = tmp_path_factory.mktemp("output")
    for name in INPUT_TABLES:
        shutil.copyfile(
            Path(data_dir()) / f"{name}.parquet", first_batch_dir / f"{name}.parquet"
        )
    pages_path = first_batch_dir / "landed_pages.parquet"
    run_ids = sorted(set(pq.read_table(pages_path)["run_id"].to_pylist()))
    cutoff_run_id = run_ids[len(run_ids) // 2]
    pq.write_table(
        pq.read_table(pages_path, filters=[("run_id", "<", cutoff_run_id)]), pages_path
    )
    assert (
        cli.main(["ingest", str(first_batch_dir), str(output_dir), "--only-new"], spark)
        == 0
    )
    assert cli.main(["ingest", data_dir(), str(output_dir), "--only-new"], spark) == 0
    return output_dir


@pytest.mark.parametrize("source", COMPARED_COLUMNS)
def test_incremental_ingest_matches_reference_sql(spark, ingested_in_two_steps, source):
    archive_df = read_posts(
        Store(spark, ingested_in_two_steps / source), ARCHIVE
    ).records
    actual_df = archive_df.selectExpr(
        *(f"{field} AS {name}" for name, field in COMPARED_COLUMNS[source].items())
    )
    reference_sql = getattr(ingests_sql, f"INGEST_{source.upper()}")
    expected = run_duckdb_query(
        data_dir(),
        f"SELECT {', '.join(COMPARED_COLUMNS[source])} FROM ({reference_sql})",
    )
    assert describe_row_diff(collect_row_counts(actual_df), expected) == ""
    assert (
        len(read_json_records(spark, ingested_in_two_steps / source / "archive"))
        == expected.total()
    )


def test_quality_report_matches_ingested_files(spark, ingested_in_two_steps):
    date_pattern = (
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\w{3}, \d\d? \w{3} \d{4}|\d{10,13}$"
    )
    profile = ingests.quality_after_ingest(spark, data_dir()).collect()
    assert {row.dataset for row in profile} == set(collection.ACTIVE_SOURCES)
    for row in profile:
        location = ingested_in_two_steps / row.dataset / ARCHIVE.name
        records = read_archive(spark, location, row.dataset).collect()
        lengths = [len((record["text"] or "").strip()) for record in records]
        dates = [
            record["created_at"].strip() for record in records if record["created_at"]
        ]
        id_counts = Counter(
            record["platform_id"] for record in records if record["platform_id"]
        )
        expected = {
            "total": len(records),
            "missing_text": lengths.count(0),
            "short_text": sum(0 < length < 20 for length in lengths),
            "text_max": max(lengths),
            "missing_date": len(records) - len(dates),
            "invalid_date": sum(not re.match(date_pattern, date) for date in dates),
            "missing_source": sum(not record["source"] for record in records),
            "missing_id": len(records) - id_counts.total(),
            "duplicate_ids": id_counts.total() - len(id_counts),
        }
        assert {name: row[name] for name in expected} == expected


def test_builds_street_list_for_single_municipality(spark, tmp_path):
    streets = [
        dict(row) for row in run_duckdb_query(data_dir(), streets_sql.BUILD_GAZETTEER)
    ]
    municipality = min(street["municipality"] for street in streets)
    command = [
        "build-gazetteer",
        data_dir(),
        str(tmp_path),
        "--municipality",
        municipality,
    ]
    assert cli.main(command, spark) == 0
    expected = sorted(
        (row["parish"], row["street"])
        for row in streets
        if row["municipality"] == municipality
    )
    street_list_df = gazetteer.read_street_list(
        spark, tmp_path / "street_list", municipality
    ).fillna("")
    assert values(street_list_df, "parish", "street") == expected
    assert gazetteer.read_gazetteer(spark, tmp_path / "streets").count() == len(
        expected
    )


@pytest.mark.parametrize(
    "command",
    [
        *cli.REWRITES,
        "refresh-videos",
        "merge-gazetteer",
        "import-posts",
        "export-tables",
    ],
)
def test_command_commits_output_once(spark, tmp_path, command):
    assert cli.main([command, data_dir("sf0.001"), str(tmp_path)], spark) == 0
    assert [path.name for path in tmp_path.rglob("_commits/*.json")] == [
        "00000001.json"
    ]
