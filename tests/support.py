"""Helpers for building small tables and for comparing results."""

import csv
import json
import os
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from townwire.schemas import INPUT_TABLES, LANDED_PAGES, Schema, to_ddl
from townwire.session import build_session
from townwire.sources.store import resolve_current_paths

# Non-nullable columns of each input table, and the tables that may contain duplicate rows.
NON_NULLABLE_COLUMNS = {
    "landed_pages": "fetch_id run_id municipality source kind parent_key page_no"
    " fetched_at landed_at",
    "news_links": "link",
    "article_pages": "download_id url fetched_at",
    "post_archive": "record_no dataset municipality",
    "stored_videos": "line_no municipality",
    "stored_comments": "line_no",
    "ingest_state": "source municipality",
    "run_log": "entry_id run_id municipality source started_at",
    "postal_registry": "line_no",
    "postcode_parishes": "line_no",
    "parish_lookups": "line_no municipality kind parish",
    "stored_streets": "line_no municipality street",
    "collector_files": "file_id municipality name",
}
TABLES_WITH_DUPLICATES = ("landed_pages", "run_log")


def local_session() -> SparkSession:
    """Build the test session, using an unusual time zone to expose time-zone-dependent results."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many small plans once each, so the C1 JIT compiler performs best.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(
    spark: SparkSession, schema: Schema | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = DataType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def values(df: DataFrame, *exprs: str) -> list:
    """Collect sorted values for one SQL expression, or tuples for several. Nulls sort first."""
    rows = sorted(
        map(tuple, df.selectExpr(*exprs).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(exprs) == 1 else rows


def evaluate_column_function(
    spark: SparkSession, function: Callable, inputs: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    input_df = table(
        spark, f"place int, value {data_type}", enumerate(inputs)
    ).repartition(2)
    results = (
        input_df.select("place", function("value").alias("result"))
        .toArrow()
        .sort_by("place")
    )
    return list(map(_normalize_value, results["result"].to_pylist()))


def page(fetch_id: int, endpoint: str, payload: object, **columns: object) -> dict:
    """Build a landed page for an endpoint such as ``"reddit hot"``, JSON-encoding non-text payloads."""
    source, kind = endpoint.split()
    timestamp = datetime(2026, 7, 1, tzinfo=UTC) + timedelta(minutes=fetch_id)
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "municipality": "Alvor",
        "source": source,
        "kind": kind,
        "parent_key": "alvor",
        "page_no": 1,
        "fetched_at": timestamp,
        "landed_at": timestamp,
        "status": 200,
        "payload": payload if isinstance(payload, str | None) else json.dumps(payload),
        **columns,
    }


def make_landed_pages_df(spark: SparkSession, *pages: dict) -> DataFrame:
    return table(spark, LANDED_PAGES, pages)


def feed(*entries: tuple[str | None, str | None, str | None]) -> str:
    """Build an RSS document from (link, title, date) entries."""
    items = (
        "".join(
            f"<{name}>{escape(value)}</{name}>"
            for name, value in zip(("link", "title", "pubDate"), entry)
            if value is not None
        )
        for entry in entries
    )
    return f"<rss><channel>{''.join(f'<item>{item}</item>' for item in items)}</channel></rss>"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def list_data_files(spark: SparkSession, location: Path | str) -> list[Path]:
    """List the current data files at a location, in read order."""
    paths = map(Path, resolve_current_paths(spark, str(location)))
    return [
        file
        for path in paths
        for file in (sorted(path.rglob("part-*")) if path.is_dir() else [path])
    ]


def read_json_records(spark: SparkSession, location: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in list_data_files(spark, location)
        for line in path.open()
    ]


def read_csv_rows(
    spark: SparkSession, location: Path, separator: str = ","
) -> list[list[str]]:
    csv.field_size_limit(10**8)
    files = (path.open(newline="") for path in list_data_files(spark, location))
    return [
        row for file in files for row in list(csv.reader(file, delimiter=separator))[1:]
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_row_counts(data: pa.Table | DataFrame) -> Counter:
    """Collect a table as a multiset of rows, each a tuple of (column, value) pairs."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return Counter(
        tuple(
            (
                name,
                (
                    repr(value)
                    if isinstance(value, list | dict)
                    else _normalize_value(value)
                ),
            )
            for name, value in row.items()
        )
        for row in data.to_pylist()
    )


def run_duckdb_query(input_dir: str, query: str) -> Counter:
    """Run a DuckDB query over the input tables in a directory and return a multiset of rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return collect_row_counts(pa.table(conn.sql(query)))


def describe_row_diff(actual: Counter, expected: Counter) -> str:
    """Summarize the differences between two multisets of rows. Return ``''`` if they match."""
    extra = actual - expected
    missing = expected - actual
    if not extra and not missing:
        return ""
    return (
        f"{extra.total()} unexpected, such as {min(extra, key=str, default=None)}; "
        f"{missing.total()} missing, such as {min(missing, key=str, default=None)}"
    )


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the input tables, injecting nulls, empty strings and duplicates where allowed."""
    rng = random.Random(1)
    for name in INPUT_TABLES:
        original = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = original.to_pylist()
        required_columns = NON_NULLABLE_COLUMNS[name].split()
        if name in TABLES_WITH_DUPLICATES:
            rows = list({row[required_columns[0]]: row for row in rows}.values())
        for field in (
            field for field in original.schema if field.name not in required_columns
        ):
            for row in rng.sample(rows, len(rows) // 12):
                duplicate_value = rng.choice(rows)[field.name]
                empty_value = "" if field.type == "string" else None
                row[field.name] = rng.choice([None, duplicate_value, empty_value])
        if name in TABLES_WITH_DUPLICATES:
            rows += rows[::5]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in INPUT_TABLES:
        schema = pq.read_schema(Path(source_dir) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run(name, tables)`` for every selected test that uses the requesting fixture.

    Small queries leave most cores idle, so running a few concurrently is several times faster.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)
