"""WARC round-trip tests. All pages are synthetic, as are the corrupted archives."""

import base64
import gzip
import io
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    given,
    get_physical_plan,
    generate_text,
)
from tests.support import describe_row_diff, collect_row_counts, table, values
from townwire.llm import queries, warc_records
from townwire.llm.corpus import TABLES
from townwire.llm.queries_sql import ARCHIVED_PAGES
from townwire.llm.warc import PLACEHOLDER_URL, WarcFolder, write_warc

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀" * 40
# Maps each page to the ID of the original it revisits, or None if it is not a revisit.
PAGES = {
    (1, "http://a.example/é", "é" * 500): 3,
    (None, "http://a.example/", "é" * 500): 3,
    (3, "http://b.example/", "é" * 500): None,
    (4, "http://a.example/", "x" * 999): None,
    (5, "http://a.example/", "x" * 999): None,
    (6, None, None): None,
    (7, "", ""): None,
    (-8, "http://c.example/", RECORD_LIKE_PAYLOAD): 0,
    (0, "http://c.example/ \r\nWARC-Type: warcinfo", RECORD_LIKE_PAYLOAD): None,
    (9, "http://d.example/", generate_text(300, 1) * 12_000): None,
}
ROWS = [*PAGES, *list(PAGES)[:4]]


def parse_warc_records(content: bytes) -> list[tuple[dict, bytes]]:
    stream = io.BytesIO(gzip.decompress(content))
    records = []
    while version := stream.readline():
        lines = (line.decode()[:-2] for line in iter(stream.readline, b"\r\n"))
        headers = dict(line.split(": ", 1) for line in lines)
        records.append((headers, stream.read(int(headers["Content-Length"]))))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def make_pages_df(spark, rows: list):
    pages_df = table(spark, TABLES["pages"], rows).repartition(3)
    return pages_df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "payload", "original")
        ),
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> WarcFolder:
    folder = tmp_path_factory.mktemp("warc") / "new folder"
    return write_warc(
        make_pages_df(spark, ROWS), folder, captured_at=datetime(2026, 7, 1, tzinfo=UTC)
    )


def test_round_trip_preserves_all_pages(archives):
    result_df = archives.pages().select(
        "page_id", "url", F.sha1("payload"), "digest", "original_id"
    )
    expected = Counter()
    for page_id, url, html in ROWS:
        escaped_url = (
            PLACEHOLDER_URL
            if url is None
            else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
        )
        digest = sha1((html or "").encode()).hexdigest()
        expected[page_id, escaped_url, digest, digest, PAGES[page_id, url, html]] += 1
    assert Counter(map(tuple, result_df.collect())) == expected


def test_files_conform_to_warc_spec_and_match_index_offsets(archives):
    entries = archives.index().orderBy("file", "offset").collect()
    files = {
        entry.file: open(f"{archives.folder}/{entry.file}", "rb").read()
        for entry in entries
    }
    records = [
        record for content in files.values() for record in parse_warc_records(content)
    ]
    responses = {
        headers["WARC-Record-ID"]: headers
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    }
    assert len(records) == len(entries) == len(ROWS)
    for entry, (headers, block) in zip(entries, records):
        member = files[entry.file][entry.offset : entry.offset + entry.length]
        assert parse_warc_records(member) == [(headers, block)]
        assert headers["WARC-Date"] == "2026-07-01T00:00:00Z"
        assert headers["WARC-Target-URI"] == entry.url
        assert headers["WARC-Payload-Digest"] == f"sha1:{entry.digest}"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
        )
        if headers["WARC-Type"] == "revisit":
            original = responses[headers["WARC-Refers-To"]]
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert block.index(b"\r\n\r\n") == len(block) - 4


def test_reads_only_selected_records_and_their_originals(spark, mounted, tmp_path):
    rows = [(n, f"http://a.example/{n}", generate_text(400, n % 30)) for n in range(40)]
    archives = write_warc(make_pages_df(spark, rows), f"{mounted}/warc")
    for entry in archives.index().filter("page_id NOT IN (2, 15, 32)").collect():
        with open(tmp_path / "warc" / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    result_df = archives.pages(archives.index().filter("url RLIKE '/(2|15)$'"))
    assert values(result_df, "page_id", "url", "string(payload)") == [rows[2], rows[15]]


@pytest.mark.parametrize("n_bytes, is_broadcast", [(1000, True), (2**20, False)])
def test_broadcast_depends_on_payload_size_not_index_size(
    spark, tmp_path, n_bytes, is_broadcast
):
    html_expr = f"rpad(string(id % 40), {n_bytes}, 'x') AS html"
    pages_df = spark.range(80).selectExpr(
        "id AS page_id", "'http://a.example/' AS url", html_expr
    )
    result_df = (
        write_warc(pages_df, tmp_path / "warc")
        .pages()
        .select("page_id", F.sha1("payload"))
    )
    assert sorted(map(tuple, result_df.collect())) == values(
        pages_df, "page_id", "sha1(html)"
    )
    assert (
        "BroadcastHashJoin [refers_to" in get_physical_plan(result_df)
    ) == is_broadcast


def test_selection_without_revisits_has_same_schema(archives):
    result_df = archives.pages(archives.index().filter("page_id = 5"))
    assert result_df.dtypes == archives.pages().dtypes
    assert values(result_df, "page_id", "original_id") == [(5, None)]


@pytest.mark.parametrize("max_gap, n_reads", [(0, 3), (25, 2), (200, 1)])
def test_coalesces_reads_of_nearby_records(max_gap, n_reads):
    members = [gzip.compress(b"%d" % n) for n in range(10)]
    read_sizes = []

    class ReadTrackingBuffer(io.BytesIO):
        def read(self, size: int) -> bytes:
            read_sizes.append(size)
            return super().read(size)

    file = ReadTrackingBuffer(b"".join(members))
    indices = np.array([0, 1, 3, 8, 9])
    size = len(members[0])
    records = warc_records.fetch_records(
        file, indices * size, np.full(5, size), max_gap
    )
    assert (list(records), len(read_sizes)) == ([b"%d" % n for n in indices], n_reads)


def test_indexes_third_party_archive_and_raises_on_truncation(spark, tmp_path):
    digest = base64.b32encode(sha1(b"body").digest())
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 19\r\n"
        b"Content-Type: application/http\r\n\r\nHTTP/1.0 ok\r\n\r\nbody\r\n\r\n"
        % digest,
    ]
    content = b"".join(map(gzip.compress, records))
    (tmp_path / "a.warc.gz").write_bytes(content)
    archives = WarcFolder(
        spark, tmp_path, SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    )
    archives.write_index()
    assert values(archives.index(), "record_type") == ["response", "warcinfo"]
    assert values(archives.pages(), "page_id", "payload", "digest = sha1(payload)") == [
        (None, b"body", True)
    ]
    with pytest.raises(EOFError):
        list(warc_records.scan_records(io.BytesIO(content[:-1])))


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    pages = given("pages")
    pages += [
        page | {"page_id": -1 - n}
        for n, page in enumerate(pages[:20] + pages[:1] * 100)
    ]
    pages += [
        {"page_id": page_id, "url": None, "html": None} for page_id in (10**12, 10**13)
    ]
    pq.write_table(pages := pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected = collect_row_counts(pa.table(duckdb.sql(ARCHIVED_PAGES)))
    assert (
        describe_row_diff(
            collect_row_counts(queries.archived_pages(spark, tmp_path)), expected
        )
        == ""
    )


def test_valid_archives_have_no_faults(archives):
    assert archives.faults().isEmpty()


def test_reports_modified_payloads_and_revisits_without_valid_original(spark, tmp_path):
    rows = [
        (n, "http://a.example/", ["kept", "edited", "gone"][n // 2] * 300)
        for n in range(6)
    ]
    source_archives = write_warc(make_pages_df(spark, rows), tmp_path / "written")
    members = []
    for entry in source_archives.index().filter("page_id <> 5").collect():
        content = (tmp_path / "written" / entry.file).read_bytes()
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        members.append(gzip.compress(record.replace(b"edited", b"EDITED", 1)))
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy" / "a.warc.gz").write_bytes(b"".join(members))
    corrupted_archives = WarcFolder(spark, tmp_path / "copy")
    corrupted_archives.write_index()
    actual = values(corrupted_archives.faults(), "page_id", "fault")
    assert actual == [(2, "no_original"), (3, "wrong_digest"), (4, "no_original")]
