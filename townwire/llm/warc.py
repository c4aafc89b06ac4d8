"""Read and write web pages as indexed WARC archives.

A folder contains ``*.warc.gz`` files and, under ``_index``, a Parquet table with each record's file,
offset, length, URL and payload digest. Readers select index rows with any filter or join. Only
those records' byte ranges are fetched, in sorted order, with nearby ranges coalesced into one request.

Archives are written with Spark's own writer and committer. Spark's readers cannot seek, so tasks
read through pyarrow, using the filesystem resolved from the folder's URI or one the caller supplies.
"""

import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from townwire.llm import warc_records
from townwire.llm.corpus import materialize_lookup
from townwire.llm.tasks import BATCH_BYTES, SETTINGS
from townwire.operators.joins import fits_broadcast, skew_join
from townwire.operators.keys import details_for_ids, keep_first
from townwire.session import configure, stage
from townwire.sources.paths import HadoopFileSystem

MIN_REVISIT_BYTES = 1000
# On an object store, reading through a gap of this size costs about as much as another request.
MAX_GAP_BYTES = 2**20
# Reads are grouped into file spans of this size. A request overruns its span by at most one record.
SPAN_BYTES = 8 * 2**20
TASK_BYTES = 64 * 2**20
PLACEHOLDER_URL = "about:blank"

_RENAMING_THREADS = 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STRING_FIELDS = ("url", "digest", "record_type", "record_id", "refers_to")
_METADATA_FIELDS = {"page_id": pa.int64(), **dict.fromkeys(_STRING_FIELDS, pa.string())}
_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_METADATA_FIELDS,
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})


@dataclass(frozen=True)
class WarcFolder:
    """A ``folder`` of WARC archives. ``filesystem``, if given, must be rooted at that folder."""

    spark: SparkSession
    folder: str
    filesystem: FileSystem | None = None

    def write_index(self) -> None:
        """Scan each archive in a single task and write the index.

        Supports archives from any tool that compresses records individually. A corrupt or
        truncated archive fails the job, and no index is written.
        """
        get_filesystem = self._connector()

        def iter_index_entries(file_name: str) -> Iterator[dict]:
            with get_filesystem().open_input_stream(
                file_name, None, SPAN_BYTES
            ) as file:
                for offset, length, record_prefix in warc_records.scan_records(file):
                    location = {"file": file_name, "offset": offset, "length": length}
                    yield location | warc_records.parse(record_prefix)[0]

        def scan_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_name in (
                file_name
                for batch in batches
                for file_name in batch["file_name"].to_pylist()
            ):
                yield from _to_record_batches(
                    iter_index_entries(file_name), _INDEX_SCHEMA
                )

        archives = self.spark.read.load(
            str(self.folder), "binaryFile", pathGlobFilter="*.warc.gz"
        )
        index = archives.select("_metadata.file_name").mapInArrow(
            scan_archives, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.folder}/_index/entries")

    def index(self) -> DataFrame:
        """Return one row per record, with its ``file``, ``offset``, ``length`` and header fields."""
        reader = self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        return reader.parquet(f"{self.folder}/_index/entries")

    def records(self, index_df: DataFrame, max_gap: int = MAX_GAP_BYTES) -> DataFrame:
        """Fetch the header fields and ``payload`` of each distinct record in ``index_df``.

        Only offsets and lengths are shuffled, and each task reads the ranges of a few spans.
        """
        get_filesystem = self._connector()

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = get_filesystem()
            for file_name, ranges in (
                span for batch in batches for span in zip(*batch.columns)
            ):
                with fs.open_input_file(file_name.as_py()) as file:
                    offsets_and_lengths = map(np.asarray, ranges.values.flatten())
                    parsed_records = map(
                        warc_records.parse,
                        warc_records.fetch_records(file, *offsets_and_lengths, max_gap),
                    )
                    yield from _to_record_batches(
                        (header | {"payload": body} for header, body in parsed_records),
                        _RECORD_SCHEMA,
                    )

        n_bytes = index_df.selectExpr("coalesce(sum(length), 0)").first()[0]
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, n_bytes // 2**18 + 1
        )
        spans = (
            index_df.selectExpr(
                "file", f"offset DIV {SPAN_BYTES} AS span", "offset", "length"
            )
            .repartition(max(n_bytes // TASK_BYTES, 2 * parallelism), "file", "span")
            .groupBy("file", "span")
            .agg(F.expr("sort_array(collect_set(struct(offset, length))) AS ranges"))
        )
        return spans.select("file", "ranges").mapInArrow(
            read_spans, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, index_df: DataFrame | None = None) -> DataFrame:
        """Fetch the response and revisit ``records`` in ``index_df``, which defaults to the full index.

        Each revisit gets the ``payload`` of the response it refers to, even one outside ``index_df``,
        and that response's page id as ``original_id``. Both are null if the response is not in the
        folder. A response is fetched only once for all of its revisits.
        """
        index_df = self.index() if index_df is None else index_df
        responses = self.records(index_df.where("record_type = 'response'"))
        responses = responses.withColumn("original_id", F.lit(None).cast("bigint"))
        revisits = index_df.where("record_type = 'revisit'")
        if revisits.isEmpty():
            return responses
        referenced_ids = revisits.selectExpr("refers_to AS record_id")
        referenced_entries = details_for_ids(self.index(), referenced_ids, "record_id")
        originals = self.records(
            keep_first(referenced_entries, "record_id", ["file", "offset"])
        ).selectExpr("record_id AS refers_to", "page_id AS original_id", "payload")
        # Spark would otherwise estimate the payloads' size from the index or their compressed size.
        originals = stage(originals)
        originals = originals.hint(
            "broadcast" if fits_broadcast(originals) else "merge"
        )
        resolved_revisits = skew_join(
            self.records(revisits).drop("payload"), originals, "refers_to", "left"
        )
        return responses.unionByName(resolved_revisits)

    def faults(self) -> DataFrame:
        """Return the ``page_id``, ``url``, ``record_id`` and ``fault`` of each invalid record.

        ``fault`` is ``wrong_digest`` for a response whose payload does not match its header's SHA-1,
        and ``no_original`` for a revisit that references no valid response with the same digest.
        Records without a SHA-1 skip the digest check. Payloads are hashed as they are read, and
        revisits are validated from the index, so only digests are shuffled.
        """
        id_columns = ("page_id", "url", "record_id")
        index = self.index()
        responses = stage(
            self.records(index.where("record_type = 'response'")).selectExpr(
                *id_columns,
                "sha1(payload) AS actual",
                "coalesce(digest, actual) = actual AS sound",
            )
        )
        originals = responses.where("sound").selectExpr(
            "record_id AS refers_to", "explode(array(actual, NULL)) AS digest"
        )
        revisits = index.where("record_type = 'revisit'")
        join_keys = originals.columns
        unmatched_revisits = skew_join(
            revisits, originals.distinct(), join_keys, "left_anti", nulls_match=True
        )
        corrupt_responses = responses.where("NOT sound").selectExpr(
            *id_columns, "'wrong_digest' AS fault"
        )
        return corrupt_responses.union(
            unmatched_revisits.selectExpr(*id_columns, "'no_original'")
        )

    def _connector(self) -> partial:
        """Return a factory that tasks call to get a filesystem rooted at the folder."""
        folder = str(self.folder)
        address = re.sub(
            "^s3a:", "s3:", HadoopFileSystem(self.spark, folder).real_address(folder)
        )
        return partial(_resolve_filesystem, self.filesystem, address)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    filesystem: FileSystem | None = None,
) -> WarcFolder:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and index it.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a ``response``, and the others become ``revisit`` records without a payload. Duplicates are found
    by grouping on digests only. ``captured_at`` is the record date and defaults to now.
    ``compression_level`` is the gzip level.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``PLACEHOLDER_URL``, and whitespace in a url is percent-encoded. Null ids sort lowest. Rows tied
    for the largest id are all responses, and duplicate rows each get a record with the same record
    id. Other columns are not read, and empty input produces an empty index.
    """
    spark = configure(pages.sparkSession, SETTINGS)
    folder = str(folder)
    records_df = _with_revisit_targets(_with_payload_digest(pages), min_revisit_bytes)

    def compress(records: pa.Array) -> pa.Array:
        """Gzip each record and strip the final zero byte, which the writer restores as its line separator."""
        members = [
            warc_records.compress(record, compression_level)[:-1]
            for record in records.to_pylist()
        ]
        return pa.array(members, pa.binary())

    gzip_member = F.arrow_udf(compress, "binary")(
        _build_warc_record(captured_at or datetime.now(UTC))
    )
    records_df.select(gzip_member.cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    _rename_part_files(HadoopFileSystem(spark, folder), folder)
    archives = WarcFolder(spark, folder, filesystem)
    archives.write_index()
    return archives


def _rename_part_files(fs: HadoopFileSystem, folder: str) -> None:
    def rename(name: str) -> None:
        fs.put_in_place(
            f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(
            pool.map(rename, (name for name in fs.names(folder) if name[0] not in "._"))
        )


def _resolve_filesystem(given: FileSystem | None, address: str) -> FileSystem:
    return given or SubTreeFileSystem(*reversed(FileSystem.from_uri(address)))


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload", b"")) + 512
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _with_payload_digest(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``payload`` and SHA-1 payload ``digest``."""
    url = F.coalesce("url", F.lit(PLACEHOLDER_URL))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    normalized_df = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    return normalized_df.withColumn("digest", F.sha1("payload"))


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the ``page_id`` and ``url`` that a revisit refers to, or null for a response."""
    # SHA-1 collisions can be crafted, so require an independent hash to match as well.
    hashed_df = pages.withColumn("check", F.xxhash64("payload"))
    join_keys = ["digest", "check"]
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_bytes)
        .groupBy(*join_keys)
        .agg(
            F.expr("max(struct(page_id, url)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
    )
    joined_df = skew_join(
        hashed_df, materialize_lookup(duplicates_df), join_keys, "left"
    )
    return joined_df.withColumn(
        "original", F.expr("if(page_id <=> original.page_id, NULL, original)")
    )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID so that a revisit can reference a response written by another task."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), url_col, "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_warc_record(captured_at: datetime) -> Column:
    """Build a page's full WARC record, omitting header fields whose value is null."""

    def build_header(first_line: str, fields: dict[str, object]) -> Column:
        string_values = {
            name: F.lit(value).cast("string") for name, value in fields.items()
        }
        lines = (
            F.concat(F.lit(f"{name}: "), text) for name, text in string_values.items()
        )
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast(
            "binary"
        )

    is_revisit = F.isnotnull("original")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    body = F.expr("if(original IS NULL, payload, X'')")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        warc_records.PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        build_header("WARC/1.1", warc_fields),
        http_header,
        body,
        F.lit(warc_records.BLANK_LINE),
    )
