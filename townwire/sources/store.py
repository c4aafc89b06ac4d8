"""Versioned storage that commits a job's output tables atomically.

Spark writes every change to a new folder, ``<root>/<table>/<version>-<id>``. A commit manifest,
``<root>/_commits/<version>.json``, then lists the folders or files of each table. Readers see the
previous version until the manifest exists, so a job can safely stop at any point, and can replace
a table with rows read from it. Existing files are never deleted or overwritten.

A *part*, named ``<version>/part-<number>``, is the output of one task in one commit.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.schemas import Schema, conform_to_schema, empty_table
from townwire.session import configure, run_concurrently
from townwire.sources.formats import PARQUET, Format
from townwire.sources.paths import HadoopFileSystem

# Table name used by single-table stores.
DEFAULT_TABLE = "data"
_VERSION_DIR_PATTERN = re.compile(r"(?P<version>\d{8})-[0-9a-f]{12}")
_DATA_FILE_PATTERN = re.compile(r".*/(\d{8})-[0-9a-f]{12}/(part-(?:long-)?\d+)[^/]*")


@dataclass(frozen=True, eq=False)
class Table:
    """The name, schema, file format and partitioning of an output table."""

    name: str
    schema: Schema
    format: Format = PARQUET
    partition_by: tuple[str, ...] = ()

    def replace(self, df: DataFrame) -> "Change":
        return Change(self, df, keeps_old=False)

    def append(self, df: DataFrame) -> "Change":
        return Change(self, df, keeps_old=True)

    def clear(self) -> "Change":
        return Change(self, None, keeps_old=False)


@dataclass(frozen=True, eq=False)
class Change:
    """A pending append to, or overwrite of, a table.

    ``also`` writes extra files to the output folder, and ``drops`` lists parts to remove from the
    table. ``then`` derives a change to another table from that folder, within the same commit.
    """

    table: Table
    rows: DataFrame | None
    keeps_old: bool
    also: Callable[[str], None] | None = None
    drops: Collection[str] = ()
    then: Callable[[str], "Change"] | None = None


def source_part_column() -> Column:
    """Return a column identifying the part that each row was read from."""
    return F.regexp_replace("_metadata.file_path", _DATA_FILE_PATTERN.pattern, "$1/$2")


def infer_table(
    df: DataFrame, name: str, format: Format = PARQUET, *partition_by: str
) -> Table:
    """Create a table definition from the schema of ``df``."""
    return Table(name, dict(df.dtypes), format, partition_by)


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit at construction time.

    Streaming jobs pass their current ``batch`` ID. ``is_replay`` then indicates whether the latest
    commit came from that same batch.
    """

    def __init__(self, spark: SparkSession, root: str, batch: str | None = None):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.version = 0
        self.is_replay = False
        self._batch = batch
        self._files = HadoopFileSystem(spark, self.root)
        self._tables: dict[str, list[str]] = {}
        if manifest_name := self._files.last_name(f"{self.root}/_commits/*.json"):
            manifest = json.loads(
                self._files.read_bytes(f"{self.root}/_commits/{manifest_name}")
            )
            self.version = int(manifest_name.removesuffix(".json"))
            self.is_replay = batch is not None and batch == manifest["batch"]
            self._tables = manifest["tables"]

    @property
    def next_version(self) -> str:
        return f"{self.version + 1:08d}"

    def paths(self, name: str) -> list[str]:
        """List a table's folders, oldest first. Folders with dropped parts are listed per file."""
        return [f"{self.root}/{entry}" for entry in self._tables.get(name, [])]

    def files(self, name: str, parts: Collection[str]) -> list[str]:
        """List the files that belong to the given parts of a table."""
        return [f"{self.root}/{file}" for file in self._split(name, parts)[0]]

    def _split(self, name: str, parts: Collection[str]) -> tuple[list[str], list[str]]:
        """Return the files in ``parts`` and the manifest entries for the rest of the table."""
        parts, matched, remaining = set(parts), [], []
        prefixes = tuple({f"{name}/{part.partition('/')[0]}-" for part in parts})
        for entry in self._tables.get(name, []):
            for path in (
                self._data_files(entry) if entry.startswith(prefixes) else [entry]
            ):
                (
                    matched
                    if _DATA_FILE_PATTERN.sub(r"\1/\2", path) in parts
                    else remaining
                ).append(path)
        return matched, remaining

    def _data_files(self, entry: str) -> list[str]:
        if _DATA_FILE_PATTERN.fullmatch(entry):
            return [entry]
        paths = (
            f"{entry}/{name}" for name in self._files.names(f"{self.root}/{entry}")
        )
        return sorted(filter(_DATA_FILE_PATTERN.fullmatch, paths))

    def has(self, table: Table) -> bool:
        return bool(self._tables.get(table.name))

    def is_intact(self, table: Table) -> bool:
        """Return True if the table was written and all of its paths still exist."""
        return self.has(table) and all(map(self._files.exists, self.paths(table.name)))

    def read(self, table: Table, default: DataFrame | None = None) -> DataFrame:
        """Read a table. If it was never written, return ``default`` or an empty DataFrame."""
        if self.has(table):
            df = table.format.read(self.spark, self.paths(table.name), table.schema)
            return conform_to_schema(df, table.schema) if table.partition_by else df
        if default is None:
            return empty_table(self.spark, table.schema)
        return conform_to_schema(default, table.schema)

    def superseded_paths(self) -> list[str]:
        """List folders and files that are no longer referenced, for a retention policy to remove.

        Paths from commits that may still be in progress are excluded.
        """
        unused = []
        for name, entries in self._tables.items():
            used = set(entries)
            partly_used = {entry.rpartition("/")[0] for entry in entries}
            for basename in self._files.names(f"{self.root}/{name}"):
                match = _VERSION_DIR_PATTERN.fullmatch(basename)
                folder = f"{name}/{basename}"
                if match and int(match["version"]) <= self.version:
                    paths = (
                        self._data_files(folder) if folder in partly_used else [folder]
                    )
                    unused += (
                        f"{self.root}/{path}" for path in paths if path not in used
                    )
        return sorted(unused)

    def commit(self, *changes: Change) -> None:
        """Write the changes concurrently and commit them atomically.

        Raises ``FileExistsError``, and commits nothing, if another job has committed since this
        object was created.
        """
        if not changes:
            return
        version = self.next_version
        tables = dict(self._tables)
        # Mark the root as a store so that an incomplete first commit is not read as plain files.
        self._files.make_folder(f"{self.root}/_commits")
        while changes:
            changes = self._apply(changes, tables)
        manifest = json.dumps({"batch": self._batch, "tables": tables}, indent=1)
        self._files.publish_text(f"{self.root}/_commits/{version}.json", manifest)
        self.version, self._tables = self.version + 1, tables

    def _apply(
        self, changes: Collection[Change], tables: dict[str, list[str]]
    ) -> list[Change]:
        """Write the changes, record them in ``tables``, and return any follow-up changes."""
        version, writes = self.next_version, []
        for change in changes:
            name = change.table.name
            entries = self._split(name, change.drops)[1] if change.keeps_old else []
            if change.rows is not None:
                entries.append(f"{name}/{version}-{uuid.uuid4().hex[:12]}")
                writes.append(
                    partial(_write_change, change, f"{self.root}/{entries[-1]}")
                )
            if entries or name in tables:
                tables[name] = entries
        return list(filter(None, run_concurrently(self.spark, writes)))


def _write_change(change: Change, folder: str) -> Change | None:
    table = change.table
    df = conform_to_schema(change.rows, change.table.schema)
    table.format.writer(df).save(folder, partitionBy=list(table.partition_by) or None)
    if change.also:
        change.also(folder)
    return change.then(folder) if change.then else None


def resolve_current_paths(spark: SparkSession, location: str) -> list[str]:
    """Resolve a location to the paths to read, or an empty list if it does not exist.

    A location is a table in a store (``<root>/<table>``), a single-table store, a plain file or
    folder, or a glob pattern with ``*`` that matches files or folders.
    """
    location = str(location).rstrip("/")
    fs = HadoopFileSystem(spark, location)
    if not fs.exists(location):
        return [location] if "*" in location and fs.last_name(location) else []
    if fs.exists(f"{location}/_commits"):
        return Store(spark, location).paths(DEFAULT_TABLE)
    parent, _, name = location.rpartition("/")
    if parent and fs.exists(f"{parent}/_commits"):
        return Store(spark, parent).paths(name)
    return [location]
