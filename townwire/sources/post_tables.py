"""Read and write posts as ``Store`` tables: one JSON record per post, regardless of comment count.

A *long* post, one with a very long comment list, is streamed to its own file from flat comment
rows. These are also stored in Parquet, so jobs never have to parse that record or hold it in one row.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import as_json
from townwire.operators.joins import Keys, as_list, skew_join
from townwire.operators.keys import union_all
from townwire.operators.nesting import Posts, build_post_json_fragment
from townwire.operators.ordering import POSITION, sorted_range_id
from townwire.schemas import COMMENT, POST, to_ddl, to_struct_ddl
from townwire.session import checkpoint, stage
from townwire.sources.landing import ARRIVAL_ORDER
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.store import Change, Store, Table, source_part_column
from townwire.sources.text_files import JSON_SEPARATOR, LINE_END, write_text_files

_REGULAR_FILE_GLOB = "part-[0-9]*"


def replace_posts(store: Store, table: Table, posts: Posts) -> list[Change]:
    """Return the changes that overwrite a JSON table with ``posts`` and drop its index, if any."""
    drop_index = _index_table(table).clear()
    if posts.long_lists is None:
        return [
            drop_index,
            table.replace(posts.records),
            *map(Table.clear, _long_tables(table)),
        ]
    long = _assign_part_files(store, posts.long())
    return [
        drop_index,
        Change(
            table,
            posts.ordinary(),
            keeps_old=False,
            also=partial(_write_long_posts, long),
        ),
        *(
            target.replace(df)
            for target, df in zip(_long_tables(table), _long_table_rows(long))
        ),
    ]


def replace_sorted_posts(table: Table, posts: Posts) -> Change:
    """Return the change that overwrites a JSON table partitioned by ``dataset`` with ``posts``.

    The records come from ``sort_rows``, and reading the files in name order preserves that order.
    Long posts are therefore streamed inline at their sort position instead of to separate files.
    """
    if posts.long_lists is None:
        return table.replace(posts.records.sortWithinPartitions("dataset", POSITION))

    # Encode the partition value as Spark expects, using the default partition for missing values.
    partition = F.expr(
        "if(dataset <> '', replace(url_encode(dataset), '+', '%20'), '__HIVE_DEFAULT_PARTITION__')"
    )
    path = F.format_string(
        "dataset=%s/part-%08d.json", partition, sorted_range_id()
    ).alias("path")
    fields = (name for name in table.schema if name not in ("dataset", "comments"))
    record = as_json(F.struct(*fields, "comments"))
    fragments = union_all(
        posts.ordinary().select(path, POSITION, record.alias("text")),
        posts.long_rows().select(
            path, POSITION, "comment_no", _to_text_fragment(record)
        ),
    )

    def prepend_newline(is_first: Column, _: Column) -> Column:
        skip_newline = is_first | (F.col("comment_no") > 1)
        return F.concat(F.when(skip_newline, "").otherwise(LINE_END), "text")

    def write(folder: str) -> None:
        write_text_files(
            fragments, folder, [POSITION, "comment_no"], JSON_SEPARATOR, prepend_newline
        )

    return Change(table, posts.records.limit(0), keeps_old=False, also=write)


def read_posts(store: Store, table: Table) -> Posts:
    """Read the posts in a JSON table. The result is empty if the table was never written."""
    if not store.has(table):
        return Posts(store.read(table))
    records, (post_table, comment_table) = _read_regular_files(
        store, store.paths(table.name)
    ), _long_tables(table)
    if not store.has(post_table):
        return Posts(records)
    long, comments = (
        store.read(t).withColumnRenamed("part", "list_id")
        for t in (post_table, comment_table)
    )
    return Posts(union_all(records, long), comments)


def scan_posts(store: Store, table: Table) -> Posts:
    """Scan the posts currently in a JSON table's files, adding each post's ``part``.

    Missing files are skipped, and a corrupt line yields a row with its raw text in ``unreadable``.
    A long post is read from its Parquet copy, provided its JSON file still exists.
    """
    spark, (post_table, comment_table) = store.spark, _long_tables(table)
    paths = list(
        filter(HadoopFileSystem(spark, store.root).exists, store.paths(table.name))
    )
    lines = spark.read.schema(f"{to_ddl(POST)}, unreadable string").json(
        paths, pathGlobFilter=_REGULAR_FILE_GLOB, columnNameOfCorruptRecord="unreadable"
    )
    records = lines.withColumn("part", source_part_column())
    if not store.has(post_table):
        return Posts(records)
    existing_parts = spark.read.load(paths, "binaryFile").select(
        source_part_column().alias("part")
    )
    long = (
        store.read(post_table)
        .join(existing_parts, "part", "left_semi")
        .withColumn("list_id", F.col("part"))
    )
    return Posts(
        union_all(records, long),
        store.read(comment_table).withColumnRenamed("part", "list_id"),
    )


class IndexedPosts:
    """A JSON table that supports upserting posts by rewriting only the affected files.

    A narrow Parquet index has one entry per post: its ``keys``, arrival order, ``n_comments`` and
    the ``part`` that contains it. Locating a post therefore requires no JSON parsing. A table that
    was written in full without an index is scanned once, and its index is created on the next
    upsert.

    New index entries are read from the newly written files, so the posts need no staging copy.
    """

    def __init__(self, store: Store, table: Table, keys: Keys):
        self._store = store
        self._table = table
        self._keys = as_list(keys)
        self._index = _index_table(table, *self._keys)

    def entries(self) -> DataFrame:
        return self._scanned if self._lacks_index() else self._store.read(self._index)

    def is_indexed(self) -> bool:
        return self._store.has(self._index)

    def replace(self, new: Posts) -> list[Change]:
        """Return the changes that overwrite the table with ``new`` posts and rebuild the index."""
        write_long, long_dfs = _prepare_long_outputs(self._store, new)

        def build_index(folder: str) -> Change:
            return self._index.replace(self._entries_in([folder], long_dfs[0]))

        return [
            Change(
                self._table,
                new.ordinary(),
                keeps_old=False,
                also=write_long,
                then=build_index,
            ),
            *map(Table.replace, _long_tables(self._table), long_dfs),
        ]

    def exchange(self, old: DataFrame | None, new: Posts) -> list[Change]:
        """Return the changes that delete the posts of any ``old`` index entries and insert ``new``.

        Remaining posts in the affected files are rewritten to new files. Other files are untouched.
        """
        parts = [] if old is None else _collect_distinct_parts(old, F.col("part"))
        return self._replace_parts(
            parts, new.union(self._others(parts, old)) if parts else new
        )

    def exchange_groups(self, old: DataFrame, new: Posts) -> list[Change]:
        """Like ``exchange``, but for non-unique keys. ``old`` holds the distinct keys to delete.

        A file whose posts are all deleted is dropped without being read. Retained posts go to
        separate files from the new ones, so replacing those later does not rewrite them again.
        """
        delete_keys = old.selectExpr(*self._keys, "true AS goes")
        flagged = skew_join(
            self.entries(), delete_keys, self._keys, "left", nulls_match=True
        )
        counts = flagged.groupBy("part").agg(
            F.expr("count(goes) AS going"), F.expr("count(*) held")
        )
        affected = sorted(counts.filter("going > 0").collect())
        if parts_to_rewrite := [row.part for row in affected if row.going < row.held]:
            new = new.union(self._others(parts_to_rewrite, old))
        return self._replace_parts([row.part for row in affected], new)

    def _lacks_index(self) -> bool:
        return self._store.has(self._table) and not self.is_indexed()

    @cached_property
    def _scanned(self) -> DataFrame:
        store = self._store
        post_table = _long_tables(self._table)[0]
        return stage(
            self._entries_in(store.paths(self._table.name), store.read(post_table))
        )

    def _entries_in(self, paths: Sequence[str], long: DataFrame | None) -> DataFrame:
        """Build index entries for the regular posts in ``paths`` and for any ``long`` posts."""
        regular = _read_regular_files(self._store, paths).withColumn(
            "part", source_part_column()
        )
        return (regular if long is None else union_all(regular, long)).select(
            *self._index.schema
        )

    def _others(self, parts: list[str], old: DataFrame) -> Posts:
        """Return the posts in ``parts`` whose keys are not in ``old``."""
        stored = _read_regular_files(
            self._store, self._store.files(self._table.name, parts)
        )
        keys = old.select(*self._keys)
        retained = skew_join(
            stored, keys, self._keys, "left_anti", nulls_match=True, measure=True
        )
        return Posts(retained)

    def _replace_parts(self, parts: list[str], new: Posts) -> list[Change]:
        table, (write_long, long_dfs) = self._table, _prepare_long_outputs(
            self._store, new
        )

        def update_index(folder: str) -> Change:
            added = self._entries_in([folder], long_dfs[0])
            if self._lacks_index():
                return self._index.replace(
                    union_all(self._scanned.filter(~_in_parts(parts)), added)
                )
            return self._exchange_rows(self._index, parts, added)

        long_parts = [part for part in parts if "long" in part]
        return [
            Change(
                table,
                new.ordinary(),
                keeps_old=True,
                also=write_long,
                drops=parts,
                then=update_index,
            ),
            *map(
                self._exchange_rows,
                _long_tables(table),
                (long_parts, long_parts),
                long_dfs,
            ),
        ]

    def _exchange_rows(
        self, table: Table, parts: list[str], new: DataFrame | None
    ) -> Change:
        """Return a change that appends rows and rewrites Parquet files referencing dropped parts."""
        if not parts:
            return Change(table, new, keeps_old=True)
        store, is_dropped = self._store, _in_parts(parts)
        affected = _collect_distinct_parts(
            store.read(table).filter(is_dropped), source_part_column()
        )
        retained = table.format.read(
            store.spark, store.files(table.name, affected), table.schema
        )
        retained = retained.filter(~is_dropped)
        return Change(
            table,
            retained if new is None else union_all(retained, new),
            True,
            drops=affected,
        )


def _in_parts(parts: list[str]) -> Column:
    return F.expr(f"part IN ({', '.join(map(repr, parts))})") if parts else F.lit(False)


def _collect_distinct_parts(df: DataFrame, part: Column) -> list[str]:
    """Collect at most one value per file, which needs less driver memory than planning a scan."""
    return sorted(row[0] for row in df.select(part).distinct().collect())


def _read_regular_files(store: Store, paths: Sequence[str]) -> DataFrame:
    return store.spark.read.schema(to_ddl(POST)).json(
        list(paths), pathGlobFilter=_REGULAR_FILE_GLOB
    )


def _index_table(table: Table, *keys: str) -> Table:
    columns = {name: POST[name] for name in (*keys, *ARRIVAL_ORDER, "n_comments")}
    return Table(f"{table.name}_keys", columns | {"part": "string"})


def _long_tables(table: Table) -> tuple[Table, Table]:
    comment_schema = {"comment_no": "bigint", "comment": to_struct_ddl(COMMENT)}
    return (
        Table(f"{table.name}_long_posts", {**POST, "part": "string"}),
        Table(f"{table.name}_long_lists", {"part": "string", **comment_schema}),
    )


def _long_table_rows(long: Posts) -> tuple[DataFrame, DataFrame]:
    """Return the post and comment DataFrames for the ``_long_tables``."""
    return (
        long.records,
        long.with_records(long.records.select("list_id", "part")).long_rows(),
    )


def _prepare_long_outputs(
    store: Store, posts: Posts
) -> tuple[Callable[[str], None] | None, tuple]:
    """Return a callback that writes long posts to a folder, and their ``_long_table_rows``, if any."""
    if posts.long_lists is None:
        return None, (None, None)
    long = _assign_part_files(store, posts.long())
    return partial(_write_long_posts, long), _long_table_rows(long)


def _assign_part_files(store: Store, long: Posts) -> Posts:
    """Assign each long post the ``part`` that the store's next commit will write it to.

    The checkpoint keeps the generated IDs stable across evaluations.
    """
    name = F.format_string("part-long-%d", F.monotonically_increasing_id())
    part = F.concat(F.lit(f"{store.next_version}/"), name)
    return long.with_records(checkpoint(long.records).withColumn("part", part))


def _to_text_fragment(record: Column) -> Column:
    return build_post_json_fragment(record, as_json("comment")).alias("text")


def _write_long_posts(long: Posts, folder: str) -> None:
    path = F.expr("substring_index(part, '/', -1) || '.json' AS path")
    fragments = long.long_rows().select(
        path, "comment_no", _to_text_fragment(as_json(F.struct(*POST)))
    )
    write_text_files(fragments, folder, ["comment_no"], JSON_SEPARATOR)
