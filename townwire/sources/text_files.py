"""Write named text files by streaming fragments that are too many to concatenate in one row.

On a file system mounted on the executors, tasks write and rename the files themselves, so the
driver does no per-file work. Other file systems go through Spark's text writer, which cannot set
file names. The driver then commits and lists the output per task, leaving only one rename per
file. In both cases a failed task can safely be retried.

Spark's text writer appends a non-empty separator to every row. Fragments must therefore be split
where the output format requires or allows that separator.
"""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from townwire.session import pickle_module_by_value, stage
from townwire.sources.paths import ScratchFolder

pickle_module_by_value(__name__)

LINE_END = "\n"
# JSON allows whitespace between values, so a space keeps a fragmented record on a single line.
JSON_SEPARATOR = " "

_RENAME_THREADS = 16
_STAGED_FILES_PER_BATCH = 1000


def write_text_files(
    fragments: DataFrame,
    folder: str,
    order_by: Sequence[str],
    separator: str,
    format_fragment: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Write the ``text`` fragments of each relative ``path`` to a file, sorted by ``order_by``.

    Every fragment is followed by ``separator``. If given, ``format_fragment`` builds a fragment's
    final text from two flags: whether it is the first in its file, and whether it is the last.

    Each file is written by a single task in bounded memory. Once all files are staged, each is
    moved into place whole, overwriting any file of the same name. Other files in the folder are
    left untouched. Returns the written paths.
    """

    def sort_fragments(df: DataFrame, *file: str) -> DataFrame:
        if format_fragment:
            window = Window.partitionBy(*file).orderBy(*order_by)
            boundary_flags = (
                shift("path").over(window).isNull() for shift in (F.lag, F.lead)
            )
            df = df.withColumn("text", format_fragment(*boundary_flags))
        return df.sortWithinPartitions(*file, *order_by).select(*file, "text")

    with closing(ScratchFolder(fragments.sparkSession, folder)) as scratch:
        if drafts := scratch.disk_path(scratch.path):
            sorted_df = sort_fragments(fragments.repartition("path"), "path")
            return _write_to_local_fs(
                sorted_df, drafts, scratch.disk_path(str(folder)), separator
            )
        sorted_df = sort_fragments(_repartition_by_path(fragments), "writer", "path")
        return _write_to_hadoop_fs(sorted_df, scratch, folder, separator)


def _write_to_local_fs(
    sorted_df: DataFrame, drafts: str, folder: str, separator: str
) -> DataFrame:
    encoded = sorted_df.withColumn(
        "text", F.concat_ws("", "text", F.lit(separator)).cast("binary")
    )
    manifest_schema = "path string, draft string, size bigint"
    manifest = stage(
        encoded.mapInArrow(partial(_write_staged_files, drafts), manifest_schema)
    )
    manifest.foreach(partial(_commit_staged_file, folder))
    return manifest.select("path")


def _write_staged_files(
    drafts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each path's fragments to a file in a staging directory unique to this task attempt."""
    os.mkdir(attempt_dir := f"{drafts}/{uuid.uuid4().hex}")

    def write_files() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in _concat_by_path(batch))
        for file_index, (path, path_chunks) in enumerate(
            groupby(chunks, itemgetter(0))
        ):
            with open(f"{attempt_dir}/{file_index}", "xb") as staged_file:
                staged_file.writelines(map(itemgetter(1), path_chunks))
                size = staged_file.tell()
            yield {"path": path, "draft": staged_file.name, "size": size}

    for manifest_rows in batched(write_files(), _STAGED_FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(manifest_rows))


def _concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Concatenate each path's fragments in Arrow to avoid per-fragment Python overhead."""
    paths = pc.run_end_encode(batch["path"])
    texts = batch["text"]
    texts_by_path = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], texts)
    concatenated = pc.binary_join(texts_by_path, pa.scalar(b"", texts.type))
    return zip(paths.values.to_pylist(), concatenated.to_pylist())


def _commit_staged_file(folder: str, file: Row) -> None:
    parent, name = os.path.split(target := f"{folder}/{file.path}")
    os.makedirs(parent, exist_ok=True)
    # Truncate any stale checksum file, or Hadoop would validate the new content against it.
    if os.path.exists(checksum_path := f"{parent}/.{name}.crc"):
        os.truncate(checksum_path, 0)
    try:
        os.replace(file.draft, target)
    except FileNotFoundError:
        # On a task retry, the staged file may already have been moved to the target.
        if os.path.getsize(target) != file.size:
            raise


def _repartition_by_path(fragments: DataFrame) -> DataFrame:
    """Repartition fragments by ``path`` across all cores and add the partition ID as ``writer``.

    Hadoop's overhead is per file. Sizing partitions by bytes, as Spark does by default, would put
    all the small files in a few tasks.
    """
    spark = fragments.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_writers = max(n_partitions, spark.sparkContext.defaultParallelism)
    partition_id = F.pmod(F.hash("path"), F.lit(n_writers))
    return fragments.repartition(n_writers, "path").withColumn("writer", partition_id)


def _write_to_hadoop_fs(
    sorted_df: DataFrame, scratch: ScratchFolder, folder: str, separator: str
) -> DataFrame:
    """Stage files with Spark's text writer, then move them to their target paths.

    Each task writes to its own directory, which Hadoop commits with a single rename.
    """
    staging_dir = f"{scratch.path}/drafts"
    writer = sorted_df.write.partitionBy("writer", "path").option(
        "maxRecordsPerFile", 0
    )
    writer.text(staging_dir, compression="none", lineSep=separator)

    def commit_file(staged_path: str) -> str:
        path = unquote(staged_path.rsplit("/", 2)[1].removeprefix("path="))
        scratch.put_in_place(staged_path, f"{folder}/{path}")
        return path

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        task_dirs = (
            f"{staging_dir}/{name}"
            for name in scratch.names(staging_dir)
            if "=" in name
        )
        staged_paths = chain.from_iterable(
            pool.map(scratch.paths_in_subfolders, task_dirs)
        )
        part_files = (
            path for path in staged_paths if path.rpartition("/")[2].startswith("part-")
        )
        batches = batched(part_files, _STAGED_FILES_PER_BATCH)
        paths = [path for batch in batches for path in pool.map(commit_file, batch)]
    return sorted_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
