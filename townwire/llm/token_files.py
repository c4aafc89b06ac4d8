"""Read and write Simple-8b encoded token id files.

A folder stores the ids of all documents as one stream, sorted by ascending ``doc_id`` within and
across files. Each file is a sequence of frames, and each frame encodes the ids of consecutive whole
documents (see ``simple8b``). Frames are stored as rows of an uncompressed Parquet file, so Spark's
commit protocol handles task retries and any storage that Spark can write to is supported.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from townwire.llm import simple8b
from townwire.llm.arrays import to_binary_array, sizes_to_offsets, slice_by_size
from townwire.llm.corpus import materialize_lookup
from townwire.llm.tasks import text_batches
from townwire.llm.tokens import broadcast_encoder
from townwire.operators.ordering import with_prefix_sum

FRAME_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "n_ids": pa.int64(),
        "words": pa.binary(),
        "escapes": pa.binary(),
        "word_offsets": pa.binary(),
        "escape_offsets": pa.binary(),
    }
)
IDS_PER_FRAME = 2**18

# Frames are large rows, so keep row groups small to limit reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_file: str | None = None,
    ids_per_frame: int = IDS_PER_FRAME,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new ``folder``.

    A null or empty text produces only ``eos_id``, and a long text extends its frame. Rows with a
    null ``doc_id`` sort first. Rows with duplicate ids are all written, in a deterministic order.
    Other columns are ignored, and empty input produces a folder with no frames.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        ids_written = 0
        for batch in text_batches(batches):
            ids, offsets = encoder.get().encode(batch["text"], eos_id)
            sizes = np.diff(offsets)
            for row_slice in slice_by_size(sizes, ids_per_frame):
                encoded = simple8b.encode(
                    ids[offsets[row_slice.start] : offsets[row_slice.stop]]
                )
                frame = (
                    partition_id,
                    ids_written,
                    batch["doc_id"][row_slice].to_pylist(),
                    sizes[row_slice],
                    *encoded,
                )
                yield pa.record_batch([[value] for value in frame], schema=FRAME_SCHEMA)
                ids_written += encoded.n_ids

    sorted_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text").orderBy(
        "doc_id", F.hash("text")
    )
    sorted_df.mapInArrow(encode_frames, from_arrow_schema(FRAME_SCHEMA)).write.options(
        **_PARQUET_OPTIONS
    ).parquet(folder)


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frames and add ``start``, each frame's global offset in the token stream."""
    frames = spark.read.schema(from_arrow_schema(FRAME_SCHEMA)).parquet(folder)
    partition_sizes = frames.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets = with_prefix_sum(partition_sizes, [], "part", "size", "earlier").select(
        "part", "earlier"
    )
    return frames.join(materialize_lookup(offsets), "part").selectExpr(
        "earlier + start_in_part AS start",
        "doc_ids",
        "doc_tokens",
        *simple8b.EncodedIds._fields,
    )


def _iter_encoded_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, simple8b.EncodedIds]]:
    for batch in batches:
        for frame in batch.to_pylist():
            yield frame, simple8b.EncodedIds(
                *(frame[name] for name in simple8b.EncodedIds._fields)
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the EOS id.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, encoded in _iter_encoded_frames(batches):
            offsets = sizes_to_offsets(frame["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(simple8b.decode(encoded), offsets),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_frames(spark, folder).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the range ``[start, stop)`` of the stream as rows of ``start`` and an ``ids`` array.

    Uses the block offsets to seek to the range and decodes only the blocks that overlap it.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame, encoded in _iter_encoded_frames(batches):
            start_in_frame = max(start - frame["start"], 0)
            ids = simple8b.decode(
                encoded, start_in_frame, min(stop - frame["start"], encoded.n_ids)
            )
            yield pa.record_batch(
                {"start": [frame["start"] + start_in_frame], "ids": [ids.astype(int)]}
            )

    overlap_condition = f"greatest(start, {start:d}) < least(start + n_ids, {stop:d})"
    frames = (
        _read_frames(spark, folder)
        .where(overlap_condition)
        .drop("doc_ids", "doc_tokens")
    )
    return frames.mapInArrow(decode_range, "start bigint, ids array<bigint>")
