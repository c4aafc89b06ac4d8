"""Pack documents into fixed-length training sequences with little padding.

Only documents longer than the window are split, into full windows plus a remainder.
``packing_plan`` turns the histogram of piece lengths into patterns, and each piece is assigned a
position based on its rank among pieces of the same length. Token ids are shuffled only when the
sequences are assembled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from townwire.llm.packing_plan import Pattern, plan_patterns
from townwire.llm.tasks import text_batches
from townwire.llm.tokens import TOKEN_ID_DTYPE, broadcast_encoder
from townwire.operators.ordering import number_rows
from townwire.session import work_folder

WINDOW = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_LANE_COLUMNS = (
    "lane_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
    "abreast",
)


@dataclass(frozen=True)
class Packing:
    """Tokenized ``pieces`` and their sequence assignments (``places``), both keyed by ``piece``.

    Token ``ids`` are always stored as binary: little-endian unsigned 32-bit integers.
    """

    pieces: DataFrame
    places: DataFrame
    window: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return the given columns of each piece, followed by its ``sequence_id`` and ``offset``."""
        return (
            self.pieces.select("piece", *columns)
            .join(self.places, "piece")
            .drop("piece")
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
        pieces = F.expr(
            "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
        )
        grouped = (
            self.placed("doc_id", "length", "ids").groupBy("sequence_id").agg(pieces)
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        )
        padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        return grouped.select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, self.window * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    tokenizer_file: str | None = None,
) -> Packing:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``window`` tokens.

    Each piece has ``doc_id``, ``start`` (within its document), ``length``, ``doc_tokens`` and
    ``ids``. Sequences are numbered from 0, and their pieces are contiguous from offset 0.

    A null or empty text produces only ``end_id``. Rows are not deduplicated, and rows with a null
    ``doc_id`` are packed like any other. Pieces of equal length are assigned in ``doc_id`` order.
    Other columns are ignored, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    split_docs = _split_into_pieces(docs, end_id, window, tokenizer_file)
    split_docs = split_docs.withColumn("piece", F.monotonically_increasing_id())
    # Use zstd: half of the token id bytes are zero, which the default codec barely exploits.
    split_docs.write.parquet(folder := work_folder(spark, "pieces"), compression="zstd")
    pieces = spark.read.schema(split_docs.schema).parquet(folder)
    return Packing(pieces, _place(pieces.drop("ids", "doc_tokens"), window), window)


def _split_into_pieces(
    docs: DataFrame, end_id: int, window: int, tokenizer_file: str | None
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // window)
            doc_indices = offsets_to_segment_ids(sizes_to_offsets(n_pieces))
            starts = ranges(0, n_pieces) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def _place(pieces: DataFrame, window: int) -> DataFrame:
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    rank_ranges = pieces.sparkSession.createDataFrame(
        _build_lanes(plan_patterns(histogram))
    )
    ranked = number_rows(pieces, "length", ["doc_id", "start", "piece"], "rank")
    join_condition = F.expr(
        "length = lane_length AND rank BETWEEN first_rank AND last_rank"
    )
    return ranked.join(F.broadcast(rank_ranges), join_condition).selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) DIV abreast AS sequence_id",
        "first_offset + (rank - first_rank) % abreast * length AS offset",
    )


def _build_lanes(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with one lane per pattern run: the range of piece ranks that fills it.

    Ranks are per piece length. The window size bounds the number of rows.
    """
    lanes = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += count * pattern.repeats
            lanes.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    offset,
                    count,
                )
            )
            offset += count * length
        sequence_id += pattern.repeats
    return pa.table(
        dict(
            zip(
                _LANE_COLUMNS,
                np.array(lanes, np.int64).reshape(-1, len(_LANE_COLUMNS)).T,
            )
        )
    )
