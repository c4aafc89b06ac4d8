"""Helpers for running vectorised Python on texts in Spark tasks, in batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from townwire.llm.arrays import slice_by_size

# Processing a batch takes roughly 20 times its text size in memory.
BATCH_BYTES = 3 * 2**20

SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``BATCH_BYTES`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS so that an idle process does not retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function(texts, *other_columns)`` as an Arrow UDF, passing null texts as ``''``."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_columns = batch if isinstance(batch, tuple) else [batch]
            columns = texts.fill_null(""), *other_columns
            for row_slice in text_slices(columns[0]):
                yield function(*(column[row_slice] for column in columns))
        release_memory()

    return F.arrow_udf(apply, return_type)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches of bounded size, replacing null ``text`` with ``''``."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        filled = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        yield from (filled[row_slice] for row_slice in text_slices(texts) if len(texts))
    release_memory()


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches of ``batch_size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= batch_size:
            combined, n_to_emit = (
                pa.concat_batches(buffer),
                n_buffered - n_buffered % batch_size,
            )
            yield from (
                combined[start : start + batch_size]
                for start in range(0, n_to_emit, batch_size)
            )
            buffer = [combined[n_to_emit:]]
            n_buffered = n_buffered - n_to_emit
    if n_buffered:
        yield pa.concat_batches(buffer)


class WorkerCache:
    """Cache of an object built once per Python worker from broadcast data and reused across tasks.

    The object is stored on the worker's copy of the broadcast, so Spark frees it when the worker
    moves on to other work. ``data`` must contain only plain types, because this package's classes
    are shipped to workers only with ``factory``.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
