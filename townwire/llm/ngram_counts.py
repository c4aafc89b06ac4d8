"""Exact word n-gram counts for a corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token. Tokens and
n-grams are identified by 64-bit hashes.

Each task pre-aggregates its own texts and shuffles the counts as packed arrays, one per key bucket.
This is much cheaper than one row per n-gram. The bucket count scales with the input to keep buckets
small. When there are so many that each array would hold only a few n-grams, the counts are shuffled
in two stages instead, each with a fan-out of the square root of the bucket count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    count_values,
    from_binary_array,
)
from townwire.llm.tasks import release_memory, text_batches
from townwire.llm.words import hash_strings, split_words

BUCKET_TEXT_BYTES = 4 * 2**20
MAX_DIRECT_BUCKETS = 2**16
# The end token is the hash of a space, which can never be a word.
END = hash_strings(pa.array([" "])).view(np.int64).item()

_BATCHES_PER_COUNT = 3
_ARRAYS = {"histories": np.int64, "endings": np.int32, "counts": np.int32}
_PACKED = "bucket bigint, width tinyint, " + ", ".join(
    f"{name} binary" for name in _ARRAYS
)
_COUNTED = "width tinyint, history bigint, key bigint, count bigint"


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the offsets that delimit each text."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the history key and key of the n-gram ending at each token, for widths 2 to ``order``.

    The history key is the key of the preceding (n-1)-gram, or the width at the start of a text.
    """
    keys = tokens
    for width in range(2, order + 1):
        histories = lag_within_text(keys, offsets, width)
        keys = _extend_keys(histories, tokens >> 32)
        yield histories, keys


def lag_within_text(
    values: np.ndarray, offsets: np.ndarray, default: float
) -> np.ndarray:
    """Lag the values by one token, using ``default`` at the start of each text."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = default
    return lagged


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count all unigrams and every longer n-gram that occurs more than once.

    Returns the columns ``width``, ``history``, ``key`` and ``count``. A null or empty text
    contributes only the end token, and rows are not deduplicated.
    """
    texts = docs.select("text")
    buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BUCKET_TEXT_BYTES + 1
    n_salts = 1 if buckets <= MAX_DIRECT_BUCKETS else isqrt(buckets)
    coarse_buckets = -(-buckets // n_salts)
    packed = texts.mapInArrow(
        partial(_count_partition, order, coarse_buckets), f"{_PACKED}, sender bigint"
    )
    if n_salts > 1:

        def merge_and_rebucket(table: pa.Table) -> pa.Table:
            return pa.table(
                _Counts.unpack(table).summed().pack(coarse_buckets * n_salts)
            )

        salted = packed.withColumn("relay", F.col("sender") % n_salts)
        packed = salted.groupBy("bucket", "width", "relay").applyInArrow(
            merge_and_rebucket, _PACKED
        )
    return packed.groupBy("bucket", "width").applyInArrow(_merge_counts, _COUNTED)


@dataclass
class _Counts:
    """Counts for n-grams of one width. Unigrams store their token hash in ``histories``."""

    width: int
    histories: np.ndarray
    endings: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table) -> "_Counts":
        arrays = (
            from_binary_array(packed[name], dtype) for name, dtype in _ARRAYS.items()
        )
        return cls(packed["width"][0].as_py(), *arrays)

    @cached_property
    def keys(self) -> np.ndarray:
        return (
            self.histories
            if self.width == 1
            else _extend_keys(self.histories, self.endings)
        )

    def summed(self) -> "_Counts":
        """Sum the counts by n-gram key."""
        sort_indices = np.argsort(self.keys)
        starts = np.flatnonzero(run_start_mask(self.keys[sort_indices]))
        totals = np.add.reduceat(self.counts[sort_indices], starts, dtype=np.int64)
        first_indices = sort_indices[starts]
        return _Counts(
            self.width,
            self.histories[first_indices],
            self.endings[first_indices],
            totals,
        )

    def pack(self, buckets: int) -> dict[str, np.ndarray | pa.Array]:
        """Serialize to the ``_PACKED`` columns, with one row per non-empty bucket."""
        bucket_ids = self.keys % buckets
        sort_indices = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        used_buckets, sizes = count_values(bucket_ids)
        columns = {
            "bucket": used_buckets,
            "width": np.full(len(used_buckets), self.width, np.int8),
        }
        for name, dtype in _ARRAYS.items():
            columns[name] = to_binary_array(
                getattr(self, name)[sort_indices].astype(dtype), sizes_to_offsets(sizes)
            )
        return columns


def _extend_keys(histories: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from history keys and the upper 32 bits of each final token's hash."""
    return (histories.view(np.uint64) * GOLDEN_GAMMA).view(np.int64) + endings


def _count_texts(texts: pa.Array, order: int) -> Iterator[_Counts]:
    tokens, offsets = hash_tokens(texts)
    endings = (tokens >> 32).astype(np.int32)
    ones = np.ones(len(tokens), np.int8)
    yield _Counts(1, tokens, np.zeros_like(ones), ones).summed()
    for width, (histories, _) in enumerate(iter_ngram_keys(tokens, offsets, order), 2):
        yield _Counts(width, histories, endings, ones).summed()


def _count_partition(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for batch_group in batched(text_batches(batches), _BATCHES_PER_COUNT):
        for counts in _count_texts(
            pa.concat_arrays([batch["text"] for batch in batch_group]), order
        ):
            columns = counts.pack(buckets)
            yield pa.record_batch(
                columns | {"sender": np.full_like(columns["bucket"], partition_id)}
            )
    release_memory()


def _merge_counts(packed: pa.Table) -> pa.Table:
    """Merge partial counts for one bucket and width, dropping singletons other than unigrams."""
    totals = _Counts.unpack(packed).summed()
    keep_indices = np.flatnonzero((totals.counts > 1) | (totals.width == 1))
    return pa.table(
        {
            "width": np.full(len(keep_indices), totals.width, np.int8),
            "history": totals.histories[keep_indices],
            "key": totals.keys[keep_indices],
            "count": totals.counts[keep_indices],
        }
    )
