"""A log-frequency Bloom filter: approximate counts for 64-bit keys, without storing the keys.

Follows Talbot and Osborne, "Smoothed Bloom filter language models" (2007). Each count is quantized
to level ``1 + floor(log2(count))``, and its key is inserted once per level up to that. A lookup
probes successive levels until one is absent, so a level is never underestimated, and is
overestimated by ``d`` with probability about ``0.03 ** d``. Absent keys far outnumber present ones,
so the first level uses three insertions, giving a false positive rate of about 1 in 20,000.

The filter is sized to its contents. All bits for a key fall in one *segment*, so tasks can build
segments independently. Lookups can probe the whole filter in memory or shuffle keys to their
segments, with identical results. The bits for one insertion share a 64-bit word, so each probe is
a single memory access.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sizes_to_offsets,
    mix,
    ranges,
    slice_by_size,
    count_values,
    from_binary_array,
)
from townwire.llm.corpus import stage_and_clean_shuffle
from townwire.llm.tasks import rebatch

BITS_PER_INSERTION = 8
EXTRA_INSERTIONS = 2
MIN_SEGMENT_WORDS = 2**13
MAX_SEGMENT_WORDS = 2**21
# Lookup request schema: one row per text block and segment, with keys packed at four bytes each.
QUESTIONS = "block bigint, segment bigint, fingerprints binary"

_KEYS_AT_ONCE = 2**19
# Maps 12 hash bits (two 6-bit positions) to a 64-bit mask with those positions set.
_BIT_PAIRS = np.array(
    [1 << (pair // 64) | 1 << (pair % 64) for pair in range(2**12)], np.uint64
)


def quantize_count(count: str) -> Column:
    """Quantize a positive count to its level, which equals its bit length."""
    return F.length(F.bin(count)).alias("level")


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0)


@dataclass(frozen=True)
class Layout:
    """Filter dimensions. A key's *address* is its segment ID followed by a 32-bit fingerprint."""

    n_segments: int
    segment_words: int

    @classmethod
    def holding(cls, n_insertions: int) -> "Layout":
        """Create a layout sized for ``n_insertions``.

        Segment size grows with the segment count, so each lookup request still batches many keys.
        """
        n_words = n_insertions * BITS_PER_INSERTION // 64
        segment_words = min(
            max(16 * isqrt(n_words), MIN_SEGMENT_WORDS), MAX_SEGMENT_WORDS
        )
        return cls(n_words // segment_words + 1, segment_words)

    @property
    def n_bytes(self) -> int:
        return 8 * self.n_segments * self.segment_words

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix(keys.view(np.uint64))
        return (
            (hashes >> 32) * self.n_segments >> 32 << 32 | hashes & 0xFFFFFFFF
        ).view(int)

    def build_segment(self, fingerprints: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Build a segment's bit array by inserting each fingerprint up to its level."""
        words = np.zeros(self.segment_words, np.uint64)
        insertion_counts = levels + EXTRA_INSERTIONS
        for chunk in slice_by_size(insertion_counts, _KEYS_AT_ONCE):
            repeated = np.repeat(
                fingerprints[chunk].astype(np.uint64), insertion_counts[chunk]
            )
            np.bitwise_or.at(
                words, *self._insertions(repeated, ranges(0, insertion_counts[chunk]))
            )
        return words

    def probe(self, words: np.ndarray, addresses: np.ndarray) -> np.ndarray:
        """Return the level at each address, or 0 if absent. Bare fingerprints map to segment 0."""
        levels = np.zeros(len(addresses), np.int8)
        active = np.arange(len(addresses))
        offsets = (addresses >> 32) * self.segment_words
        fingerprints = (addresses & 0xFFFFFFFF).view(np.uint64)
        for insertion_index in range(63 + EXTRA_INSERTIONS):
            word_indices, masks = self._insertions(
                fingerprints[active], np.array([insertion_index])
            )
            active = active[words[offsets[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = max(insertion_index + 1 - EXTRA_INSERTIONS, 0)
        return levels

    def _insertions(
        self, fingerprints: np.ndarray, insertion_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each insertion's word index within the segment and its mask of up to four bits."""
        hashes = mix(
            fingerprints + insertion_indices.astype(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        masks = _BIT_PAIRS[hashes & 0xFFF] | _BIT_PAIRS[hashes >> 12 & 0xFFF]
        return (hashes >> 24 & 0xFFFFFFFF) * self.segment_words >> 32, masks


@dataclass(frozen=True)
class FrequencyFilter:
    """A filter stored as a ``segments`` DataFrame with the ``bits`` of each non-empty segment."""

    layout: Layout
    segments: DataFrame

    def words(self) -> np.ndarray:
        """Collect the whole filter to the driver. Requires ``layout.n_bytes`` of memory."""
        words = np.zeros((self.layout.n_segments, self.layout.segment_words), np.uint64)
        for segment, bits in self.segments.toLocalIterator(prefetchPartitions=True):
            words[segment] = np.frombuffer(bits, np.uint64)
        return words.ravel()

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``block``, ``segment`` and packed ``levels`` (one per key) for each request.

        ``requests`` has the ``QUESTIONS`` schema. Each task loads one segment and streams through
        the requests for it.
        """
        layout = self.layout

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = np.zeros(layout.segment_words, np.uint64)
            for batch in batches:
                if batch["block"].null_count:
                    words = from_binary_array(batch["bits"][:1], np.uint64)
                    batch = batch[1:]
                fingerprints = batch["fingerprints"]
                levels = layout.probe(
                    words, from_binary_array(fingerprints, np.uint32).astype(np.int64)
                )
                offsets = sizes_to_offsets(
                    pc.binary_length(fingerprints).to_numpy() // np.uint32().itemsize
                )
                responses = batch.select(["block", "segment"])
                yield responses.append_column(
                    "levels", to_binary_array(levels, offsets)
                )

        return (
            self.segments.unionByName(requests, allowMissingColumns=True)
            .repartitionById(layout.n_segments, F.col("segment").cast("int"))
            .sortWithinPartitions(F.asc_nulls_first("block"))
            .mapInArrow(probe_partition, "block bigint, segment bigint, levels binary")
        )


def build_lookup_requests(block: int, addresses: np.ndarray) -> pa.Table:
    """Build a block's lookup requests (``QUESTIONS`` schema) from sorted addresses."""
    columns = _group_by_segment(addresses)
    return pa.table({"block": np.full_like(columns["segment"], block), **columns})


def read_lookup_responses(responses: pa.Table) -> np.ndarray:
    """Return the levels from a block's responses, in the order of the requested addresses."""
    return from_binary_array(responses.sort_by("segment")["levels"], np.int8)


def build_filter(counts: DataFrame) -> FrequencyFilter:
    """Build a filter from rows of ``key`` and positive ``count``. The input is scanned twice."""
    levels = counts.select("key", quantize_count("count"))
    layout = Layout.holding(
        levels.agg(F.sum(F.col("level") + EXTRA_INSERTIONS)).first()[0] or 0
    )

    def pack_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _KEYS_AT_ONCE):
            order = np.argsort(addresses := layout.addresses(batch["key"].to_numpy()))
            sorted_levels = batch["level"].to_numpy()[order].astype(np.int8)
            yield pa.record_batch(
                _group_by_segment(addresses[order], levels=sorted_levels)
            )

    def build_segment_row(group: pa.Table) -> pa.Table:
        unpacked = from_binary_array(
            group["fingerprints"], np.uint32
        ), from_binary_array(group["levels"], np.int8)
        bits = layout.build_segment(*unpacked).tobytes()
        return pa.table({"segment": group["segment"][:1], "bits": [bits]})

    packed = levels.mapInArrow(
        pack_by_segment, "segment bigint, fingerprints binary, levels binary"
    )
    segments = packed.groupBy("segment").applyInArrow(
        build_segment_row, "segment bigint, bits binary"
    )
    return FrequencyFilter(layout, stage_and_clean_shuffle(segments))


def _group_by_segment(
    addresses: np.ndarray, **extra_columns: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Pack sorted addresses and any aligned columns into one row of binary values per segment."""
    segments, sizes = count_values(addresses >> 32)
    arrays = {"fingerprints": addresses.astype(np.uint32), **extra_columns}
    packed = {
        name: to_binary_array(values, sizes_to_offsets(sizes))
        for name, values in arrays.items()
    }
    return {"segment": segments, **packed}
