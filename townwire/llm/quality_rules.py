"""Quality rules based on word counts, repetition and compression ratio bands.

The compression ratio of prose depends mainly on its length. Repetitive text falls below the
expected band, and random or encoded data lies above it. Ratios of fixed-size chunks catch bad
sections that a long document's overall ratio would hide. Evaluation takes one scan and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    sizes_to_offsets,
    count_per_segment,
    offsets_to_segment_ids,
    count_values,
)
from townwire.llm.tasks import text_udf
from townwire.llm.words import TokenizedTexts, split_words, to_object_array
from townwire.operators.joins import add_optimizer_barrier

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

_WHITE_SPACE = " \t\n\v\f\r"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CHUNK_COLUMNS = (
    "n_bytes",
    "n_chunks",
    "n_repetitive_chunks",
    "n_incompressible_chunks",
)
_RATIO_COLUMNS = ("ratio", "min_ratio", "max_ratio")


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable compression ratios (compressed size / UTF-8 size) by text length.

    ``limits`` holds ``(bytes, min ratio, max ratio)`` in ascending order of length. Limits are
    interpolated on log length between entries and held constant outside their range. The defaults
    are wide to cover prose in any script; use ``fit_bands`` for tighter ones. ``name`` is reported
    in the ``bands`` output column.
    """

    limits: tuple[tuple[float, float, float], ...] = (
        (16, 0.50, 2.00),
        (64, 0.45, 1.25),
        (256, 0.36, 0.98),
        (1024, 0.30, 0.74),
        (8192, 0.22, 0.64),
        (65536, 0.16, 0.58),
        (1048576, 0.10, 0.55),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.25
    name: str = "default"

    def at(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratios for the given sizes in bytes."""
        lengths, min_ratios, max_ratios = np.array(self.limits).T
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def evaluate_quality(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept`` and ``reason`` for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated 8-gram. A text fails
    the base rules if it has under 20 words or over 30% of them are in repeated 8-grams. It is also
    rejected if its compression ratio, or that of too many chunks, is outside the bands. The last
    chunk is aligned to the end of the text, and a text shorter than one chunk has no chunks.

    A null or empty text has counts of 0 and a ratio of 1, and fails. Ratio limits are inclusive.
    Long texts are not truncated, duplicate rows and null ids are evaluated like any other row,
    other columns are ignored, and empty input gives empty output.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_count_repeats(texts), **_measure_compression(texts, bands)
        )

    fields = [f"{name} bigint" for name in _COUNT_COLUMNS + _CHUNK_COLUMNS] + [
        f"{n} double" for n in _RATIO_COLUMNS
    ]
    metrics = text_udf(compute_metrics, f"struct<{', '.join(fields)}>")("text")
    too_short = F.col("n_words") < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    max_bad_chunks = F.col("n_chunks") * bands.max_bad_chunk_share
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.expr("ratio < min_ratio"), "repetitive")
        .when(F.expr("ratio > max_ratio"), "incompressible")
        .when(F.col("n_repetitive_chunks") > max_bad_chunks, "repetitive_chunks")
        .when(
            F.col("n_incompressible_chunks") > max_bad_chunks, "incompressible_chunks"
        )
    )
    doc_metrics = add_optimizer_barrier(
        docs.select("doc_id", metrics.alias("measures"))
    )
    return doc_metrics.select("doc_id", "measures.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *_CHUNK_COLUMNS,
        *_RATIO_COLUMNS,
        F.lit(bands.name).alias("bands"),
    )


def fit_bands(
    trusted_docs: DataFrame,
    tail_fraction: float = 0.005,
    margin: float = 0.05,
    min_documents: int = 50,
) -> CompressionBands:
    """Fit compression bands on all trusted documents that pass the base rules.

    Documents are bucketed by log2 length. For each bucket with at least ``min_documents``, the
    limits exclude ``tail_fraction`` of the ratios on each side and are then widened by ``margin``.
    If no bucket qualifies, the defaults are returned. Outside the fitted range, the upper limit is
    relaxed for shorter texts and the lower limit for longer ones.
    """
    bucket_stats = (
        evaluate_quality(trusted_docs)
        .filter("NOT base_failed")
        .groupBy(F.round(F.log2("n_bytes")).alias("octave"))
        .agg(
            F.percentile_approx("ratio", [tail_fraction, 1 - tail_fraction]),
            F.count("*").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    limits = tuple(
        (2**log2_length, min_ratio * (1 - margin), max_ratio * (1 + margin))
        for log2_length, (min_ratio, max_ratio), _ in sorted(bucket_stats.collect())
    )
    return (
        CompressionBands(_extrapolate_limits(limits), name="fitted")
        if limits
        else CompressionBands()
    )


def _extrapolate_limits(limits: tuple[tuple[float, float, float], ...]) -> tuple:
    """Extend fitted limits to the shorter and longer lengths that had too few documents.

    Shorter texts and chunks compress worse, so their maximum ratio is at least the default. Longer
    texts compress better, so their minimum ratio decreases in proportion to the default.
    """
    (min_length, short_min_ratio, short_max_ratio), default_bands = (
        limits[0],
        CompressionBands(),
    )
    max_length, long_min_ratio, long_max_ratio = limits[-1]
    scale = long_min_ratio / float(default_bands.at(max_length)[0])
    shorter_limits = [
        (length, short_min_ratio, max(max_ratio, short_max_ratio))
        for length, _, max_ratio in default_bands.limits
        if length < min_length
    ]
    longer_limits = [
        (length, min_ratio * scale, long_max_ratio)
        for length, min_ratio, _ in default_bands.limits
        if length > max_length
    ]
    return *shorter_limits, *limits, *longer_limits


def _count_repeats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    encoded = to_object_array(texts.cast(pa.binary()))
    n_symbols = np.array(
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded], int
    )
    word_chars = np.diff(sizes_to_offsets(word_lengths)[words.bounds])
    counts = (
        words.sizes,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )
    return dict(zip(_COUNT_COLUMNS, counts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    text_indices = offsets_to_segment_ids(line_lists.offsets.to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim(lines.dictionary, _WHITE_SPACE)).to_numpy() > 0
    )
    unique_keys, counts = count_values((text_indices << 32 | codes)[has_word[codes]])
    return np.bincount(unique_keys >> 32, counts - 1, len(texts)).astype(np.int64)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_ends = np.flatnonzero(words.places >= REPEAT_WINDOW - 1)
    hashes = (
        words.ngram_hashes(REPEAT_WINDOW) + words.owners.view(np.uint64) * GOLDEN_GAMMA
    )[ngram_ends]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_ends = ngram_ends[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_ends - offset] = True
    return count_per_segment(is_repeated, words.bounds)


def _measure_compression(
    texts: pa.Array, bands: CompressionBands
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    chunk_bytes = bands.chunk_bytes
    encoded = to_object_array(texts.cast(pa.binary()))
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    ratios = np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in encoded]
    )
    n_chunks = np.where(sizes >= chunk_bytes, -(-sizes // chunk_bytes), 0)
    chunks = (
        text[min(end, len(text)) - chunk_bytes : end]
        for text, count in zip(encoded, n_chunks.tolist())
        for end in range(chunk_bytes, (count + 1) * chunk_bytes, chunk_bytes)
    )
    chunk_ratios = np.array([len(compress(chunk)) for chunk in chunks]) / chunk_bytes
    min_ratio, max_ratio = bands.at(chunk_bytes)
    n_repetitive = count_per_segment(
        chunk_ratios < min_ratio, sizes_to_offsets(n_chunks)
    )
    n_incompressible = count_per_segment(
        chunk_ratios > max_ratio, sizes_to_offsets(n_chunks)
    )
    metrics = sizes, n_chunks, n_repetitive, n_incompressible, ratios, *bands.at(sizes)
    return dict(zip(_CHUNK_COLUMNS + _RATIO_COLUMNS, metrics))
