"""Split texts into windows, train zstandard dictionaries and compute compressed lengths."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from townwire.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from townwire.llm.words import WordCache, TokenizedTexts, to_object_array

# A single word is too short for a dictionary match to save bytes, so wrap it in these delimiters.
OPENING, CLOSING = b"<[{(", b")}]>"
PASSAGE_WORDS, PASSAGE_STRIDE = 8, 4
DICTIONARY_BYTES = 2**16

# Size of the segments the trainer copies. Shorter segments would split many windows.
_SEGMENT_BYTES = 1024
_MIN_SAMPLES = 16
# The three repeat offsets that end a trained dictionary's header (RFC 8878).
_END_OF_HEADER = np.array([1, 4, 8], "<u4").tobytes()

Lengths = tuple[np.ndarray, np.ndarray, np.ndarray]


def word_windows(words: pa.Array) -> np.ndarray:
    return np.array(
        [OPENING + word + CLOSING for word in to_object_array(words.cast(pa.binary()))],
        object,
    )


def join_word_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Join the words in each ``[start, stop)`` span into a space-separated byte string."""
    span_words = words.vocabulary.take(words.codes[ranges(starts, stops - starts)])
    joined = pc.binary_join(
        to_list_array(span_words, sizes_to_offsets(stops - starts)), " "
    )
    return to_object_array(joined.cast(pa.binary()))


def passage_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding-window passages covering all texts, with per-text offsets."""
    n_extra_windows = -(-np.maximum(words.sizes - PASSAGE_WORDS, 0) // PASSAGE_STRIDE)
    offsets = sizes_to_offsets(n_extra_windows + (words.sizes > 0))
    text_ids = offsets_to_segment_ids(offsets)
    starts = words.bounds[text_ids] + ranges(0, np.diff(offsets)) * PASSAGE_STRIDE
    stops = np.minimum(starts + PASSAGE_WORDS, words.bounds[text_ids + 1])
    return join_word_spans(words, starts, stops), offsets


@dataclass(frozen=True)
class Dictionaries:
    """Raw toxic and ordinary dictionaries, without the entropy tables that would bias lengths."""

    toxic: bytes = b""
    ordinary: bytes = b""

    @classmethod
    def train(cls, toxic: np.ndarray, ordinary: np.ndarray) -> "Dictionaries":
        """Train a dictionary on each set of windows. An empty set gives an empty dictionary."""
        return cls(_train_zstd_dictionary(toxic), _train_zstd_dictionary(ordinary))


def _train_zstd_dictionary(windows: np.ndarray) -> bytes:
    if not len(windows):
        return b""
    # The trainer needs a minimum number of samples. Repeating all of them keeps the distribution.
    samples = windows.tolist() * ceil(_MIN_SAMPLES / len(windows))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=_SEGMENT_BYTES, d=8, split_point=1, level=1
    )
    return dictionary.as_bytes().partition(_END_OF_HEADER)[2]


def make_compressor(
    content: bytes, strategy: int = zstandard.STRATEGY_BTLAZY2
) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor with minimal framing, as headers would dominate a window."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=strategy,
        window_log=18,
        hash_log=17,
        chain_log=18,
        search_log=8,
        min_match=4,
    )
    # Pad the dictionary because a match cannot start in its last eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class WindowLengths:
    """Compute compressed window lengths under both dictionaries, with per-text offsets.

    Words repeat, so their lengths are cached. Most of a passage is ordinary even in a toxic text,
    so the toxic passage dictionary is concatenated with the ordinary one. Passages that the toxic
    dictionary alone does not compress are skipped and get lengths of 0.
    """

    def __init__(self, words: Dictionaries, passages: Dictionaries):
        combined = passages.toxic + passages.ordinary
        self._for_words = make_compressor(words.toxic), make_compressor(words.ordinary)
        self._for_passages = make_compressor(combined), make_compressor(
            passages.ordinary
        )
        self._screen = make_compressor(passages.toxic, zstandard.STRATEGY_DFAST)
        self._known = WordCache(self._measure_words)

    def of_words(self, words: TokenizedTexts) -> Lengths:
        toxic, ordinary = self._known.values_of(words.vocabulary).flatten()
        return (
            toxic.to_numpy()[words.codes],
            ordinary.to_numpy()[words.codes],
            words.bounds,
        )

    def of_passages(self, words: TokenizedTexts) -> Lengths:
        windows, offsets = passage_windows(words)
        is_candidate = _lengths(self._screen, windows) < np.fromiter(
            map(len, windows), np.int32
        )
        lengths = np.zeros((2, len(windows)), np.int32)
        lengths[:, is_candidate] = [
            _lengths(c, windows[is_candidate]) for c in self._for_passages
        ]
        return *lengths, offsets

    def _measure_words(self, words: pa.Array) -> pa.Array:
        windows = word_windows(words)
        toxic, ordinary = (_lengths(c, windows) for c in self._for_words)
        return to_struct_array(toxic=toxic, ordinary=ordinary)


def _lengths(compressor: zstandard.ZstdCompressor, windows: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int32, len(windows)
    )
