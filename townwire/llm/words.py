"""Tokenize batches of texts into dictionary-encoded integer arrays."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from townwire.llm.arrays import (
    sizes_to_offsets,
    filter_offsets,
    mix,
    offsets_to_segment_ids,
    ranges,
)
from townwire.llm.tasks import text_slices

SPACE = ord(" ")


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy object array."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    encoded = to_object_array(values.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return ranges(0, self.sizes)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def ngram_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram ending at each word, truncated at its text's start."""
        multipliers = mix(np.arange(width, dtype=np.uint64)) | 1
        result = self.hashes.copy()
        for lag in range(1, width):
            result[lag:] += (
                self.hashes[:-lag] * multipliers[lag] * (self.places[lag:] >= lag)
            )
        return result


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(tokens.value_lengths().to_numpy())
    is_word = codes != encoded.dictionary.index("").as_py()
    return TokenizedTexts(
        encoded.dictionary, codes[is_word], filter_offsets(is_word, offsets)
    )


def normalize_code_points(text: str) -> np.ndarray:
    """Return one code point per character: lowercased if alphanumeric, otherwise a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = SPACE
    for character in map(chr, np.flatnonzero(lookup).tolist()):
        if character.isalnum():
            lookup[ord(character)] = ord(character.lower()[0])
    return lookup[code_points]


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words."""

    def normalize(chunk: pa.Array) -> pa.Array:
        text = (
            normalize_code_points("".join(to_object_array(chunk)))
            .tobytes()
            .decode("utf-32-le")
        )
        offsets = sizes_to_offsets(pc.utf8_length(chunk).to_numpy()).tolist()
        return pa.array(
            [text[start:stop] for start, stop in pairwise(offsets)], pa.string()
        )

    return split_words(
        pa.concat_arrays([normalize(texts[part]) for part in text_slices(texts)])
    )


class WordCache:
    """Cache the results of an expensive per-word function across batches.

    When full, the cache evicts its newest half, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def values_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's value, computing it on a cache miss. Words must be distinct."""
        vocabulary = vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        values = self._values.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
