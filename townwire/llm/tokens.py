"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
import string
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from townwire.llm.tasks import WorkerCache
from townwire.llm.words import WordCache, split_words, to_object_array

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Synthetic text for checking whether a tokenizer treats whitespace only as a word separator.
_PROBE_TEXT = " A  probe's\ttext:\n\n12 34\r\nof\vmany\fparts , \N{COMBINING ACUTE ACCENT}or not ? ! "
_ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Encodes batches of texts as token ids.

    If the tokenizer encodes whitespace-separated words independently, each distinct word is encoded
    once and cached, which gives the same ids several times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode_text(word)
        ]
        can_cache_words = per_word_ids == self._encode_text(_PROBE_TEXT)
        self._encode_word = self._with_shortcut()
        self._cache = WordCache(self._encode_words) if can_cache_words else None

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``eos_id`` after each text, and the per-text offsets."""
        if self._cache is None:
            id_lists = pa.array(
                map(self._encode_text, to_object_array(texts)), _ID_LIST_TYPE
            )
            offsets = id_lists.offsets.to_numpy()
        else:
            words = split_words(texts)
            id_lists = self._cache.values_of(words.vocabulary).take(words.codes)
            offsets = id_lists.offsets.to_numpy()[words.bounds]
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(len(offsets))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._encode_word, to_object_array(words)),
            _ID_LIST_TYPE,
            size=len(words),
        )

    def _with_shortcut(self) -> Callable[[str], list[int]]:
        """Build a word encoder whose fast path sends letters directly to the tokenizer's model.

        Normalization and pre-tokenization cost three times as much as the merges, so their output
        is precomputed per letter. Falls back to the full pipeline if the ids differ on probe words.
        """
        tokenizer = self._tokenizer
        fallback = self._encode_text
        letter_mapping = _build_letter_mapping(tokenizer)
        letters = "".join(map(chr, letter_mapping))
        if not letters:
            return fallback
        match_simple_word = re.compile(
            f"([{letters}]+)([{re.escape(string.punctuation)}]*)"
        ).fullmatch
        tokenize = tokenizer.model.tokenize
        encode_suffix = lru_cache(2**12)(fallback)

        def encode_word(word: str) -> list[int]:
            if not (match := match_simple_word(word)):
                return fallback(word)
            return [
                token.id for token in tokenize(match[1].translate(letter_mapping))
            ] + encode_suffix(match[2])

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_words = [f"{letter}A{letter}" for letter in letters]
        probe_words += (
            f"a{suffix}" for suffix in (*string.punctuation, *added_tokens, letters)
        )
        return (
            encode_word
            if all(encode_word(word) == fallback(word) for word in probe_words)
            else fallback
        )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin, Greek and Cyrillic letter to its normalized, pre-tokenized form."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    cased_codepoints = (
        codepoint
        for codepoint in range(0x530)
        if unicodedata.category(chr(codepoint)) in ("Ll", "Lu")
    )
    pre_tokens = {
        codepoint: pre_tokenize(normalize(chr(codepoint)))
        for codepoint in cased_codepoints
    }
    return {
        codepoint: tokens[0][0]
        for codepoint, tokens in pre_tokens.items()
        if len(tokens) == 1
    }


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> WorkerCache:
    """Broadcast an ``Encoder`` to the executors. The file only needs to exist on the driver.

    Defaults to ``DEFAULT_VOCABULARY`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return WorkerCache(spark, Encoder, path.read_text(encoding="utf-8"))
