"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each little-endian 64-bit word are its selector, which sets how many
equal-width values fill the other 60 bits, starting from the low bits. Ids are stored as ``id + 1``.
The value 0 is an escape code: the id is the next entry in a separate list of 32-bit integers, so a
rare large id does not widen the slots of its neighbours. Each block of ``BLOCK_SIZE`` ids starts a
new word and has offsets into both lists, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from townwire.llm.arrays import sizes_to_offsets, filter_offsets

BLOCK_SIZE = 480
WORD_DTYPE = np.dtype("<u8")
VALUE_DTYPE = np.dtype("<u4")

# Values per word and their bit width, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_MAX_ESCAPED_SHARE = 0.02


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Each offset array has one entry per block plus a final end offset."""

    n_ids: int
    words: bytes
    escapes: bytes
    word_offsets: bytes
    escape_offsets: bytes


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode any number of unsigned 32-bit ids."""
    values = ids.astype(np.uint64) + 1
    widths = np.frexp(values)[1].astype(np.uint8)
    is_escaped = widths > _common_width(widths)
    values[is_escaped] = widths[is_escaped] = 0
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    best_selectors = _densest_selectors(widths)
    starts = _word_starts(best_selectors, block_offsets)
    selectors = best_selectors[starts]
    words = selectors.astype(WORD_DTYPE) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_indices, shifts = _slots(selector, starts[word_indices])
        words[word_indices] |= np.bitwise_or.reduce(values[value_indices] << shifts)
    aux_arrays = (
        ids[is_escaped],
        np.searchsorted(starts, block_offsets),
        filter_offsets(is_escaped, block_offsets),
    )
    return EncodedIds(
        len(ids),
        words.tobytes(),
        *(array.astype(VALUE_DTYPE).tobytes() for array in aux_arrays)
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, unpacking only the blocks containing them."""
    stop = encoded.n_ids if stop is None else stop
    block_bounds = [start // BLOCK_SIZE, -(-stop // BLOCK_SIZE)]
    word_range = slice(*np.frombuffer(encoded.word_offsets, VALUE_DTYPE)[block_bounds])
    escape_range = slice(
        *np.frombuffer(encoded.escape_offsets, VALUE_DTYPE)[block_bounds]
    )
    words = np.frombuffer(encoded.words, WORD_DTYPE)[word_range]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_indices, shifts = _slots(selector, starts[word_indices])
        values[value_indices] = (words[word_indices] >> shifts) & (
            2 ** int(WIDTHS[selector]) - 1
        )
    ids = (values - 1).astype(VALUE_DTYPE)
    ids[values == 0] = np.frombuffer(encoded.escapes, VALUE_DTYPE)[escape_range]
    return ids[start % BLOCK_SIZE :][: stop - start]


def _slots(selector: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return value indices and bit shifts, one row per slot, for words beginning at ``starts``."""
    slots = np.arange(COUNTS[selector])[:, None]
    return starts + slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _common_width(widths: np.ndarray) -> int:
    """Return the smallest slot width that escapes at most ``_MAX_ESCAPED_SHARE`` of the values."""
    cumulative_counts = np.cumsum(np.bincount(widths, minlength=_PAYLOAD_BITS + 1))[
        WIDTHS
    ]
    return int(
        WIDTHS[np.argmax(cumulative_counts >= (1 - _MAX_ESCAPED_SHARE) * len(widths))]
    )


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block."""
    sentinel_width = _PAYLOAD_BITS + 1
    blocks = np.pad(
        widths, (0, -len(widths) % BLOCK_SIZE), constant_values=sentinel_width
    ).reshape(-1, BLOCK_SIZE)
    lookahead = np.pad(blocks, ((0, 0), (0, COUNTS[0])), constant_values=sentinel_width)
    selectors = np.full(blocks.shape, len(COUNTS), np.uint8)
    max_widths, n_scanned = np.zeros_like(blocks), 0
    # If a selector fits, so does every selector that holds fewer values.
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        for offset in range(n_scanned, count):
            np.maximum(
                max_widths, lookahead[:, offset : offset + BLOCK_SIZE], out=max_widths
            )
        fits, n_scanned = max_widths <= width, count
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(widths)]


def _word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return each word's start position, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
