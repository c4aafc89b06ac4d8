"""Approximate search for benchmark passages in a batch of texts.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` q-grams with that occurrence, on ``k + 1`` adjacent diagonals. Each
item's q-grams are indexed once, and shared q-grams are counted in a sliding window along
half-overlapping bands of ``2 * (k + 1)`` diagonals. Only passages whose window reaches the
threshold are aligned. The filter has no false negatives at any offset. See Rasmussen et al.,
"Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from townwire.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix,
    offsets_to_segment_ids,
    ranges,
    slice_by_size,
    count_values,
)
from townwire.llm.words import SPACE, normalize_code_points

# Separator code point. It never occurs in normalized text, so it matches nothing.
_GAP = 0
_STRETCH = 2**17
_MAX_TABLE_BITS = 23
_HITS_AT_ONCE = 2**20
_PASSAGES_AT_ONCE = 2**16
# Maximum number of adjacent passages pruned together when their shared substring has no match.
_NEIGHBOURS = 32
# Number of characters between checks that terminate alignments with too many edits.
_STEPS = 16
# A match's edges are included in its span only if they have more characters per edit than this.
_CHARACTERS_PER_EDIT = 3


@dataclass(frozen=True)
class MatchRule:
    """Match criteria, measured in characters of normalized text.

    Normalization (folding) lowercases text and collapses each run of non-alphanumeric characters
    into one space. A passage is any substring of an item with ``passage`` characters, or the whole
    item if it is shorter. A text matches a passage if it has a substring within ``error_rate``
    edits per character. Items shorter than ``min_length`` are too generic for fuzzy matching, so
    they require an exact match of their word sequence.
    """

    passage: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 32

    def __post_init__(self):
        lengths = np.arange(self.min_length, self.passage + 1)
        if not (
            1 <= self.q <= 8 and len(lengths) and self.shared_qgrams(lengths).min() > 0
        ):
            raise ValueError(
                "q must be from 1 to 8, and leave every copy of a passage a q-gram."
            )

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def _normalize_item(item: str) -> str:
    return " ".join(normalize_code_points(item).tobytes().decode("utf-32-le").split())


def _to_code_points(folded: str) -> np.ndarray:
    return np.frombuffer(folded.encode("utf-32-le"), np.uint32)


def _pieces(item: str, passage: int) -> list[str]:
    """Split an item into pieces that cover all its distinct passages, skipping long repeats.

    Otherwise every q-gram of a repetitive text would hit every position of a repetitive item.
    """
    hashes = (
        hash(item[i : i + passage]) for i in range(max(len(item) - passage, 0) + 1)
    )
    first_indices = np.sort(
        np.unique(np.fromiter(hashes, np.int64), return_index=True)[1]
    )
    runs = np.split(first_indices, np.flatnonzero(np.diff(first_indices) > passage) + 1)
    return [item[run[0] : run[-1] + passage] for run in runs]


class _ShortItems:
    """An exact whole-word matcher for normalized items shorter than ``min_length``."""

    def __init__(self, items: Sequence[str], min_length: int):
        self._numbers = defaultdict(list)
        self._word_counts = set()
        hash_sums = []
        for item_id, item in enumerate(map(_to_code_points, items)):
            if 0 < len(item) < min_length:
                self._numbers[item.tobytes()].append(item_id)
                self._word_counts.add(np.count_nonzero(item == SPACE) + 1)
                hash_sums.append(mix(item.astype(np.uint64)).sum())
        self._is_used = np.zeros(256 * len(hash_sums) + 1, bool)
        self._is_used[np.array(hash_sums, np.uint64) % len(self._is_used)] = True

    def matches(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the items, starts, ends and edits of matches in normalized, ``_GAP``-padded text.

        Word sequences are prefiltered by the sum of their character hashes before the exact lookup.
        """
        if not self._numbers:
            return
        starts, ends = (
            (np.flatnonzero(np.diff(code_points > SPACE)) + 1).reshape(-1, 2).T
        )
        prefix_sums = np.cumsum(mix(code_points.astype(np.uint64)))
        start_sums = prefix_sums[starts - 1]
        end_sums = prefix_sums[ends - 1]
        for n_words in self._word_counts:
            span_end_sums = end_sums[n_words - 1 :]
            slots = (span_end_sums - start_sums[: len(span_end_sums)]) % len(
                self._is_used
            )
            candidates = np.flatnonzero(self._is_used[slots])
            matches = [
                (item_id, start, end, 0)
                for start, end in zip(
                    starts[candidates].tolist(), ends[candidates + n_words - 1].tolist()
                )
                for item_id in self._numbers.get(code_points[start:end].tobytes(), ())
            ]
            yield np.array(matches, np.int64).reshape(-1, 4).T


class PassageIndex:
    """A hash index over the q-grams of benchmark items.

    Internally, each of an item's ``_pieces`` is treated as a separate item.
    """

    def __init__(self, items: Sequence[str], rule: MatchRule):
        normalized = [_normalize_item(item) for item in items]
        self._rule = rule
        self._half_band = int(rule.edits(rule.passage)) + 1
        self._short = _ShortItems(normalized, rule.min_length)
        item_pieces = [
            _pieces(item, rule.passage) if len(item) >= rule.min_length else []
            for item in normalized
        ]
        self._whole_items = offsets_to_segment_ids(
            sizes_to_offsets(list(map(len, item_pieces)))
        )
        sizes = np.array(
            [len(piece) for pieces in item_pieces for piece in pieces], np.int64
        )
        self._points = _to_code_points("".join(map("".join, item_pieces)) + chr(_GAP))
        self._starts = sizes_to_offsets(sizes)
        self._lengths = np.minimum(sizes, rule.passage)
        self._n_passages = sizes - self._lengths + 1
        self._needed = rule.shared_qgrams(self._lengths)
        n_qgrams = sizes - rule.q + 1
        self._bits = min(int(n_qgrams.sum()).bit_length() + 3, _MAX_TABLE_BITS)
        slots = self._slots(self._points).astype(np.int32)[
            ranges(self._starts[:-1], n_qgrams)
        ]
        order = np.argsort(slots).astype(np.int32)
        self._owners = offsets_to_segment_ids(sizes_to_offsets(n_qgrams)).astype(
            np.int32
        )[order]
        self._offsets = ranges(0, n_qgrams).astype(np.int32)[order]
        self._bounds = np.zeros(2**self._bits + 1, np.int32)
        np.add.at(self._bounds, slots + 1, 1)
        self._is_used = self._bounds[1:] > 0
        np.cumsum(self._bounds, out=self._bounds)

    def search(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, int]]]:
        """Return each text's matches as ``(item, start, end, edits)``.

        Offsets are in code points of the original text. Overlapping passages of an item are merged
        into one match with the lowest edit count. The span excludes unrelated surrounding
        characters, even if they would fit within the edit budget.
        """
        code_points, offset_map, text_starts = self._fold(texts)
        unique_matches = set()
        for items, starts, ends, edits in self._matches(code_points):
            text_ids = np.searchsorted(text_starts, offset_map[ends - 1], "right") - 1
            starts = offset_map[starts] - text_starts[text_ids]
            ends = offset_map[ends - 1] + 1 - text_starts[text_ids]
            unique_matches.update(
                map(
                    tuple,
                    np.column_stack([text_ids, items, starts, ends, edits]).tolist(),
                )
            )
        results = [[] for _ in texts]
        for text_id, item, start, end, edits in sorted(unique_matches):
            text_matches = results[text_id]
            start = max(start, 0)
            end = min(end, len(texts[text_id]))
            if (
                text_matches
                and text_matches[-1][0] == item
                and start <= text_matches[-1][2]
            ):
                _, start, prev_end, prev_edits = text_matches.pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            text_matches.append((item, start, end, edits))
        return results

    def _fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate the texts, with separators too wide for a match to cross.

        Returns the code points, their original offsets and each text's original start offset.
        """
        gap_width = self._half_band
        code_points = normalize_code_points((" " * gap_width).join(["", *texts, ""]))
        gap_starts = sizes_to_offsets([gap_width + len(text) for text in texts])
        code_points[ranges(gap_starts, np.full(len(gap_starts), gap_width))] = _GAP
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        offset_map = np.flatnonzero(keep_mask)
        return code_points[offset_map], offset_map, gap_starts[:-1] + gap_width

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot, using each character's low byte."""
        low_bytes = np.append(code_points.astype(np.uint8), np.zeros(8, np.uint8))
        byte_windows = np.ndarray(len(code_points), "<u8", low_bytes, strides=1)
        qgrams = byte_windows & np.uint64(256**self._rule.q - 1)
        return (qgrams * GOLDEN_GAMMA >> (64 - self._bits)).view(np.int64)

    def _matches(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of the items, starts, ends and edits of matches in normalized text."""
        yield from self._short.matches(code_points)
        for start in range(0, len(code_points), _STRETCH):
            for hits in self._hits(code_points, start, start + _STRETCH):
                for runs in self._dense_passages(*hits):
                    pieces, *matches = self._verify(code_points, runs)
                    yield _merge_overlapping_matches(
                        self._whole_items[pieces], *matches
                    )

    def _hits(self, code_points: np.ndarray, start: int, stop: int) -> Iterator[tuple]:
        """Yield batches of q-gram hits for matches that may begin in ``[start, stop)``.

        Each hit has a bin key, which encodes its item and half-band, and an offset in that item.
        Each batch also includes the base diagonal from which the bins are numbered.
        """
        half_band = self._half_band
        lookahead = self._rule.passage + self._half_band
        slots = self._slots(code_points[start : stop + lookahead])
        positions = np.flatnonzero(self._is_used[slots])
        slots = slots[positions]
        slot_starts = self._bounds[slots]
        sizes = self._bounds[slots + 1] - slot_starts
        if sizes.sum() > _HITS_AT_ONCE and stop - start > lookahead:
            yield from self._hits(code_points, start, (start + stop) // 2)
            yield from self._hits(code_points, (start + stop) // 2, stop)
            return
        hits = ranges(slot_starts, sizes)
        diagonal_shift = len(self._points) + half_band
        offsets = self._offsets[hits]
        diagonals = np.repeat(positions + diagonal_shift, sizes) - offsets
        yield self._owners[hits].astype(
            np.int64
        ) << 32 | diagonals // half_band, offsets, start - diagonal_shift

    def _dense_passages(
        self, bin_keys: np.ndarray, offsets: np.ndarray, base_diagonal: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield runs of adjacent candidate passages that meet the hit threshold within a band.

        Each run consists of its item, first offset, size and the first diagonal of its band.
        """
        unique_bins, counts = count_values(bin_keys)
        min_hits = self._needed[unique_bins >> 32]
        band_counts = counts.copy()
        band_counts[:-1] += counts[1:] * (np.diff(unique_bins) == 1)
        bands = np.union1d(
            unique_bins[band_counts >= min_hits], unique_bins[counts >= min_hits] - 1
        )
        if not len(bands):
            return
        # Each bin is the upper half of one band and the lower half of the next.
        lower_band = np.searchsorted(bands, bin_keys - 1)
        in_lower = bands.take(lower_band, mode="clip") == bin_keys - 1
        upper_band = lower_band + in_lower
        in_upper = bands.take(upper_band, mode="clip") == bin_keys
        band_indices = np.append(lower_band[in_lower], upper_band[in_upper])
        hits = np.sort(
            band_indices << 32 | np.append(offsets[in_lower], offsets[in_upper])
        )
        bands = bands[hits >> 32]
        offsets = hits & 0xFFFFFFFF
        items = bands >> 32
        diagonals = (bands & 0xFFFFFFFF) * self._half_band + base_diagonal
        # Each hit represents the passages that have it as their first hit and meet the threshold.
        last_hits = np.arange(len(hits)) + self._needed[items] - 1
        has_min_hits = (last_hits < len(hits)) & (
            bands.take(last_hits, mode="clip") == bands
        )
        earliest_starts = (
            offsets.take(last_hits, mode="clip") + self._rule.q - self._lengths[items]
        )
        min_offsets = np.maximum(
            earliest_starts, np.append(0, (offsets[:-1] + 1) * (np.diff(bands) == 0))
        )
        sizes = (
            np.maximum(
                np.minimum(offsets + 1, self._n_passages[items]) - min_offsets, 0
            )
            * has_min_hits
        )
        n_runs = -(-sizes // _NEIGHBOURS)
        hit_indices = offsets_to_segment_ids(sizes_to_offsets(n_runs))
        run_starts = ranges(0, n_runs) * _NEIGHBOURS
        offsets = min_offsets[hit_indices] + run_starts
        sizes = np.minimum(sizes[hit_indices] - run_starts, _NEIGHBOURS)
        for batch in slice_by_size(sizes, _PASSAGES_AT_ONCE):
            yield items[hit_indices[batch]], offsets[batch], sizes[batch], diagonals[
                hit_indices[batch]
            ]

    def _verify(
        self, code_points: np.ndarray, runs: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        """Return the items, starts, ends and edits of candidates that match within their bands."""
        items, offsets, sizes, diagonals = runs
        shared_lengths = np.maximum(self._lengths[items] - sizes + 1, 1)
        candidates, _, _ = self._align(
            code_points, items, offsets + sizes - 1, diagonals, shared_lengths, 1
        )
        offsets = ranges(offsets[candidates], sizes[candidates])
        candidates = candidates.repeat(sizes[candidates])
        passages = np.array(
            [
                items[candidates],
                offsets,
                diagonals[candidates],
                self._lengths[items[candidates]],
            ]
        )
        matched, last_positions, edits = self._align(code_points, *passages, 1)
        _, starts, _ = self._align(code_points, *passages[:, matched], -1)
        return passages[0, matched], starts, last_positions + 1, edits

    def _align(
        self,
        code_points: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized banded alignment of item substrings, forwards (1) or backwards (-1).

        Returns each match's index, the last position of its best local alignment and its edit count.
        """
        width = 2 * self._half_band
        max_edits = self._rule.edits(self._lengths[items])
        if direction < 0:
            offsets = offsets + lengths - 1
            diagonals = diagonals + width - 1
        item_starts = self._starts[items] + offsets
        text_starts = diagonals + offsets
        dtype = np.min_scalar_type(width * (self._rule.passage + _STEPS + 1))
        band_offsets = np.arange(width, dtype=dtype)[:, None]
        active = np.arange(len(item_starts))
        costs = np.zeros((width, len(item_starts)), dtype)
        # Best result after each character, encoded as minimum edits * width + diagonal.
        trace = np.full(
            (self._rule.passage + _STEPS, len(item_starts)),
            self._half_band * width,
            dtype,
        )
        position = 0
        while len(active):
            steps = (
                direction * np.arange(position, position + _STEPS + width - 1)[:, None]
            )
            text_chars = code_points.take(text_starts[active] + steps, mode="clip")
            item_chars = self._points.take(
                item_starts[active] + steps[:_STEPS], mode="clip"
            )
            for step in range(_STEPS):
                costs = _next_costs(
                    costs, text_chars[step : step + width] != item_chars[step]
                )
                trace[position + step][active] = (costs * width + band_offsets).min(
                    axis=0
                )
            position += _STEPS
            still_active = (costs.min(axis=0) <= max_edits[active]) & (
                position < lengths[active]
            )
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
        edits = (
            trace[lengths - 1, np.arange(len(item_starts))].astype(np.int64) // width
        )
        matched = np.flatnonzero(edits <= max_edits)
        positions = np.arange(len(trace), dtype=np.int32)[:, None]
        scores = positions - _CHARACTERS_PER_EDIT * (trace[:, matched] // width).astype(
            np.int32
        )
        best = np.where(positions < lengths[matched], scores, scores[0]).argmax(axis=0)
        last_positions = text_starts[matched] + direction * (
            best + trace[best, matched] % width
        )
        return matched, last_positions.clip(0, len(code_points) - 1), edits[matched]


def _next_costs(costs: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance each diagonal's edit distance by one character. Exact below half the band width."""
    next_costs = costs + mismatches
    np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
    for shift in (2**power for power in range((len(costs) // 2).bit_length())):
        np.minimum(
            next_costs[shift:], next_costs[:-shift] + shift, out=next_costs[shift:]
        )
    return next_costs


def _merge_overlapping_matches(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches of the same item, keeping the lowest edit count."""
    order = np.lexsort((starts, items))
    items = items[order]
    starts = starts[order]
    ends = ends[order]
    edits = edits[order]
    prev_max_ends = np.maximum.accumulate(np.append(-1, items << 32 | ends))[:-1]
    first_indices = np.flatnonzero((items << 32 | starts) > prev_max_ends)
    ends = np.maximum.reduceat(ends, first_indices)
    edits = np.minimum.reduceat(edits, first_indices)
    return items[first_indices], starts[first_indices], ends, edits
