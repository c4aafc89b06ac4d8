import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import documents, given, edge_case_rows, generate_text, token_ids
from tests.support import data_dir
from townwire.llm import queries
from townwire.llm.packing import pack_documents
from townwire.llm.packing_plan import combinations, plan_patterns, solve_non_negative


def test_combinations_enumerates_all_exact_fits_up_to_max_depth():
    expected = {
        sizes[::-1]
        for depth in (1, 2, 3)
        for sizes in itertools.combinations_with_replacement(range(1, 18), depth)
        if sum(sizes) == 17
    }
    assert sorted(combinations(17, 3, 17)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((15, 60))
    target = rng.normal(1, 2, 15)
    solution = solve_non_negative(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert solution.min() >= 0 and gradient.max() < 1e-5
    assert np.abs(gradient[solution > 0]).max(initial=0) < 1e-5


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([7] * 1000 + [5] * 1000 + [4] * 1000, minlength=17)
    assert plan_patterns(histogram) == [(0, 1000, ((7, 1), (5, 1), (4, 1)))]
    assert sum(pattern.repeats for pattern in plan_patterns(histogram, depth=1)) > 1050


@pytest.mark.parametrize(
    "window, typical, scale",
    [(2048, 600, 1), (2048, 30, 10**7), (1001, 300, 3), (1, 1, 1)],
)
def test_patterns_cover_histogram_exactly(window, typical, scale):
    lengths = np.random.default_rng(1).lognormal(np.log(typical), 1, 20_000).astype(int)
    histogram = np.bincount(lengths % window + 1, minlength=window + 1) * scale
    patterns = plan_patterns(histogram)
    packed_histogram = np.zeros_like(histogram)
    for free_slots, repeats, runs in patterns:
        assert 0 <= free_slots == window - sum(length * count for length, count in runs)
        for length, count in runs:
            packed_histogram[length] += count * repeats
    assert packed_histogram.tolist() == histogram.tolist()
    padding = sum(free_slots * repeats for free_slots, repeats, _ in patterns)
    assert padding < 0.02 * histogram @ range(window + 1)


def test_query_packs_each_token_once_with_low_padding(spark):
    ids_by_doc = {
        row["doc_id"]: np.array(token_ids(row["text"], 1), "<u4") for row in given()
    }
    pieces = queries.packed_pieces(spark, data_dir()).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_sequences_preserve_token_ids_for_edge_cases_and_skewed_lengths(spark):
    rows = edge_case_rows() + [
        (100 + n, generate_text(3, 0) if n % 2 else generate_text(n % 9, n))
        for n in range(400)
    ]
    packing = pack_documents(documents(spark, rows), end_id=1, window=64)
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for sequence in packing.sequences(pad_id=70_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        *pieces, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert len(ids) == 64 and set(padding) <= {70_000}
        for doc_id, piece in zip(sequence.doc_ids, pieces):
            actual[doc_id][tuple(piece.tolist())] += 1
    for doc_id, text in rows:
        expected[doc_id].update(itertools.batched(token_ids(text, 1), 64))
    assert actual == expected


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), 1).sequences().count() == 0
