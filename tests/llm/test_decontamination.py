import random
import time
from collections import Counter
from functools import cache

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.support import (
    documents,
    given,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import data_dir, table, values
from townwire.llm import qgram_search, queries
from townwire.llm.corpus import TABLES
from townwire.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    leaks_per_document,
)
from townwire.llm.qgram_search import MatchRule, PassageIndex

BENCHMARK_ITEMS = [generate_text(12 + 9 * i, 100 + i) for i in range(5)]


@cache
def closest(item: str, length: int, text: str) -> int:
    """Return the minimum edit distance between any item passage and any substring of ``text``.

    Computes the full dynamic programming table for every passage of ``length`` characters.
    """
    passages = sliding_window_view([ord(char) for char in item], length)
    text_chars = np.array([ord(char) for char in text])
    costs = np.zeros((len(passages), len(text) + 1), int)
    offsets = np.arange(len(text) + 1)
    for item_chars in passages.T:
        best = costs + 1
        best[:, 1:] = np.minimum(
            best[:, 1:], costs[:, :-1] + (text_chars != item_chars[:, None])
        )
        costs = np.minimum.accumulate(best - offsets, axis=1) + offsets
    return costs.min()


def add_typos(text: str, edits: int, rng: random.Random) -> str:
    """Apply random character insertions, substitutions and deletions to ``text``."""
    for _ in range(edits):
        pos = rng.randrange(len(text))
        inserted, n_deleted = rng.choice([("z", 0), ("z", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 0.2, 4, 20)])
@pytest.mark.parametrize("stretch, hits", [(2**17, 2**20), (97, 2**20), (2**17, 10)])
def test_filtered_banded_search_matches_brute_force(monkeypatch, rule, stretch, hits):
    monkeypatch.setattr(qgram_search, "_STRETCH", stretch)
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits)
    rng, texts = random.Random(1), []
    for seed in range(40):
        item = rng.choice(BENCHMARK_ITEMS)
        mutated = add_typos(
            item, int(len(item) * rng.uniform(0, 3 * rule.error_rate)), rng
        )
        texts.append(
            " ".join(
                f"{generate_text(seed % 4, seed)} {mutated} {generate_text(seed % 3, seed)}".split()
            )
        )
    expected = {}
    for text_idx, text in enumerate(texts):
        for item, item_text in enumerate(BENCHMARK_ITEMS):
            length = min(len(item_text), rule.passage)
            edits = closest(item_text, length, text)
            if edits <= rule.edits(length):
                expected[text_idx, item] = edits
    actual = {}
    for text_idx, matches in enumerate(
        PassageIndex(BENCHMARK_ITEMS, rule).search(texts)
    ):
        for item, _, _, edits in matches:
            actual[text_idx, item] = min(edits, actual.get((text_idx, item), edits))
    assert actual == expected
    assert 10 < len(actual) < len(texts)


def test_finds_excerpt_at_every_offset():
    excerpts = [
        BENCHMARK_ITEMS[4][pos : pos + 80]
        for pos in range(len(BENCHMARK_ITEMS[4]) - 79)
    ]
    texts = [f"{'x' * pos}{excerpt}{'x' * 20}" for pos, excerpt in enumerate(excerpts)]
    actual = PassageIndex(BENCHMARK_ITEMS, MatchRule()).search(texts)
    assert len(actual) > 40 and actual == [
        [(4, pos, pos + 80, 0)] for pos in range(len(texts))
    ]


@pytest.mark.parametrize("edits, expected", [(8, [8]), (9, [])])
def test_edit_threshold_is_independent_of_offset(edits, expected):
    # Build a synthetic item with no repeated characters and inject typos into its excerpts.
    item = "".join(map(chr, range(0x4E00, 0x4EC8)))
    texts = []
    for pos in range(len(item) - 79):
        chars = list(item[pos : pos + 80])
        chars[7 : 8 * edits : 8] = "z" * edits
        texts.append(
            f"{generate_text(5, pos)} {''.join(chars)} {generate_text(5, pos)}"
        )
    actual = PassageIndex([item], MatchRule()).search(texts)
    assert [[match[3] for match in matches] for matches in actual] == [expected] * len(
        texts
    )


def test_spans_use_offsets_before_normalization():
    variant = BENCHMARK_ITEMS[2].upper().replace(" ", ",\n ")
    text = f"😀 -- {variant} !! {generate_text(50, 1)} {BENCHMARK_ITEMS[2][40:170]}"
    full_match, partial_match = PassageIndex(BENCHMARK_ITEMS, MatchRule()).search(
        [text]
    )[0]
    assert full_match == (2, 5, 5 + len(variant), 0)
    assert text[partial_match[1] : partial_match[2]].strip() in BENCHMARK_ITEMS[2]


def test_matches_do_not_cross_document_boundaries():
    assert PassageIndex(BENCHMARK_ITEMS, MatchRule()).search(
        [BENCHMARK_ITEMS[0][:35], BENCHMARK_ITEMS[0][35:]]
    ) == [[], []]


def test_short_items_are_matched_exactly_as_whole_words():
    items = ["Who wrote it?", "who wrote it", "Ñu", "?!", "a" * 31, BENCHMARK_ITEMS[0]]
    cases = {
        "So: WHO,  wrote it!": [(0, 4, 18, 0), (1, 4, 18, 0)],
        "ñu and ñu": [(2, 0, 2, 0), (2, 7, 9, 0)],
        "who wrote items, who wrote at, wrote who it, bañu?!": [],
        "who wrote": [],
        "it": [],
        "": [],
        "a" * 31: [(4, 0, 31, 0)],
        "a" * 32: [],
    }
    index = PassageIndex(items, MatchRule())
    assert index.search(list(cases)) == list(cases.values())
    assert [index.search([text])[0] for text in cases] == list(cases.values())


def test_deduplicating_item_passages_preserves_matches(monkeypatch):
    items = [
        f"{generate_text(20, 1)} {'0 1 ' * 90}{generate_text(20, 2)}",
        f"{generate_text(9, 3)} " * 12,
    ]
    rng, texts = random.Random(2), []
    for item in items * 20:
        pos = rng.randrange(len(item) - 80)
        excerpt = item[pos : pos + rng.randint(70, 200)]
        texts.append(add_typos(excerpt, rng.randrange(12), rng))
    actual = PassageIndex(items, MatchRule()).search(texts)
    assert [len(qgram_search._pieces(item, 80)) for item in items] == [2, 1]
    monkeypatch.setattr(qgram_search, "_pieces", lambda item, _: [item])
    assert (
        actual == PassageIndex(items, MatchRule()).search(texts)
        and sum(map(bool, actual)) > 20
    )


def test_search_of_large_repetitive_text_finishes_within_time_limit():
    start = time.process_time()
    assert PassageIndex(["0 " * 250], MatchRule()).search(["0 " * 500_000]) == [
        [(0, 0, 10**6, 0)]
    ]
    assert time.process_time() - start < 120


def test_five_megabyte_benchmark_uses_single_scan(spark):
    rng = random.Random(0)
    words = sorted(set(generate_text(20_000, 0).split()))
    items = [" ".join(rng.choices(words, k=75)) for _ in range(10_000)]
    docs = documents(
        spark, [(1, f"{generate_text(50, 1)} {items[-1]}"), (2, generate_text(50, 2))]
    ).coalesce(1)
    leaks = find_leaks(docs, table(spark, TABLES["benchmark"], enumerate(items)))
    assert (
        sum(map(len, items)) > 5_000_000
        and get_physical_plan(leaks).count("ArrowEvalPython") == 1
    )
    assert not leaks.inputFiles() and values(leaks, "key.doc_id", "item_id") == [
        (1, 9999)
    ]


def test_rejects_match_rule_without_qgram_bound():
    with pytest.raises(ValueError):
        MatchRule(error_rate=0.2)


@pytest.mark.parametrize("block_characters", [10**6, 500])
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_characters):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (8, None),
        (9, ""),
        (10, "One"),
    ]
    contaminated = [
        (7, f"{generate_text(30_000, 7)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[1]),
    ]
    docs = documents(spark, edge_case_rows() + contaminated)
    benchmark = table(spark, TABLES["benchmark"], items)
    leaks = find_leaks(docs, benchmark, block_characters=block_characters)
    expected = [(None, None), (None, 1), (4, 10), (5, 10), (7, 0)]
    assert values(leaks, "key.doc_id", "item_id") == expected
    report = leaks_per_document(docs, leaks)
    assert Counter(values(report, "contaminated")) == {
        False: len(edge_case_rows()) - 2,
        True: 5,
    }
    clean_docs = documents(
        spark, [row for row in edge_case_rows() if row[0] not in (4, 5)]
    )
    assert Counter(drop_contaminated(docs, leaks).collect()) == Counter(
        clean_docs.collect()
    )


def test_empty_tables_have_no_leaks(spark):
    benchmark, empty_benchmark = (
        table(spark, TABLES["benchmark"], rows)
        for rows in (enumerate(BENCHMARK_ITEMS), [])
    )
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert (
        find_leaks(
            documents(spark, enumerate(BENCHMARK_ITEMS)), empty_benchmark
        ).count()
        == 0
    )


def test_query_finds_all_verbatim_leaks_with_few_extra_matches(spark):
    items = [row["text"] for row in given("benchmark")]
    verbatim = {
        row["doc_id"] for row in given() if any(item in row["text"] for item in items)
    }
    actual = set(
        values(
            queries.benchmark_leaks(spark, data_dir()).filter("contaminated"), "doc_id"
        )
    )
    assert verbatim <= actual and len(actual) <= 1.1 * len(verbatim)
