import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, split_words
from tests.support import data_dir, values
from townwire.llm import jaccard_join as joins
from townwire.llm import queries, queries_sql
from townwire.llm.count_tree import (
    CountTree,
    count_vectors,
    is_similar,
    find_similar_pairs,
)
from townwire.llm.jaccard_join import drop_near_duplicates, jaccard_join


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        pos = rng.randrange(len(words))
        inserted = [f"w{rng.randrange(30)}"] * rng.randint(0, 1)
        words[pos : pos + rng.randint(0, 2)] = inserted
    return " ".join(words)


def generate_overlapping_texts() -> list[str]:
    """Generate near duplicates, a chain of edits, texts sharing a passage, and short texts."""
    rng = random.Random(3)
    texts = [edited(generate_text(120, 1), rng.randint(0, 5), rng) for _ in range(150)]
    texts.append(generate_text(90, 2))
    for _ in range(40):
        texts.append(edited(texts[-1], 1, rng))
    texts += [
        f"{generate_text(n % 25, 10 + n)} {generate_text(60, 3)}" for n in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def reference_jaccard_join(
    texts: list[str], width: int, threshold: Fraction
) -> tuple[list, list]:
    """Compute similarity links and each text's connected component by brute force.

    Links are reported only between the first occurrences of distinct shingle sets.
    """
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    component_ids, links = list(range(len(sets))), []
    for a, b in combinations(range(len(sets)), 2):
        if (
            sets[a]
            and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
            if (sets.index(sets[a]), sets.index(sets[b])) == (a, b):
                links.append((a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])))
    return links, [(n, len(sets[n]), component_ids[n]) for n in range(len(sets))]


def test_count_tree_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(1)
    threshold = Fraction(3, 5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 80))) for _ in range(700)]
    points = count_vectors(sets)
    tree = CountTree(points, np.arange(700))
    sizes = points.sum(axis=1)
    for query in range(0, 700, 23):
        mask = rng.random(700) < 0.8
        bounds = np.minimum(points, points[query]).sum(axis=1)
        expected = np.flatnonzero(
            mask & is_similar(bounds, sizes + sizes[query], threshold)
        )
        assert sorted(tree.search(points[query], threshold, mask)) == expected.tolist()
        assert all(
            bounds >= [len(np.intersect1d(sets[query], other)) for other in sets]
        )


def test_near_duplicate_cluster_yields_spanning_tree():
    sets = [np.append(np.arange(100), 100 + n) for n in range(500)]
    all_ids = np.arange(500)
    pairs = find_similar_pairs(
        sets, range(500), all_ids, all_ids.copy(), Fraction(9, 10), merge=True
    )
    assert len(list(pairs)) == 499


@pytest.mark.parametrize(
    "width, threshold, every_link, block_sets",
    [
        (3, "0.9", False, 1024),
        (3, "0.9", False, 8),
        (5, "0.8", True, 16),
        (2, "0.4", False, 32),
    ],
)
def test_join_matches_brute_force(spark, width, threshold, every_link, block_sets):
    texts = generate_overlapping_texts()
    links, components = reference_jaccard_join(texts, width, Fraction(threshold))
    docs = documents(spark, enumerate(texts))
    joined = jaccard_join(docs, width, float(threshold), every_link, block_sets)
    assert (
        values(joined.components(), "doc_id", "n_shingles", "component_id")
        == components
    )
    actual = values(joined.links, "left_id", "right_id", "similarity")
    assert actual == links if every_link else set(actual) < set(links)


def test_similarity_threshold_is_inclusive(spark):
    texts = map(" ".join, ("abcdefghi", "abcdefghij", "mnopqrst", "mnopqrstu"))
    joined = jaccard_join(documents(spark, enumerate(texts)), width=1, threshold=0.9)
    assert values(joined.links, "left_id", "right_id", "similarity") == [(0, 1, 0.9)]


def test_links_are_counted_between_documents_not_sets(spark):
    texts = ["a b c", "c b a", "a b c d", "b c d e", "x", None, ""]
    joined = jaccard_join(documents(spark, enumerate(texts)), 1, 0.6, every_link=True)
    counts = values(joined.link_counts(), "doc_id", "n_links")
    assert counts == list(enumerate([2, 2, 3, 1, 0, 0, 0]))


@pytest.mark.parametrize("block_sets", [1024, 4])
def test_link_counts_include_links_outside_spanning_tree(spark, block_sets):
    texts = [f"{generate_text(200, 1)} {i}" for i in range(12)]
    joined = jaccard_join(
        documents(spark, enumerate(texts)), 3, 0.9, block_sets=block_sets
    )
    assert values(joined.link_counts(), "doc_id", "n_links") == [
        (n, 11) for n in range(12)
    ]


def test_no_pair_of_templated_texts_is_compared_twice(spark, monkeypatch):
    rng = random.Random(1)
    assignments = []
    original_visits = joins._visits
    template = " ".join(f"w{pos}" + "{}" * (pos % 15 == 7) for pos in range(150))
    texts = [template.format(*rng.choices("abc", k=10)) for _ in range(200)]

    def record_assignments(labelled, block_sets):
        assignments.extend((tiles := original_visits(labelled, block_sets)).collect())
        return tiles

    monkeypatch.setattr(joins, "_visits", record_assignments)
    joined = jaccard_join(documents(spark, enumerate(texts)), 3, 0.9, block_sets=16)
    components = reference_jaccard_join(texts, 3, Fraction(9, 10))[1]
    assert (
        values(joined.components(), "doc_id", "n_shingles", "component_id")
        == components
    )

    tiles = defaultdict(list)
    for row in assignments:
        tiles[row[:3]].append(row)
    comparison_counts = Counter(
        frozenset((a.doc_id, b.doc_id))
        for rows in tiles.values()
        for a, b in combinations(rows, 2)
        if a.home != b.home and (a.asks and b.indexed or b.asks and a.indexed)
    )
    assert len({row.cell for row in assignments}) == 1 and set(
        comparison_counts.values()
    ) == {1}


def test_deduplication_keeps_one_row_per_cluster_regardless_of_ids(spark):
    unrelated = [(4, "A lesser text"), (None, "no id")]
    duplicates = [
        (11, generate_text(40_000, 2) + " more"),
        (None, generate_text(60, 1)),
        (None, "no id"),
        (1, None),
    ]
    docs = documents(spark, edge_case_rows() + unrelated + duplicates)
    expected = [
        row for row in set(edge_case_rows() + unrelated) if row[0] not in (5, 8)
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(deduplicated.collect()) == Counter(
        documents(spark, expected).collect()
    )


def test_reports_every_row_with_null_or_duplicate_id(spark):
    rows = [(3, "a b"), (3, "c"), (3, "c"), (2, "c"), (None, "a b"), (None, "d")]
    joined = jaccard_join(documents(spark, rows), width=1)
    components = [
        (None, 1, None),
        (None, 2, 3),
        (2, 1, 2),
        (3, 1, 2),
        (3, 1, 2),
        (3, 2, 3),
    ]
    assert (
        values(joined.components(), "doc_id", "n_shingles", "component_id")
        == components
    )
    assert values(joined.link_counts(), "n_links") == [0, 1, 1, 2, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).components().count() == 0


def test_query_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir()}/documents.parquet'")
        expected = sorted(conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall())
    groups = queries.near_duplicate_groups(spark, data_dir())
    assert values(groups, *groups.columns) == expected
