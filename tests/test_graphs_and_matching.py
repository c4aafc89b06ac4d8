"""Test trees, connected components, fuzzy matching and phrase search against brute force."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.support import data_dir, run_duckdb_query, table, values
from townwire.operators import components, phrases, similarity, trees
from townwire.queries import streets
from townwire.queries.common_sql import folded

NODES_SCHEMA = (
    "tree int, arrival int, comment_id string, parent_id string, score bigint"
)


@pytest.fixture(scope="module")
def forest():
    """Return a wide tree with duplicates, orphans and cycles, a deep chain, and a small tree."""
    rng = random.Random(2)
    edges = [(1, str(n), rng.choice([None, *map(str, range(n))])) for n in range(80)]
    edges += [(1, str(rng.randrange(80)), str(rng.randrange(90))) for _ in range(6)]
    edges += [
        (1, "x", "y"),
        (1, "y", "x"),
        (1, "z", "x"),
        (1, "me", "me"),
        (1, None, None),
    ]
    edges += [(2, str(n), str(n - 1) if n else None) for n in range(130)]
    edges += [(3, "", None), (3, "0", ""), (3, "1", "79")]
    rng.shuffle(edges)
    return [
        (tree, arrival, node_id, parent_id, rng.choice([None, -2, 1, 5]))
        for arrival, (tree, node_id, parent_id) in enumerate(edges)
    ]


def get_paths_from_root(forest) -> dict[tuple, list[tuple]]:
    nodes = {}
    for row in forest:
        if row[2] is not None:
            nodes.setdefault((row[0], row[2]), row)
    paths = {}
    for key, row in nodes.items():
        path = [row]
        while len(path) <= len(nodes) and (row[0], path[0][3]) in nodes:
            path.insert(0, nodes[row[0], path[0][3]])
        if path[0][3] is None:
            paths[key] = path
    return paths


@pytest.mark.parametrize("max_gathered", [10, 1000])
def test_trees_are_numbered_breadth_first(spark, forest, max_gathered):
    paths = get_paths_from_root(forest)
    node_counts = Counter()
    expected = []
    for tree, node_id in sorted(paths, key=lambda key: (len(paths[key]), paths[key])):
        node_counts[tree] += 1
        expected.append((tree, node_id, len(paths[tree, node_id]), node_counts[tree]))
    nodes_df = table(spark, NODES_SCHEMA, forest).repartition(3)
    flattened_df = trees.flatten_comment_tree(
        nodes_df, ["tree"], ["arrival"], max_gathered
    )
    assert values(flattened_df, "tree", "comment_id", "depth", "comment_no") == sorted(
        expected
    )


def test_returns_small_trees_as_arrays_and_large_trees_as_rows(spark, forest):
    paths, expected = get_paths_from_root(forest), {}
    for tree, node_id in sorted(paths, key=lambda key: (len(paths[key]), paths[key])):
        expected.setdefault(tree, []).append(node_id)
    nodes_df = table(spark, NODES_SCHEMA, forest).selectExpr(
        "*", "comment_id AS comment"
    )
    small_trees_df, large_trees_df = trees.breadth_first_lists(
        nodes_df, ["tree"], ["arrival"], limit=100
    )
    assert values(small_trees_df, "tree", "comments") == [
        (1, expected[1]),
        (3, expected[3]),
    ]
    assert values(large_trees_df, "comment_no", "comment") == list(
        enumerate(expected[2], 1)
    )


@pytest.mark.parametrize("max_gathered", [10, 1000])
def test_subtree_totals_match_brute_force(spark, forest, max_gathered):
    paths, expected = get_paths_from_root(forest), []
    for key, path in paths.items():
        subtree_paths = [other for other in paths.values() if path[-1] in other]
        height = max(map(len, subtree_paths)) - len(path)
        total = sum(p[-1][4] or 0 for p in subtree_paths)
        expected.append((*key, path[0][2], len(subtree_paths) - 1, height, total))
    nodes_df = table(spark, NODES_SCHEMA, forest).repartition(3)
    totals_df = trees.subtree_totals(
        nodes_df, ["tree"], ["arrival"], "score", max_gathered
    )
    columns = (
        "tree",
        "comment_id",
        "root_id",
        "n_descendants",
        "height",
        "subtree_total",
    )
    assert values(totals_df, *columns) == sorted(expected)


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    memberships = [(node, f"link{n}") for n in range(199) for node in chain[n : n + 2]]
    memberships += [
        (rng.randrange(200, 500), str(rng.randrange(250))) for _ in range(400)
    ]
    labels = {node: node for node, _ in memberships}
    for _ in range(len(labels)):
        min_label_by_key = {}
        for node, key in memberships:
            min_label_by_key[key] = min(min_label_by_key.get(key, node), labels[node])
        for node, key in memberships:
            labels[node] = min(labels[node], min_label_by_key[key])
    actual_df = components.find_connected_components(
        table(spark, "node bigint, key string", memberships)
    )
    assert values(actual_df, "node", "lowest") == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def find_similar_name_pairs(names: set[tuple]) -> list[tuple]:
    return [
        (*a, b[-1], distance)
        for a, b in itertools.combinations(sorted(names), 2)
        if a[:-1] == b[:-1] and (distance := edit_distance(a[-1], b[-1])) <= 2
    ]


@pytest.mark.parametrize(("filed", "paired"), [(4, 0), (64, 0), (64, 20_000)])
def test_finds_all_similar_pairs_regardless_of_name_length(
    spark, monkeypatch, filed, paired
):
    monkeypatch.setattr(similarity, "FILED_CHARACTERS", filed)
    monkeypatch.setattr(similarity, "MAX_PAIRED_CHARACTERS", paired)
    rng = random.Random(9)
    names = {
        (rng.randrange(2), prefix + "".join(rng.choices("abç😀 ", k=rng.randrange(7))))
        for prefix in ["", "rua de "] * 150
    }
    names_df = table(spark, "parish int, name string", [*names, *names, (0, None)])
    actual_df = similarity.find_similar_names(names_df, ["parish"])
    assert values(
        actual_df, "parish", "name_a", "name_b", "distance"
    ) == find_similar_name_pairs(names)


@pytest.mark.parametrize("paired", [0, 20, 20_000])
def test_edge_case_names_yield_same_pairs_in_small_and_large_groups(
    spark, monkeypatch, paired
):
    monkeypatch.setattr(similarity, "MAX_PAIRED_CHARACTERS", paired)
    names = {("", name) for name in ("", "a", "ab", "abc")}
    names |= {
        ("sé", name)
        for name in ("a", "rua da sé", "rua de sé", "rua sé", "x" * 99, "x" * 101)
    }
    null_rows = [(None, "a"), (None, "b"), ("", None), ("sé", None), (None, None)]
    names_df = table(spark, "parish string, name string", [*names, *names, *null_rows])
    actual_df = similarity.find_similar_names(names_df, ["parish"])
    assert values(actual_df, *actual_df.columns) == find_similar_name_pairs(names)
    assert similarity.find_similar_names(names_df.limit(0), ["parish"]).collect() == []


def test_deletion_variant_count_is_bounded_for_numbered_names(spark):
    prefix = "urbanizacao quinta das rosas lote "
    names = [f"{prefix}{number}" for number in range(1000)]
    names_df = table(
        spark, "name string", [(name,) for name in [*names, "x" * 100_000]]
    )
    variants_df = similarity.deletion_variants(
        names_df.selectExpr("*", "right(name, 64) AS id"), []
    )
    variant_counts = values(variants_df.groupBy("id").count(), "length(id)", "count")
    assert all(
        count <= 1 + n * (n + 1) // 2 for n, count in variant_counts
    ) and variant_counts[-1] == (64, 3)
    # A common prefix does not change the edit distance between two names.
    pairs = find_similar_name_pairs({(0, str(number)) for number in range(1000)})
    actual = values(
        similarity.find_similar_names(names_df, []), "name_a", "name_b", "distance"
    )
    assert actual == [(prefix + a, prefix + b, distance) for _, a, b, distance in pairs]


def test_similar_street_names_in_stored_gazetteer(spark):
    query = f"SELECT municipality, coalesce(parish, ''), {folded('street')} FROM stored_streets"
    names = {
        tuple(value for _, value in row) for row in run_duckdb_query(data_dir(), query)
    }
    actual_df = streets.similar_street_names(spark, data_dir())
    assert values(actual_df, *actual_df.columns) == find_similar_name_pairs(names) != []


def test_phrases_match_at_every_offset_within_a_single_field(spark):
    rng = random.Random(6)
    vocabulary = ["rua", "Sé", "da", "ruas", "1"]

    def generate_text(word_count: int) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice(" -,") for _ in range(word_count)
        )

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+", (text or "").replace("Sé", "se"))

    posts = [
        (n, n % 2, rng.choice([None, generate_text(2)]), generate_text(12))
        for n in range(40)
    ]
    town_phrases = {
        (n % 2, " ".join(tokenize(generate_text(n % 5)))) for n in range(30)
    }
    expected = [
        (post, phrase)
        for post, town, *fields in posts
        for tokens in map(tokenize, fields)
        for start, end in itertools.combinations(range(len(tokens) + 1), 2)
        if (town, phrase := " ".join(tokens[start:end])) in town_phrases
    ]
    actual_df = phrases.find_phrases(
        table(spark, "post int, town int, title string, text string", posts),
        ["title", "text"],
        table(spark, "town int, phrase string", town_phrases),
        ["town"],
    )
    assert values(actual_df, "post", "phrase") == sorted(expected)


def test_keyword_search_is_literal_and_ignores_case_and_accents(spark):
    long_text = "x" * 200_000 + "sa\N{COMBINING TILDE}o.joaos"
    posts = [(1, "SÃO.JOÃO", None), (2, None, long_text), (3, "são joão", "")]
    posts = table(spark, "n int, title string, text string", posts)
    actual_df = phrases.keyword_search(posts, "São.João")
    assert values(actual_df, "n", "in_title", "in_text") == [
        (1, True, False),
        (2, False, True),
    ]
