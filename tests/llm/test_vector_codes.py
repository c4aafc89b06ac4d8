"""Test product quantisation against reference k-means. All vectors built here are synthetic."""

from collections import Counter
from hashlib import sha256
from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, given
from tests.support import data_dir, describe_row_diff, collect_row_counts, table, values
from townwire.llm import queries
from townwire.llm.anchor_tree import AnchorTree, Codebook
from townwire.llm.corpus import TABLES
from townwire.llm.queries_sql import VECTOR_CODES
from townwire.llm.vector_codes import (
    VectorCodes,
    compress_vectors,
    encode_vectors,
    read_vector_codes,
)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_vector_codes(
    vectors: list, entries: int = 256
) -> tuple[np.ndarray, list[bytes], list[int]]:
    """Return the codebooks, codes and quantisation errors. Vectors must be sorted by ID."""
    scaled = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(
        np.int64
    )
    codebooks, results = [], []
    for points in np.split(scaled, 4, axis=1):
        codebooks.append(codebook := points[:entries].copy())
        for _ in range(4):
            assignments = nearest(points, codebook)[0]
            for cluster in set(assignments):
                codebook[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        results.append(nearest(points, codebook))
    codes, errors = zip(*results)
    return (
        np.array(codebooks),
        list(map(bytes, np.transpose(codes).tolist())),
        list(sum(errors)),
    )


def embeddings(spark, rows: list):
    vectors_df = table(spark, TABLES["embeddings"], rows).repartition(3)
    return vectors_df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "code", "error")),
    )


def clustered(chance: np.random.Generator) -> np.ndarray:
    centres = chance.integers(-900, 900, (12, 4))
    return centres.repeat(150, axis=0) + chance.integers(9, size=(1800, 4))


POINTS = {
    "scattered": lambda chance: chance.integers(-500, 500, (900, 16)),
    "clustered": clustered,
    "full of ties": lambda chance: chance.integers(-2, 3, (900, 3)),
    "all equal": lambda chance: np.full((300, 2), -128),
    "beyond floats": lambda chance: chance.integers(-2, 3, (900, 3)) + 2**28,
    "ever wider": lambda chance: (1.02 ** np.arange(900)).astype(np.int64)[:, None],
    "alone": lambda chance: np.array([[5, 5]]),
}


@pytest.mark.parametrize("name", POINTS)
@pytest.mark.parametrize("leaf_points", [1, 8, 64])
def test_tree_assignments_and_totals_match_brute_force(name, leaf_points):
    rng = np.random.default_rng(leaf_points)
    points = rng.permutation(POINTS[name](rng))
    centroids = points[rng.integers(len(points), size=40)] + rng.integers(
        2, size=(40, 1)
    )
    tree = AnchorTree.from_bytes(AnchorTree.build(points, leaf_points).to_bytes())
    assignments, errors = nearest(points, centroids)
    assert np.array_equal(tree.assign(Codebook(centroids)), (assignments, errors))
    sums, counts = tree.totals(Codebook(centroids))
    assert counts.tolist() == [(assignments == cluster).sum() for cluster in range(40)]
    assert np.array_equal(
        sums, [points[assignments == cluster].sum(axis=0) for cluster in range(40)]
    )


def test_tree_prunes_clustered_nodes_to_a_single_centroid():
    points = clustered(np.random.default_rng(0))
    nodes = list(AnchorTree.build(points).owners(Codebook(points[::150])))
    assert len(nodes) < 30 and all(
        len(centroid_ids) == 1 for _, _, centroid_ids in nodes
    )


def test_query_matches_reference_k_means(spark):
    rows = sorted(given("embeddings"), key=lambda row: row["vec_id"])
    codebooks, codes, errors = reference_vector_codes(
        [row["embedding"] for row in rows]
    )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    assert sorted(map(tuple, queries.vector_codes(spark, data_dir()).collect())) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize("entries", [5, 256])
def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark, entries):
    valid_rows = enumerate(np.random.default_rng(0).normal(size=(90, 7)).tolist())
    valid_rows = [
        (-2, []),
        (-1, [-0.0001]),
        (-1, [0.5]),
        (-1, [0.5]),
        *valid_rows,
        (None, [1.0] * 7),
    ]
    invalid_rows = [
        (-9, vector) for vector in (None, [1.0, None], [nan], [inf] * 99, [0.0, -inf])
    ]
    vectors_df = embeddings(spark, invalid_rows + valid_rows[::-1])
    result = compress_vectors(vectors_df, entries=entries, block_components=80)

    codebooks, *codes_and_errors = reference_vector_codes(
        [(vector + [0] * 8)[:8] for _, vector in valid_rows], entries
    )
    assert np.array_equal(result.codebooks, codebooks)
    expected = zip((vec_id for vec_id, _ in valid_rows), *codes_and_errors)
    assert Counter(map(tuple, result.codes.collect())) == Counter(expected)


def test_query_matches_duckdb_sql(spark, tmp_path):
    rows = given("embeddings")
    rows += [
        row | {"vec_id": -1 - n, "label": None} for n, row in enumerate(rows[:3] * 20)
    ]
    tail = rows[0]["embedding"][1:]
    rows += [
        {"vec_id": -99, "embedding": vector}
        for vector in (None, [None, *tail], [*tail, nan])
    ]
    arrow_table = table(spark, TABLES["embeddings"], rows).toArrow()
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'")
        expected = collect_row_counts(pa.table(conn.sql(VECTOR_CODES)))
    assert (
        describe_row_diff(
            collect_row_counts(queries.vector_codes(spark, tmp_path)), expected
        )
        == ""
    )


def test_encodes_new_vectors_with_nearest_trained_centroids(spark):
    scaled = np.random.default_rng(1).integers(-3, 4, (400, 8)) * 256
    rows = list(enumerate((scaled / 1024).tolist()))
    trained = compress_vectors(embeddings(spark, rows[:100]), entries=16)

    def encode(input_rows: list):
        return encode_vectors(
            embeddings(spark, input_rows), trained.codebooks, trained.scale
        ).codes

    codes, errors = zip(*map(nearest, np.split(scaled, 4, axis=1), trained.codebooks))
    expected = list(
        zip(range(400), map(bytes, np.transpose(codes).tolist()), sum(errors))
    )
    assert (
        values(encode([*rows, (-1, None), (-2, [nan])]), "vec_id", "code", "error")
        == expected
    )
    assert values(trained.codes, "vec_id", "code", "error") == expected[:100]
    assert encode([]).count() == 0
    with pytest.raises(ValueError, match="vectors of 9 components"):
        encode([(1, [0.0] * 9)])


def test_small_input_decodes_losslessly(spark):
    rows = [(n, [n / 4, -1.5, n % 2, 0.25]) for n in range(6)]
    result = compress_vectors(embeddings(spark, rows), parts=2, rounds=1)
    decoded_df = result.codes.withColumn("vector", result.decode(F.col("code")))
    assert values(decoded_df, "vec_id", "vector") == rows


def test_rejects_components_that_could_overflow_quantisation_error(spark):
    with pytest.raises(ValueError, match="too large for a scale"):
        compress_vectors(embeddings(spark, [(1, [1e30])]))


@pytest.mark.parametrize(
    "rows", [[(1, [0.5, -1.0, 2.0, 0.0]), (2, [1.0] * 4), (3, None)], []]
)
def test_codes_and_codebooks_round_trip_through_storage(spark, mounted, rows):
    trained = compress_vectors(embeddings(spark, rows), rounds=1)
    trained.write(mounted)
    reloaded = read_vector_codes(spark, mounted)
    assert np.array_equal(reloaded.codebooks, trained.codebooks)
    decoded_df = reloaded.codes.withColumn("vector", reloaded.decode(F.col("code")))
    assert values(decoded_df, "vec_id", "vector") == rows[:2]


def test_null_or_wrong_length_code_decodes_to_null(spark):
    codes_df = table(
        spark, "n int, code binary", enumerate([None, b"", b"\1", b"\1\0", b"\0\0\0"])
    )
    model = VectorCodes(np.array([[[2], [4]], [[6], [8]]]), 2, codes_df)
    decoded_df = codes_df.withColumn("vector", model.decode(F.col("code")))
    assert values(decoded_df, "n", "vector") == list(
        enumerate([None, None, None, [2, 3], None])
    )
