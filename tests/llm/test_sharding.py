import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, given, edge_case_rows, get_physical_plan
from tests.support import data_dir, values
from townwire.llm import queries
from townwire.llm.sharding import (
    MIN_PARTITION_ROWS,
    sample_allocation_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> Counter:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]
    return sizes


@pytest.mark.parametrize(
    "sizes", [[0], [1, 0, 2], [500, 3, 90], [4 * 10**9, 7 * 10**9 + 1]]
)
def test_allocation_matrix_has_exact_marginals(sizes):
    matrix = np.array(sample_allocation_matrix(sizes, 8, seed=1))
    assert matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_allocation_counts_are_hypergeometric():
    samples = np.array(
        [sample_allocation_matrix([10, 20, 30], 3, seed) for seed in range(3000)]
    )
    row_totals = np.array([[10], [20], [30]])
    assert np.allclose(samples.mean(axis=0), row_totals / 3, atol=0.15)
    assert np.allclose(
        samples.var(axis=0), row_totals * 2 / 9 * (60 - row_totals) / 59, rtol=0.1
    )


def test_shuffle_is_balanced_uniform_and_depends_only_on_seed(spark):
    def run_shuffle(n_partitions: int, seed: int) -> list:
        df = spark.range(0, 5003, 1, n_partitions)
        return values(shuffle_into_shards(df, 5, "id", seed), "id", "shard", "slot")

    assignments = run_shuffle(2, seed=1)
    assert assignments == run_shuffle(7, seed=1) != run_shuffle(2, seed=2)
    assert (
        sorted(assert_contiguous_slots([row[1:] for row in assignments]).values())
        == [1000] * 2 + [1001] * 3
    )
    # Chi-squared test of input quintiles against shard halves (36 degrees of freedom).
    observed = Counter(
        (key * 5 // 5003, shard, slot * 2 // 1001) for key, shard, slot in assignments
    )
    assert (
        len(observed) == 50
        and 12 < sum((n - 100) ** 2 / 100 for n in observed.values()) < 70
    )


def test_shuffle_matches_reference_permute_exchange_permute(spark):
    df = spark.range(1500)
    n_shards = 4
    seed = 7
    n_partitions = 1500 // MIN_PARTITION_ROWS
    hashed_rows = values(
        df, f"xxhash64({seed}, 1, id)", f"xxhash64({seed}, 2, id)", "id"
    )
    partitions = [
        [row for row in hashed_rows if row[0] % n_partitions == n]
        for n in range(n_partitions)
    ]
    shards = [[] for _ in range(n_shards)]
    for partition, counts in zip(
        partitions, sample_allocation_matrix(list(map(len, partitions)), n_shards, seed)
    ):
        for (_, sort_hash, key), shard in zip(
            partition, np.repeat(range(n_shards), counts), strict=True
        ):
            shards[shard].append((sort_hash % n_partitions, sort_hash, key))
    expected = (
        (key, shard, slot)
        for shard, shard_rows in enumerate(shards)
        for slot, (*_, key) in enumerate(sorted(shard_rows))
    )
    sharded_df = shuffle_into_shards(df, n_shards, "id", seed)
    assert values(sharded_df, "id", "shard", "slot") == sorted(expected)


def test_shuffle_preserves_edge_case_rows(spark):
    docs_df = documents(spark, edge_case_rows() + [(4, "a hot key")] * 1000)
    sharded_df = shuffle_into_shards(docs_df, 4)
    assert sorted(
        assert_contiguous_slots(values(sharded_df, "shard", "slot")).values()
    ) == [253, 254, 254, 254]
    row_counts = (
        Counter(df.drop("shard", "slot").collect()) for df in (sharded_df, docs_df)
    )
    assert next(row_counts) == next(row_counts)
    assert shuffle_into_shards(documents(spark, []), 4).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(shuffle_into_shards(spark.range(3000), 3, "id"), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(1000))


def test_query_reports_every_document_without_python_udfs(spark):
    report_df = queries.shuffled_shards(spark, data_dir())
    texts = {row["doc_id"]: row["text"].encode() for row in given()}
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert values(report_df, "doc_id", "size", "text_crc32") == expected
    assert set(
        assert_contiguous_slots(values(report_df, "shard", "slot")).values()
    ) == {len(texts) // 8}
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(report_df))
