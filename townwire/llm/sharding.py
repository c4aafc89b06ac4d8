"""Uniform random shuffling into shards of exact sizes, using plain DataFrame operations.

Follows Gustedt, "Efficient sampling of random permutations" (2008). A hypergeometric matrix sets
how many rows each partition sends to each shard. Each partition is permuted and split according to
its row of the matrix, the rows are exchanged, and each shard is permuted again.

Partitions and permutations are derived from seeded hashes of a key rather than from read order.
As a result, task retries are deterministic, the first permutation needs only the keys, and full
rows cross the network only once.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townwire.session import stage

# Upper bound on partitions * shards, which limits everything collected or broadcast here.
MAX_CELLS = 2**19
MIN_PARTITION_ROWS = 256


def sample_allocation_matrix(
    sizes: list[int], n_shards: int, seed: int
) -> list[list[int]]:
    """Sample how many rows each partition sends to each shard under a uniform permutation.

    The matrix's row sums equal ``sizes``, and its column sums differ by at most one.
    """
    # Unlike np.random.Generator, RandomState supports populations of over a billion.
    rng = np.random.RandomState(seed)
    base_size, remainder = divmod(sum(sizes), n_shards)
    capacity = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = []
    for n_remaining in sizes:
        row, other_capacity = [], sum(capacity)
        for shard in range(n_shards):
            other_capacity -= capacity[shard]
            n_allocated = (
                int(rng.hypergeometric(capacity[shard], other_capacity, n_remaining))
                if n_remaining
                else 0
            )
            row.append(n_allocated)
            capacity[shard] -= n_allocated
            n_remaining -= n_allocated
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one, every permutation is equally likely, and the result depends
    only on the keys and ``seed``. If there are duplicate keys, including multiple nulls, the rows
    are first staged with surrogate keys, so the result also depends on the input's physical layout.
    Other columns of any type pass through unchanged, but existing ``shard`` or ``slot`` columns are
    replaced. Empty input gives empty output.
    """
    if not 0 < n_shards <= MAX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_CELLS}.")

    def hash_key(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), "key")

    keyed = df.select(F.struct("*").alias("row"), df[key].alias("key"))
    n_rows, n_keys = keyed.agg(F.count("*"), F.count_distinct(hash_key(1))).first()
    if n_keys < n_rows:
        keyed = stage(keyed.withColumn("key", F.monotonically_increasing_id()))
    n_partitions = max(1, min(n_rows // MIN_PARTITION_ROWS, MAX_CELLS // n_shards))
    hashed = keyed.select(
        "row",
        hash_key(1).alias("ticket"),
        F.pmod(hash_key(1), n_partitions).alias("sender"),
        hash_key(2).alias("second_ticket"),
        F.pmod(hash_key(2), n_partitions).alias("stretch"),
    )
    shard_ranges = _compute_shard_ranges(
        hashed.select("sender", "ticket"), n_partitions, n_shards, seed
    )
    in_range = F.expr(
        "sender = run_sender AND ticket BETWEEN first_ticket AND last_ticket"
    )
    sharded = hashed.join(F.broadcast(shard_ranges), in_range)
    permuted = _permute_shards(
        sharded.select("row", "shard", "stretch", "second_ticket")
    )
    passthrough_columns = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return permuted.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``shuffle_into_shards`` to a new directory without another shuffle.

    Each shard is a subdirectory. Reading its files in name order yields the rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_shard_ranges(
    hashes: DataFrame, n_partitions: int, n_shards: int, seed: int
) -> DataFrame:
    """Permute each partition by key hash and compute the hash range assigned to each shard."""
    row_number = F.row_number().over(Window.partitionBy("sender").orderBy("ticket"))
    permuted = stage(hashes.withColumn("place", row_number))
    sizes = dict(permuted.groupBy("sender").count().collect())
    matrix = sample_allocation_matrix(
        [sizes.get(partition, 0) for partition in range(n_partitions)], n_shards, seed
    )
    end_offsets = F.from_json(
        F.lit(json.dumps(np.cumsum(matrix, 1).tolist())), "array<array<bigint>>"
    )
    boundaries = hashes.sparkSession.range(1).select(
        F.posexplode(end_offsets).alias("sender", "ends")
    )
    return stage(
        permuted.join(F.broadcast(boundaries), "sender")
        .withColumn("shard", F.expr("size(filter(ends, cut -> cut < place))"))
        .groupBy(F.col("sender").alias("run_sender"), "shard")
        .agg(
            F.min("ticket").alias("first_ticket"), F.max("ticket").alias("last_ticket")
        )
    )


def _permute_shards(sharded: DataFrame) -> DataFrame:
    """Repartition the rows and assign slots. Hash buckets let many tasks sort each shard."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    bucket_sizes = sharded.groupBy("shard", "stretch").count()
    offsets = stage(
        bucket_sizes.select(
            "shard", "stretch", (running_count - F.col("count")).alias("earlier")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("second_ticket")
    )
    return (
        sharded.join(F.broadcast(offsets), ["shard", "stretch"])
        .repartitionByRange("shard", "stretch")
        .withColumn("slot", F.col("earlier") + row_number - 1)
    )
