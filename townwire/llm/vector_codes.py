"""Compress embeddings to a few bytes each using product quantization with exact integer arithmetic.

Each vector is split into equal-width contiguous subvectors (``parts``), and each subvector is
replaced by the index of the nearest centroid in that position's codebook. The codebooks are trained
with k-means over all vectors. Tasks index the subvectors of each block in ``AnchorTree``s once. A
k-means iteration is then a single scan of the trees that shuffles only a sum and a count per
centroid, so neither duplicates nor large clusters cause task skew. Integer arithmetic makes the
result independent of partitioning.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.llm.anchor_tree import AnchorTree, Codebook
from townwire.llm.arrays import to_binary_array, to_list_array, from_binary_array
from townwire.llm.tasks import SETTINGS, WorkerCache, rebatch
from townwire.session import checkpoint, configure
from townwire.sources.paths import HadoopFileSystem

MAX_CODEBOOK_SIZE = 256
# Maximum total number of vector components per block.
BLOCK_COMPONENTS = 2**19


@dataclass(frozen=True)
class VectorCodes:
    """The ``codebooks``, of shape (parts, entries, width), and the ``codes``, one row per vector.

    Each row has the passthrough columns, a ``code`` of one byte per subvector, and the squared ``error``.
    """

    codebooks: np.ndarray
    scale: int
    codes: DataFrame

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, or return null if the code is null or the wrong length."""
        centroids = self.codebooks / self.scale

        def reconstruct(codes: pa.Array) -> pa.Array:
            centroid_ids = from_binary_array(codes, np.uint8).reshape(
                len(codes), len(centroids)
            )
            vectors = centroids[np.arange(len(centroids)), centroid_ids]
            return to_list_array(
                vectors.ravel(), np.arange(len(codes) + 1) * centroids[:, 0].size
            )

        # Spark evaluates the UDF on every row, even inside a conditional, so replace invalid codes.
        is_valid = F.length(code) == len(centroids)
        safe_code = F.when(is_valid, code).otherwise(F.lit(bytes(len(centroids))))
        return F.when(is_valid, F.arrow_udf(reconstruct, "array<double>")(safe_code))

    def write(self, folder: str) -> None:
        """Write to a new folder. The codebooks are written last so that partial output is never read."""
        self.codes.write.parquet(f"{folder}/codes")
        shape = self.codebooks.shape
        components = self.codebooks.ravel().tolist()
        model = json.dumps(
            {"scale": self.scale, "shape": shape, "components": components}
        )
        HadoopFileSystem(self.codes.sparkSession, str(folder)).publish_text(
            f"{folder}/codebooks.json", model
        )


def read_vector_codes(spark: SparkSession, folder: str) -> VectorCodes:
    """Load saved codes and their codebooks for use with ``decode`` or ``encode_vectors``."""
    model = json.loads(
        HadoopFileSystem(spark, str(folder)).read_bytes(f"{folder}/codebooks.json")
    )
    codebooks = np.array(model["components"], np.int64).reshape(model["shape"])
    return VectorCodes(codebooks, model["scale"], spark.read.parquet(f"{folder}/codes"))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: int = 1024,
    keep: Sequence[str] = ("vec_id",),
    block_components: int = BLOCK_COMPONENTS,
) -> VectorCodes:
    """Scale each ``embedding`` to ``floor(scale * x)``, train codebooks on all of them, and encode them.

    Centroids are initialized from the vectors with the lowest ``vec_id``. Each iteration assigns
    every subvector to its nearest centroid, breaking ties by lowest index, and sets the centroid of
    each non-empty cluster to its floored mean. With fewer vectors than ``entries``, there is one
    centroid per vector.

    Vectors that are null or have a null, NaN or infinite component are dropped. The rest, including
    empty ones, are zero-padded to the maximum dimension, rounded up to a multiple of ``parts``.
    Duplicate rows all count. Null ids sort last, and equal ids are ordered by embedding. The only
    other columns read are those in ``keep``, and empty input produces empty codebooks. Raises
    ``ValueError`` if the components are so large that a squared error could overflow 64 bits; use
    a lower ``scale`` in that case.
    """
    if not 0 < entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"A codebook holds 1 to {MAX_CODEBOOK_SIZE} entries.")
    valid_df = _filter_finite_vectors(vectors).select(
        "vec_id", "embedding", F.struct(*keep).alias("kept")
    )
    max_dim, max_magnitude = _get_max_dim_and_magnitude(valid_df)
    width = ceil(max_dim / parts)
    split_vectors = _make_subvector_splitter(max_magnitude, parts, width, scale)

    seed_df = valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
    codebooks = split_vectors(
        seed_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    rows_per_block = max(block_components // (parts * width), 1)
    blocks = checkpoint(
        _build_block_trees(
            valid_df.select("kept", "embedding"), split_vectors, rows_per_block
        )
    )
    for _ in range(rounds):
        codebooks = _run_kmeans_iteration(codebooks, blocks.select("trees"))
    return VectorCodes(codebooks, scale, _encode_blocks(blocks, codebooks))


def encode_vectors(
    vectors: DataFrame,
    codebooks: np.ndarray,
    scale: int,
    keep: Sequence[str] = ("vec_id",),
) -> VectorCodes:
    """Encode new vectors with the ``codebooks`` and ``scale`` from an earlier ``compress_vectors``.

    The codebooks are not retrained, so old and new codes can share a table. Invalid or short
    vectors, ties, duplicate rows and other columns are handled as in ``compress_vectors``. Empty
    input produces no codes. Raises ``ValueError`` if the codebooks are empty or a vector exceeds
    their dimension.
    """
    parts, entries, width = codebooks.shape
    valid_df = _filter_finite_vectors(vectors).select(
        F.struct(*keep).alias("kept"), "embedding"
    )
    max_dim, max_magnitude = _get_max_dim_and_magnitude(valid_df)
    if not entries or max_dim > parts * width:
        raise ValueError(
            f"The codebooks have no entries for vectors of {max_dim} components."
        )
    rows_per_block = max(BLOCK_COMPONENTS // (parts * width), 1)
    blocks = _build_block_trees(
        valid_df,
        _make_subvector_splitter(max_magnitude, parts, width, scale),
        rows_per_block,
    )
    return VectorCodes(codebooks, scale, _encode_blocks(blocks, codebooks))


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.forall("embedding", lambda component: F.abs(component) < inf)
    )


def _get_max_dim_and_magnitude(df: DataFrame) -> tuple[int, float]:
    """Return the maximum vector dimension (at least 1) and the maximum absolute component value."""
    max_magnitude_expr = "max(greatest(array_max(embedding), -array_min(embedding)))"
    max_dim, max_magnitude = df.selectExpr(
        "max(size(embedding))", max_magnitude_expr
    ).first()
    return max_dim or 1, max_magnitude or 0


def _make_subvector_splitter(
    max_magnitude: float, parts: int, width: int, scale: int
) -> partial:
    if max_magnitude * scale + 1 > 2**30 / (parts * width) ** 0.5:
        raise ValueError(
            f"A component of {max_magnitude} is too large for a scale of {scale}."
        )
    return partial(_to_integer_subvectors, parts=parts, width=width, scale=scale)


def _to_integer_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Return the scaled, zero-padded components as an array of shape (parts, n_vectors, width)."""
    padded = np.zeros((len(vectors), parts * width), np.int64)
    has_value = np.arange(parts * width) < vectors.value_lengths().to_numpy()[:, None]
    padded[has_value] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return np.ascontiguousarray(padded.reshape(-1, parts, width).swapaxes(0, 1))


def _build_block_trees(
    df: DataFrame, split_vectors: partial, rows_per_block: int
) -> DataFrame:
    """Return one row per block of vectors, with its ``kept`` columns and ``trees`` (one per part)."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, rows_per_block):
            trees = [
                AnchorTree.build(points).to_bytes()
                for points in split_vectors(block["embedding"])
            ]
            passthrough = to_list_array(block["kept"], np.array([0, len(block)]))
            yield pa.record_batch({"kept": passthrough, "trees": [trees]})

    configure(df.sparkSession, SETTINGS)
    passthrough_ddl = df.schema["kept"].dataType.toDDL()
    return df.mapInArrow(
        build_trees, f"kept array<struct<{passthrough_ddl}>>, trees array<binary>"
    )


def _prepare_codebooks(codebooks: np.ndarray) -> list[Codebook]:
    return list(map(Codebook, codebooks))


def _run_kmeans_iteration(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Run one k-means iteration, collecting one row per non-empty cluster to the driver."""
    codebook_cache = WorkerCache(blocks.sparkSession, _prepare_codebooks, codebooks)
    parts, entries, width = codebooks.shape
    agg_columns = ["count", *(f"sum_{dim}" for dim in range(width))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for trees in (
            trees for batch in batches for trees in batch["trees"].to_pylist()
        ):
            for part_totals, tree, codebook in zip(totals, trees, codebook_cache.get()):
                sums, counts = AnchorTree.from_bytes(tree).totals(codebook)
                part_totals += np.column_stack([counts, sums])
        nonempty_clusters = np.nonzero(totals[..., 0])
        yield pa.record_batch(
            [*nonempty_clusters, *totals[nonempty_clusters].T.copy()],
            ["part", "entry", *agg_columns],
        )

    schema = ", ".join(f"{name} bigint" for name in ["part", "entry", *agg_columns])
    totals = (
        blocks.mapInArrow(aggregate_partition, schema)
        .groupBy("part", "entry")
        .sum(*agg_columns)
    )
    updated_codebooks = codebooks.copy()
    for part, entry, count, *sums in totals.collect():
        updated_codebooks[part, entry] = [total // count for total in sums]
    return updated_codebooks


def _encode_blocks(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    codebook_cache = WorkerCache(blocks.sparkSession, _prepare_codebooks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, serialized_trees in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            trees = map(AnchorTree.from_bytes, serialized_trees.as_py())
            centroid_ids, errors = zip(
                *map(AnchorTree.assign, trees, codebook_cache.get())
            )
            codes = np.column_stack(centroid_ids).astype(np.uint8)
            packed_codes = to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * len(centroid_ids)
            )
            yield pa.record_batch(
                {"kept": passthrough.values, "code": packed_codes, "error": sum(errors)}
            )

    passthrough_ddl = blocks.schema["kept"].dataType.elementType.toDDL()
    encoded_df = blocks.mapInArrow(
        encode, f"kept struct<{passthrough_ddl}>, code binary, error bigint"
    )
    return encoded_df.select("kept.*", "code", "error")
