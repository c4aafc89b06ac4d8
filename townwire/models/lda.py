"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Given the same seed and partitioning, the model matches Spark ML's ``LDA`` with a subsampling rate
and learning offset of 1 and fixed priors. As in Spark ML, each iteration samples the corpus with
replacement at a fraction of 1. Spark ML runs inference one document at a time and repeats it for
duplicate samples. Here each task vectorizes over hundreds of documents and fits each only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.session import checkpoint, pickle_module_by_value

pickle_module_by_value(__name__)

LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3

_INIT_GAMMA_SHAPE = 100.0
# Spark ML uses this seed for scoring, regardless of the training seed.
_SCORING_SEED = 1421925485
_EPSILON = 1e-100
# Bytes of documents buffered per task, and words per group (sized to fit in the CPU cache).
_BLOCK_BYTES = 32 * 2**20
_GROUP_WORDS = 2**14
_UNCONVERGED_FRACTION = 0.6


def fit_topics(
    documents: DataFrame, n_features: int, n_topics: int, steps: int, seed: int
) -> np.ndarray:
    """Fit LDA on the documents' ``features`` vectors and return the topic-word weight matrix."""
    spark = documents.sparkSession
    corpus = checkpoint(
        documents.select(
            F.monotonically_increasing_id(), *_to_bag_of_words(F.col("features"))
        )
    )
    n_partitions = corpus.rdd.getNumPartitions()
    rng = spark._jvm.java.util.Random(seed)
    topics = _random_weights(spark, rng.nextLong(), n_topics * n_features).reshape(
        n_topics, -1
    )
    n_updates = 0
    for _ in range(steps):
        sample_df = corpus.sample(
            withReplacement=True, fraction=1.0, seed=rng.nextLong()
        )
        if sample_df.isEmpty():
            continue
        base_seed = rng.nextLong()
        partition_inits = [
            _random_weights(spark, base_seed + i, n_topics) for i in range(n_partitions)
        ]
        counts = _expected_counts(
            sample_df, _compute_word_probabilities(topics), partition_inits
        )
        n_updates += 1
        learning_rate = (1 + n_updates) ** -LEARNING_DECAY
        topics = (1 - learning_rate) * topics + learning_rate * (counts + 1 / n_topics)
    return topics


def infer_topic_distribution(
    spark: SparkSession, features: Column, topics: np.ndarray
) -> Column:
    """Infer the topic distribution of a non-empty document, as an array that sums to 1."""
    word_probs = spark.sparkContext.broadcast(_compute_word_probabilities(topics))
    init_weights = _random_weights(spark, _SCORING_SEED, len(topics))

    @F.arrow_udf("array<double>")
    def infer_topics(words: pa.Array, counts: pa.Array) -> pa.Array:
        weights = _fit_documents(
            *_flatten_documents(words, counts), word_probs.value, init_weights
        ).T
        probs = weights / weights.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(probs) + 1) * len(init_weights), probs.ravel()
        )

    return infer_topics(*_to_bag_of_words(features))


def _to_bag_of_words(features: Column) -> tuple[Column, Column]:
    """Unpack a sparse or dense vector into ``words`` (indices) and ``counts`` columns."""
    vector = F.unwrap_udt(features)
    words = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return words.alias("words"), vector["values"].alias("counts")


def _random_weights(spark: SparkSession, seed: int, size: int) -> np.ndarray:
    """Sample initial weights near 1 using Spark ML's RNG, so the same seed gives the same values."""
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_array[0], seed_array[1] = np.array([seed % 2**64], ">u8").view(">i4").tolist()
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_array
    )
    basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(spark._jvm, "breeze.stats.distributions.Gamma")
    samples = gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis).sample(size)
    return np.array(samples.mkString(" ").split(), float)


def _expected_counts(
    sample_df: DataFrame, word_probs: np.ndarray, partition_inits: list[np.ndarray]
) -> np.ndarray:
    """Compute expected topic-word counts (E-step), collecting only the totals to the driver."""
    model = sample_df.sparkSession.sparkContext.broadcast((word_probs, partition_inits))
    try:
        partial_counts = sample_df.mapInArrow(
            partial(_compute_partition_counts, model),
            "topic long, counts array<double>",
        )
        totals = partial_counts.groupBy("topic").agg(
            Summarizer.sum(array_to_vector("counts"))
        )
        return np.array([total.toArray() for _, total in sorted(totals.collect())])
    finally:
        model.destroy()


def _compute_partition_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    word_probs, partition_inits = model.value
    init_weights = partition_inits[TaskContext.get().partitionId()]
    totals = np.zeros_like(word_probs)
    for block in _iter_blocks(batches):
        _, unique_indices, sample_counts = np.unique(
            block[0].to_numpy(), return_index=True, return_counts=True
        )
        _, *bow_columns = (
            column.combine_chunks() for column in block.take(unique_indices).columns
        )
        lengths, words, counts = _flatten_documents(*bow_columns)
        topic_weights = _exp_digamma(
            _fit_documents(lengths, words, counts, word_probs, init_weights)
        )
        likelihoods = sum(
            w.repeat(lengths) * p[words] for w, p in zip(topic_weights, word_probs)
        )
        ratios = counts * sample_counts.repeat(lengths) / (likelihoods + _EPSILON)
        for total, weights in zip(totals, topic_weights):
            total += np.bincount(words, weights.repeat(lengths) * ratios, len(total))
    yield pa.record_batch(
        {"topic": np.arange(len(totals)), "counts": list(totals * word_probs)}
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= _BLOCK_BYTES:
            yield pa.Table.from_batches(block)
            block, size = [], 0
    if block:
        yield pa.Table.from_batches(block)


def _flatten_documents(
    words: pa.Array, counts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document lengths and the flattened word indices and counts."""
    lengths = words.value_lengths().to_numpy().astype(np.intp)
    return (
        lengths,
        words.flatten().to_numpy().astype(np.intp),
        counts.flatten().to_numpy(),
    )


def _fit_documents(
    lengths: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
    word_probs: np.ndarray,
    init_weights: np.ndarray,
) -> np.ndarray:
    """Infer each document's topic weights, iterating from ``init_weights`` until convergence.

    Documents of similar length are batched together. Some need 100x the usual number of iterations,
    so a group stops once enough of its documents converge, and the rest are regrouped.
    """
    weights = np.repeat(init_weights[:, None], len(lengths), axis=1)
    offsets = lengths.cumsum() - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        unconverged = []
        while len(pending):
            positions = np.arange(lengths[pending[0]])[:, None]
            group, pending = np.split(pending, [max(1, _GROUP_WORDS // len(positions))])
            # NumPy is fastest when the longer axis is contiguous in memory.
            layout = "F" if len(positions) > len(group) else "C"
            is_word = np.less(positions, lengths[group], order=layout)
            indices = np.add(offsets[group], positions * is_word, order=layout)
            group_probs = word_probs.take(words[indices.ravel(layout)], axis=1)
            group_probs = group_probs.reshape(
                len(group_probs), *indices.shape, order=layout
            )
            padded = np.multiply(counts[indices], is_word, order=layout)
            weights[:, group], is_active = _refine_topic_weights(
                group_probs, padded, weights.take(group, axis=1)
            )
            unconverged.append(group[is_active])
        pending = np.concatenate(unconverged)
    return weights


def _refine_topic_weights(
    word_probs: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's updated topic weights and a mask of its unconverged documents.

    ``word_probs`` has axes (topic, word, document). Short documents are padded with zero counts.
    """
    n_topics, n_documents = weights.shape
    is_active = np.ones(n_documents, bool)
    final_weights = np.empty_like(weights)
    while np.count_nonzero(is_active) > _UNCONVERGED_FRACTION * n_documents:
        new_weights = _exp_digamma(weights)
        ratios = np.einsum("twd,td->wd", word_probs, new_weights)
        ratios += _EPSILON
        new_weights *= np.einsum(
            "twd,wd->td", word_probs, np.divide(counts, ratios, out=ratios)
        )
        new_weights += 1 / n_topics
        exceeds_tolerance = (
            np.abs(new_weights - weights).sum(axis=0) / n_topics > TOLERANCE
        )
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        final_weights[:, converged], weights = new_weights[:, converged], new_weights
        is_active &= exceeds_tolerance
    return np.where(is_active, weights, final_weights), is_active


def _compute_word_probabilities(topics: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log beta])``, the geometric mean of each word's probability per topic."""
    return _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))``.

    Evaluates the asymptotic series at ``x + 6``, then applies six recurrence steps in pairs.
    """
    shifted, pair = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = inverse_sq * (-1 / 12)
    for coef in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coef
        series *= inverse_sq
    series -= inverse / 2
    series -= (2 * x + 5) * (1 / pair + (2 * pair + 10) / (pair * (pair + 10) + 24))
    # Match Spark ML's digamma, which is lower by up to 3e-9. Training would amplify the difference.
    spark_inverse_sq = 1 / np.square(np.maximum(x, x - np.floor(x) + 49))
    series -= spark_inverse_sq * spark_inverse_sq * (1 / 60 - spark_inverse_sq / 126)
    return shifted * np.exp(series, out=series)
