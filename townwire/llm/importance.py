"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams
and bigrams are hashed into buckets, and a bucket distribution is fitted to each of the target and
raw corpora. A document's importance weight is its likelihood ratio under the two. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import to_struct_array
from townwire.llm.tasks import text_batches, text_udf
from townwire.llm.words import split_words
from townwire.operators.ordering import number_rows
from townwire.session import stage

BUCKETS = 2**14


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    words = split_words(pc.ascii_lower(texts))
    has_bigram = words.places > 0
    hashes = np.concatenate([words.hashes, words.ngram_hashes(2)[has_bigram]])
    text_indices = np.concatenate([words.owners, words.owners[has_bigram]])
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64), text_indices


def count_features(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count features per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in text_batches(batches):
            counts += np.bincount(
                _hash_features(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "count": counts[nonzero]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to that in ``raw``.

    The target is smoothed towards the raw distribution, so an empty target gives all zeros.
    """
    raw_counts = count_features(raw, n_buckets)
    target_counts = count_features(target, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_probs / raw_probs)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` with ``n_features`` and ``log_weight`` (both 0 if no words)."""
    ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> pa.Array:
        features, text_indices = _hash_features(texts, len(ratios_bc.value))
        return to_struct_array(
            n_features=np.bincount(text_indices, minlength=len(texts)),
            log_weight=np.bincount(
                text_indices, ratios_bc.value[features], len(texts)
            ).astype(float),
        )

    weights = text_udf(compute_weights, "struct<n_features bigint, log_weight double>")(
        "text"
    )
    return docs.select("doc_id", weights.alias("weights")).select("doc_id", "weights.*")


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key``, its 1-based rank ``draw``, and a ``kept`` flag for the top ``k`` rows.

    The noise is derived from a hash of ``doc_id``, so task retries are deterministic.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12)
    noise = -F.log(-F.log((bits + 0.5) / 2.0**52))
    keyed = stage(weighted.withColumn("sample_key", F.col("log_weight") + noise))
    order = [F.col("n_features") == 0, F.desc("sample_key"), "doc_id"]
    return number_rows(keyed, [], order, "draw").withColumn("kept", F.col("draw") <= k)


def resample(
    raw: DataFrame, target: DataFrame, k: int, n_buckets: int = BUCKETS, seed: int = 0
) -> DataFrame:
    """Sample ``k`` rows of ``raw``, or all if it has fewer, to match the ``target`` distribution.

    Returns one row per input row: ``doc_id``, ``n_features``, ``log_weight``, ``sample_key``,
    ``draw`` and ``kept``. Both models are fitted on every word of every text. Null and empty texts
    rank last, and ties go to the lower id. Rows with the same ``doc_id``, including null, get the
    same noise but are ranked individually. Other columns are ignored. An empty target gives a
    uniform sample, and an empty ``raw`` gives an empty result.
    """
    return gumbel_top_k(
        compute_importance_weights(raw, fit_log_ratios(target, raw, n_buckets)), k, seed
    )
