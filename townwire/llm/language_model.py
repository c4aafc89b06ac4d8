"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

Tokens and counts come from ``ngram_counts``. Unigrams use additive smoothing with
``PSEUDO_COUNT``. Higher-order n-grams use interpolated absolute discounting with a discount of 1:

    P(w | h) = (max(count(h w) - 1, 0) + successors(h) * P(w | h without its first word)) / count(h)

Singleton n-grams therefore need no space in the filter, though they still count as successors of
their history. Because counts are quantized, the probabilities for a given history sum to only
approximately 1.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townwire.llm.arrays import (
    to_list_array,
    find,
    filter_offsets,
    offsets_to_segment_ids,
    count_values,
)
from townwire.llm.corpus import assign_blocks, stage_and_clean_shuffle
from townwire.llm.frequency_filter import (
    QUESTIONS,
    FrequencyFilter,
    Layout,
    build_lookup_requests,
    build_filter,
    dequantize_counts,
    quantize_count,
    read_lookup_responses,
)
from townwire.llm.ngram_counts import (
    END,
    count_ngrams,
    iter_ngram_keys,
    lag_within_text,
    hash_tokens,
)
from townwire.llm.tasks import text_batches
from townwire.operators.joins import skew_join
from townwire.session import stage

PSEUDO_COUNT = 0.1
MAX_BROADCAST_FILTER_BYTES = 64 * 2**20
MAX_BROADCAST_WORDS = 2**20

_BLOCK_TEXT_BYTES = 8 * 2**20
_SCORES = "doc_id bigint, n_tokens bigint, score double, common_logs double, rare array<bigint>"


class CorpusTotals(NamedTuple):
    """Counts of texts, tokens and distinct tokens in the training corpus."""

    texts: int
    tokens: int
    distinct: int

    @property
    def smoothed_tokens(self) -> float:
        """The token count plus pseudocounts for each distinct token and one unknown token."""
        return self.tokens + PSEUDO_COUNT * (self.distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model.

    ``words`` holds the exact ``count`` for each token ``key``, used for the unigram baseline.
    """

    order: int
    totals: CorpusTotals
    counts: FrequencyFilter
    words: DataFrame


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens and store the counts in a frequency filter.

    Duplicate rows are counted each time. A model trained on empty input scores every text as 0.
    """
    ngrams = stage_and_clean_shuffle(count_ngrams(docs, order))
    words = ngrams.filter("width = 1").select("key", "count")
    higher_order = ngrams.filter("width > 1")
    sums = words.selectExpr(
        f"sum(count) FILTER (WHERE key = {END})", "sum(count)", "count(*)"
    )
    totals = CorpusTotals(*(total or 0 for total in sums.first()))
    # A history's count minus its n-grams' discounted counts is its number of distinct successors.
    start_histories = docs.sparkSession.range(2, order + 1).select(
        "id", F.lit(totals.texts)
    )
    successors = stage_and_clean_shuffle(
        ngrams.filter(F.col("width") < order)
        .select("key", "count")
        .union(start_histories)
        .union(higher_order.selectExpr("history", "1 - count"))
        .groupBy("key")
        .agg(
            F.expr("sum(count) AS successors"), F.expr("min(count) < 0 AS is_continued")
        )
        .filter("is_continued")
        .selectExpr("~key AS key", "successors")
    )
    entries = words.union(higher_order.selectExpr("key", "count - 1")).union(successors)
    return LanguageModel(order, totals, build_filter(entries), words)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_filter_bytes: int = MAX_BROADCAST_FILTER_BYTES,
    max_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under a
    unigram model with exact counts, and ``n_known`` is the number of in-vocabulary tokens.

    A filter of up to ``max_filter_bytes`` is broadcast; a larger one uses distributed lookups.
    Likewise, exact counts are broadcast for up to ``max_words`` common words and joined for the
    rest. Neither limit affects the scores.

    A null or empty text is scored as just the end token. Duplicate rows and rows with a null id are
    scored normally, other columns are ignored, and empty input gives an empty result.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    layout = model.counts.layout
    common_words_bc = broadcast(_collect_common_words(model.words, max_words))
    scorer = _Scorer(model.order, model.totals, layout, common_words_bc)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    if layout.n_bytes <= max_filter_bytes:
        scored = _score_with_broadcast_filter(
            texts, scorer, broadcast(model.counts.words())
        )
    else:
        scored = _score_in_blocks(texts, scorer, model.counts)
    with_row_ids = scored.withColumn("row", F.monotonically_increasing_id())
    return _with_base_scores(stage(with_row_ids), model)


@dataclass(frozen=True)
class _Scorer:
    """Model state sent to every task, including the broadcast counts of ``common`` words."""

    order: int
    totals: CorpusTotals
    layout: Layout
    common: Broadcast

    def needed(self, block: pa.Table) -> np.ndarray:
        """Return the sorted, distinct filter addresses that scoring ``block`` may probe."""
        addresses = []
        for batch in text_batches(block.to_batches()):
            tokens, offsets = hash_tokens(batch["text"])
            key_arrays = [tokens]
            for histories, ngrams in iter_ngram_keys(tokens, offsets, self.order):
                key_arrays += [~histories, ngrams]
            addresses += (
                self.layout.addresses(count_values(keys)[0]) for keys in key_arrays
            )
        return count_values(np.concatenate(addresses))[0]

    def score(self, probe: Callable, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Score a batch into the ``_SCORES`` schema. ``probe`` maps filter addresses to levels."""
        tokens, offsets = hash_tokens(batch["text"])
        probs = token_probabilities(
            tokens,
            offsets,
            self.order,
            self.totals,
            lambda keys: probe(self.layout.addresses(keys)),
        )
        counts = _map_distinct(partial(find, *self.common.value), tokens)
        text_indices = offsets_to_segment_ids(offsets)
        is_rare = counts == 0
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "score": np.bincount(text_indices, np.log10(probs)),
                "common_logs": np.bincount(
                    text_indices, np.log10(counts + PSEUDO_COUNT) * ~is_rare
                ),
                "rare": to_list_array(
                    tokens[is_rare], filter_offsets(is_rare, offsets)
                ),
            }
        )


def _score_with_broadcast_filter(
    texts: DataFrame, scorer: _Scorer, words: Broadcast
) -> DataFrame:
    def probe(addresses: np.ndarray) -> np.ndarray:
        return scorer.layout.probe(words.value, addresses)

    score_batch = partial(scorer.score, probe)
    return texts.mapInArrow(
        lambda batches: map(score_batch, text_batches(batches)), _SCORES
    )


def _score_in_blocks(
    texts: DataFrame, scorer: _Scorer, counts: FrequencyFilter
) -> DataFrame:
    """Look up each block's distinct keys in the distributed filter segments, then score the block.

    Both passes over a block reuse the same shuffle output, so the texts are shuffled only once.
    """

    def build_requests(block: pa.Table) -> pa.Table:
        return build_lookup_requests(block["block"][0].as_py(), scorer.needed(block))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        probe = partial(find, scorer.needed(block), read_lookup_responses(responses))
        batches = text_batches(block.to_batches())
        return pa.Table.from_batches(scorer.score(probe, batch) for batch in batches)

    blocks = assign_blocks(texts, _BLOCK_TEXT_BYTES)[0].groupBy("block")
    responses = counts.answer(blocks.applyInArrow(build_requests, QUESTIONS))
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(score_block, _SCORES)


def _map_distinct(
    func: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return func(distinct)[inverse]


def token_probabilities(
    tokens: np.ndarray,
    offsets: np.ndarray,
    order: int,
    totals: CorpusTotals,
    get_levels: Callable,
) -> np.ndarray:
    """Return each token's conditional probability. ``get_levels`` maps keys to quantized counts."""

    def lookup_counts(keys: np.ndarray, mask: np.ndarray | slice) -> np.ndarray:
        counts = np.zeros(len(keys))
        counts[mask] = dequantize_counts(_map_distinct(get_levels, keys[mask]))
        return counts

    counts = lookup_counts(tokens, slice(None))
    probs = np.minimum((counts + PSEUDO_COUNT) / totals.smoothed_tokens, 1)
    for histories, keys in iter_ngram_keys(tokens, offsets, order):
        # An n-gram's count is bounded by those of its sub-n-grams, which avoids most filter probes
        # and their false positives.
        history_counts = lag_within_text(counts, offsets, totals.texts)
        successors = np.minimum(
            lookup_counts(~histories, history_counts > 1), history_counts
        )
        has_successors = successors > 0
        discounted = np.minimum(
            lookup_counts(keys, has_successors & (counts > 1)), counts
        )
        total = np.maximum(history_counts, discounted + successors)
        np.divide(
            discounted + successors * probs, total, out=probs, where=has_successors
        )
        counts = discounted + (discounted > 0)
    return probs


def _collect_common_words(
    words: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys and counts of the most frequent words, sorted by key.

    The count cutoff is the lowest power of two that leaves at most ``max_words`` words.
    """
    level_col, min_level = quantize_count("count"), 1
    for level, n_words in sorted(
        words.groupBy(level_col).count().collect(), reverse=True
    ):
        if (max_words := max_words - n_words) < 0:
            min_level = level + 1
            break
    common_words = words.filter(level_col >= min_level).toArrow().sort_by("key")
    return common_words["key"].to_numpy(), common_words["count"].to_numpy()


def _with_base_scores(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Join in the counts of words that were not broadcast, and compute the unigram scores."""
    rare_stats = (
        skew_join(scored.selectExpr("row", "explode(rare) AS key"), model.words, "key")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + PSEUDO_COUNT)))
        .toDF("row", "n_found", "rare_logs")
    )
    joined = (
        scored.withColumn("n_rare", F.size("rare"))
        .drop("rare")
        .join(rare_stats, "row", "left")
    )
    n_tokens = F.col("n_tokens")
    n_unknown = F.col("n_rare") - F.col("n_found")
    log_count_sum = (
        F.col("common_logs") + F.col("rare_logs") + n_unknown * log10(PSEUDO_COUNT)
    )
    return joined.fillna(0, ["n_found", "rare_logs"]).select(
        "doc_id",
        "n_tokens",
        (n_tokens - n_unknown).alias("n_known"),
        (log_count_sum - n_tokens * log10(model.totals.smoothed_tokens)).alias(
            "base_score"
        ),
        "score",
    )
