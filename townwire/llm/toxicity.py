"""Classify text as toxic or non-toxic by comparing its compression under two zstandard dictionaries.

Each text is split into two kinds of window: its distinct words, and overlapping eight-word
passages, which capture word order. Each kind has one dictionary trained on toxic text and one
trained on non-toxic text, and every window is compressed with both. A window is a hit if the toxic
dictionary's output is small enough and saves enough bytes over the non-toxic one's. These thresholds
are calibrated on the training examples, along with a logistic regression that maps a document's hit
counts to a probability.

Labels apply to whole documents, but abuse is usually a few words in an otherwise non-toxic
document. The toxic dictionaries are therefore trained only on the words and phrases that
distinguish the toxic examples.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.llm.arrays import count_per_segment, find, count_values
from townwire.llm.tasks import WorkerCache, release_memory, text_slices, text_udf
from townwire.llm.window_lengths import (
    Dictionaries,
    WindowLengths,
    join_word_spans,
    passage_windows,
    word_windows,
)
from townwire.llm.words import TokenizedTexts, split_normalized_words, split_words
from townwire.operators.joins import add_optimizer_barrier
from townwire.session import stage

_SHINGLE_WORDS, _SKETCH_SHINGLES = 3, 12
_STEM_LENGTHS = (3, 4, 5)
_PHRASE_WORDS = 3
_SEARCH_PASSES = 2
_MIN_OCCURRENCES = 3
_MIN_TOXIC_SHARE = 0.8
_L2_PENALTY = 0.1


class Threshold(NamedTuple):
    """A hit compresses to at most ``most`` bytes with the toxic dictionary and saves at least ``saving``."""

    kind: str
    most: float
    saving: int


_WORD_THRESHOLDS = [
    Threshold("word", *params)
    for params in product([*range(10, 22), inf], range(1, 10))
]
_PASSAGE_THRESHOLDS = [Threshold("passage", inf, saving) for saving in range(2, 26, 2)]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries for each kind of window, hit thresholds, and logistic regression weights.

    The weights correspond to the intercept, the distinct word count, and each threshold's hit count.
    """

    weights: tuple[float, ...]
    thresholds: tuple[Threshold, ...] = ()
    words: Dictionaries = Dictionaries()
    passages: Dictionaries = Dictionaries()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 24 * 2**20,
    n_thresholds: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Trains on a deterministic random sample of at most ``max_documents`` whole texts, totaling at
    most ``max_bytes``. Exact duplicates count as one example, toxic if any of them is labeled so.
    Near-duplicates with the same label also count once. Unless both classes are present, every
    text scores the smoothed fraction of toxic examples, which is 1/3 for an empty sample.
    """
    examples = _drop_near_duplicates(
        _sample_examples(docs, labels, max_documents, max_bytes)
    )
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            (np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2)), 0)
        )
    texts = examples["text"].combine_chunks()
    word_dicts, passage_dicts = _train_dictionaries(texts, is_toxic)
    release_memory()
    candidates = _WORD_THRESHOLDS + (_PASSAGE_THRESHOLDS if passage_dicts.toxic else [])
    lengths = WindowLengths(word_dicts, passage_dicts)
    features = np.vstack(
        [
            _extract_features(batch, lengths, candidates)
            for batch in _iter_normalized_words(texts)
        ]
    )
    selected_indices, weights = _calibrate(features, is_toxic, n_thresholds)
    release_memory()
    return ToxicityModel(
        weights,
        tuple(candidates[index] for index in selected_indices),
        word_dicts,
        passage_dicts,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is >= 0.5).

    The score depends only on the full text, so duplicate rows, null ids and other columns do not
    affect it. A null or empty text has no hits. Empty input produces empty output.
    """
    scored_df = add_optimizer_barrier(
        docs.select(
            "doc_id",
            _build_scoring_udf(docs.sparkSession, model)("text").alias("score"),
        )
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Does not shuffle."""
    return docs.filter(_build_scoring_udf(docs.sparkSession, model)("text") < threshold)


def _build_scoring_udf(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[str], Column]:
    lengths = WorkerCache(spark, partial(WindowLengths, model.words, model.passages))
    thresholds = model.thresholds
    weights = np.array(model.weights)

    def score(texts: pa.Array) -> pa.Array:
        features = _extract_features(
            split_normalized_words(texts), lengths.get(), thresholds
        )
        return pa.array(_sigmoid(features @ weights))

    return text_udf(score, "double")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    examples = stage(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .selectExpr(
            "text", "toxic", "xxhash64(text) AS ticket", "octet_length(text) AS size"
        )
    )
    sizes = (
        examples.select("ticket", "size")
        .orderBy("ticket")
        .limit(max_documents)
        .toArrow()
    )
    selected_hashes = sizes["ticket"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        F.col("ticket") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
    return examples.filter(within_budget).toArrow().sort_by("ticket")


def _drop_near_duplicates(examples: pa.Table) -> pa.Table:
    """Drop examples whose bottom-k shingle sketch mostly overlaps earlier ones with the same label.

    Otherwise every word of a heavily duplicated toxic text would look abusive.
    """
    texts = examples["text"].combine_chunks()
    sketches = []
    for words in (split_words(texts[row_slice]) for row_slice in text_slices(texts)):
        shingles = np.split(words.ngram_hashes(_SHINGLE_WORDS), words.bounds[1:-1])
        sketches += (
            set(np.sort(doc_shingles)[:_SKETCH_SHINGLES].tolist())
            for doc_shingles in shingles
        )
    seen_by_label, keep_mask = (set(), set()), []
    for sketch, label in zip(sketches, examples["toxic"].to_pylist()):
        keep_mask.append(2 * len(sketch & seen_by_label[label]) <= len(sketch))
        seen_by_label[label].update(sketch)
    return examples.filter(pa.array(keep_mask, pa.bool_()))


def _distinct_words(words: TokenizedTexts) -> TokenizedTexts:
    """Deduplicate the words within each text so that repeats do not count as extra evidence."""
    doc_word_pairs = count_values(words.owners << 32 | words.codes)[0]
    offsets = np.searchsorted(doc_word_pairs, np.arange(len(words.bounds)) << 32)
    return TokenizedTexts(words.vocabulary, doc_word_pairs.astype(np.int32), offsets)


def _iter_normalized_words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return (
        split_normalized_words(texts[row_slice]) for row_slice in text_slices(texts)
    )


def _train_dictionaries(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[Dictionaries, Dictionaries]:
    """Train the word dictionaries, then passage dictionaries for toxic examples with no toxic word.

    Most non-toxic examples are held out of the dictionaries so that calibration includes unseen text.
    """
    words = _distinct_words(split_normalized_words(texts))
    is_nontoxic_train = ~is_toxic & (np.cumsum(~is_toxic) % 3 == 1)
    release_memory()
    is_toxic_word = (
        is_toxic[words.owners] & _select_toxic_words(words, is_toxic)[words.codes]
    )
    windows = word_windows(words.vocabulary)[words.codes]
    word_dicts = Dictionaries.train(
        windows[is_toxic_word], windows[is_nontoxic_train[words.owners]]
    )

    is_unexplained = is_toxic & (count_per_segment(is_toxic_word, words.bounds) == 0)
    phrases = _select_toxic_phrases(
        split_normalized_words(texts.filter(is_unexplained)), texts.filter(~is_toxic)
    )
    if not len(phrases):
        return word_dicts, Dictionaries()
    passages = [
        passage_windows(batch)[0]
        for batch in _iter_normalized_words(texts.filter(is_nontoxic_train))
    ]
    return word_dicts, Dictionaries.train(phrases, np.concatenate(passages))


def _select_toxic_words(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return a vocabulary mask of words that occur, or whose stems occur, almost only in toxic examples.

    Each pass excludes the toxic examples already explained by a selected word, exposing rarer terms.
    """
    stems = (
        pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
        for stem_length in _STEM_LENGTHS
    )
    groupings = [
        form.dictionary_encode().indices.to_numpy()
        for form in (words.vocabulary, *stems)
    ]
    is_indicator, is_unexplained = (
        np.zeros(len(words.vocabulary), bool),
        is_toxic.copy(),
    )
    for _ in range(_SEARCH_PASSES):
        class_counts = [
            np.bincount(
                words.codes[example_mask[words.owners]], minlength=len(is_indicator)
            )
            for example_mask in (is_unexplained, ~is_toxic)
        ]
        for group_ids in groupings:
            is_indicator |= _is_toxic_indicator(
                *(np.bincount(group_ids, counts) for counts in class_counts)
            )[group_ids]
        is_unexplained[words.owners[is_indicator[words.codes]]] = False
    return is_indicator


def _select_toxic_phrases(
    toxic_texts: TokenizedTexts, nontoxic_texts: pa.Array
) -> np.ndarray:
    """Return the spans of toxic examples whose word trigrams rarely occur in non-toxic examples."""
    ngram_hashes = toxic_texts.ngram_hashes(_PHRASE_WORDS)
    unique_hashes, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
    # Reserve index 0 for n-grams that occur in no toxic example.
    deduplicated_ids = count_values(toxic_texts.owners << 32 | ngram_ids + 1)[0].astype(
        np.int32
    )
    toxic_counts = np.bincount(deduplicated_ids, minlength=len(unique_hashes) + 1)
    nontoxic_counts = np.zeros_like(toxic_counts)
    for batch in _iter_normalized_words(nontoxic_texts):
        matched_ids = find(
            unique_hashes,
            np.arange(len(unique_hashes)) + 1,
            batch.ngram_hashes(_PHRASE_WORDS),
        )
        nontoxic_counts += np.bincount(matched_ids, minlength=len(toxic_counts))
    ends_toxic_ngram = _is_toxic_indicator(toxic_counts, nontoxic_counts)[
        ngram_ids + 1
    ] & (toxic_texts.places >= _PHRASE_WORDS - 1)
    starts, stops = (
        np.flatnonzero(np.diff(ends_toxic_ngram, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return join_word_spans(toxic_texts, starts - _PHRASE_WORDS + 1, stops)


def _is_toxic_indicator(
    toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that are significantly overrepresented in toxic examples."""
    total_counts = toxic_counts + nontoxic_counts
    base_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    toxic_share = np.clip(toxic_counts / np.maximum(total_counts, 1), 1e-9, 1 - 1e-9)
    kl_divergence = toxic_share * np.log(toxic_share / base_rate)
    kl_divergence += (1 - toxic_share) * np.log((1 - toxic_share) / (1 - base_rate))
    # By the Chernoff bound, fewer than one repeated term is expected to pass this test by chance.
    is_significant = total_counts * kl_divergence > np.log(
        1 + np.count_nonzero(total_counts > 1)
    )
    return (
        is_significant
        & (toxic_counts >= _MIN_OCCURRENCES)
        & (toxic_share > max(_MIN_TOXIC_SHARE, base_rate))
    )


def _extract_features(
    words: TokenizedTexts, lengths: WindowLengths, thresholds: Sequence[Threshold]
) -> np.ndarray:
    """Return one row per text: an intercept, then log1p of the distinct word count and each hit count.

    Only the kinds of window that a threshold uses are compressed.
    """
    distinct_words = _distinct_words(words)
    lengths_by_kind = {
        kind: (
            lengths.of_words(distinct_words)
            if kind == "word"
            else lengths.of_passages(words)
        )
        for kind in {threshold.kind for threshold in thresholds}
    }
    counts = [distinct_words.sizes]
    for kind, max_length, min_saving in thresholds:
        toxic_lengths, nontoxic_lengths, offsets = lengths_by_kind[kind]
        counts.append(
            count_per_segment(
                (toxic_lengths <= max_length)
                & (nontoxic_lengths - toxic_lengths >= min_saving),
                offsets,
            )
        )
    return np.column_stack([np.ones(len(words.sizes)), *np.log1p(counts)])


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, n_thresholds: int
) -> tuple[list, tuple]:
    """Choose thresholds by greedy forward selection and return their indices and the fitted weights."""
    # Add an empty non-toxic example, since the training texts may all be far longer than some documents.
    features, is_toxic = np.vstack([features, np.eye(1, features.shape[1])]), np.append(
        is_toxic, False
    )
    selected = [0, 1]
    for _ in range(n_thresholds):
        candidates = (
            column for column in range(features.shape[1]) if column not in selected
        )
        selected.append(
            min(
                candidates,
                key=lambda candidate: _fit_logistic_regression(
                    features[:, [*selected, candidate]], is_toxic
                ),
            )
        )
    return [column - 2 for column in selected[2:]], _fit_logistic_regression(
        features[:, selected], is_toxic
    )[1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression by Newton's method and return its loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(12):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        weights -= np.linalg.solve(
            hessian, (probabilities - is_toxic) @ features + ridge @ weights
        )
    log_loss = np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum()
    return log_loss + weights @ ridge @ weights / 2, tuple(weights.tolist())
