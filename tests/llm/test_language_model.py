import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    given,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import data_dir, values
from townwire.llm import language_model, ngram_counts, queries
from townwire.llm.language_model import (
    score_documents,
    token_probabilities,
    train_language_model,
)
from townwire.session import stage

RESULT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def reference_tokenize(text: str | None) -> list:
    return [*split_words(text, lower=True), None]


def build_unigram_scorer(train_texts: list):
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text: str | None) -> tuple:
        freqs = [counts[token] for token in reference_tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((count + 0.1) / total) for count in freqs),
        )

    return score


def quantised(count: int) -> float:
    """Return the midpoint of the range of counts with the same bit length as ``count``."""
    return count and (2 ** (count.bit_length() - 1) + 2 ** count.bit_length() - 1) / 2


def build_ngram_scorer(train_texts: list, order: int, quantize=int):
    """Build a reference n-gram scorer from exact counts, applying ``quantize`` on lookup."""

    def ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [" "] * order + reference_tokenize(text)
        ends = range(order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    counts = Counter(
        gram for text in train_texts for grams in ngrams(text) for gram in grams
    )
    successors = Counter(gram[:-1] for gram in counts)
    totals = Counter(gram[:-1] for gram in counts.elements())

    def probability(grams: list[tuple]) -> float:
        prob = (quantize(counts[grams[0]]) + 0.1) / (
            totals[()] + 0.1 * (successors[()] + 1)
        )
        for gram in grams[1:]:
            if totals[history := gram[:-1]]:
                discounted = quantize(max(counts[gram] - 1, 0))
                backoff = quantize(successors[history])
                discount = len(history) > 1
                total = totals[history]
                total = (
                    total
                    if history[-1] == " "
                    else quantize(total - discount) + discount
                )
                prob = (discounted + backoff * prob) / max(total, discounted + backoff)
        return prob

    return lambda text: sum(log10(probability(grams)) for grams in ngrams(text))


@pytest.mark.parametrize(
    "order, room", [(1, 2**20), (2, 2**20), (3, 2**20), (2, 1500), (3, 0)]
)
def test_scores_approximate_exact_count_reference(spark, order, room):
    texts = [
        " ".join(generate_text(6, (n * step) % 47) for step in range(1, 9))
        for n in range(90)
    ]
    texts = [f"{text} {generate_text(10, 100 + n)}" for n, text in enumerate(texts)]
    model = train_language_model(documents(spark, enumerate(texts[:80])), order)
    rows = score_documents(documents(spark, enumerate(texts)), model, room).collect()

    def errors_per_token(scorer) -> list[float]:
        return [
            abs(row.score - scorer(texts[row.doc_id])) / row.n_tokens for row in rows
        ]

    # The filter differs from a table of quantized counts only by its false positives.
    assert (
        max(errors_per_token(build_ngram_scorer(texts[:80], order, quantised))) < 0.03
    )
    errors_vs_exact = errors_per_token(build_ngram_scorer(texts[:80], order))
    assert np.mean(errors_vs_exact) < 0.08 and max(errors_vs_exact) < log10(2)


def test_broadcast_and_join_scores_match_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BUCKET_TEXT_BYTES", 500)
    monkeypatch.setattr(language_model, "_BLOCK_TEXT_BYTES", 50_000)
    docs = documents(spark, edge_case_rows())
    train_rows = edge_case_rows()[:10]
    model = train_language_model(documents(spark, train_rows))
    broadcast = values(score_documents(docs, model), *RESULT_COLUMNS)
    joined = values(
        score_documents(docs, model, max_filter_bytes=2000, max_words=50),
        *RESULT_COLUMNS,
    )
    reference_scorer = build_unigram_scorer([text for _, text in train_rows])
    expected = [(doc_id, *reference_scorer(text)) for doc_id, text in edge_case_rows()]
    expected.sort(key=lambda row: [(value is not None, value) for value in row])
    for broadcast_row, joined_row, expected_row in zip(
        broadcast, joined, expected, strict=True
    ):
        assert (
            broadcast_row[:3] == joined_row[:3] == expected_row[:3]
            and broadcast_row[4] < 0
        )
        assert [broadcast_row[3], joined_row[3]] == pytest.approx(
            [expected_row[3]] * 2, rel=1e-9
        )
        assert joined_row[4] == broadcast_row[4]


def test_scores_are_independent_of_broadcast_limit_and_probabilities_sum_near_one(
    spark,
):
    texts = [row["text"] for row in given()]
    docs = documents(spark, enumerate(texts))
    model = train_language_model(docs)
    layout = model.counts.layout
    words = model.counts.words()
    scores = (score_documents(docs, model, limit) for limit in (layout.n_bytes, 0))
    broadcast, joined = (values(scored, "doc_id", "score") for scored in scores)
    assert layout.n_segments > 1 and broadcast == joined

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        return layout.probe(words, layout.addresses(keys))

    tokens = ngram_counts.hash_tokens(pa.array(texts))[0]
    sums = []
    vocabulary = np.unique(tokens)
    for history in np.random.default_rng(0).choice(tokens, 200):
        pairs = np.column_stack([np.full_like(vocabulary, history), vocabulary]).ravel()
        bounds = np.arange(0, len(pairs) + 1, 2)
        sums.append(
            token_probabilities(pairs, bounds, 2, model.totals, lookup_levels)[
                1::2
            ].sum()
        )
    # Quantizing both the numerator and the denominator can halve or double a probability.
    assert (
        np.median(sums) == pytest.approx(1, abs=0.15)
        and 1 / 3 < min(sums) < max(sums) < 3
    )


def test_texts_are_shuffled_once_when_the_filter_is_not_broadcast(spark, monkeypatch):
    docs = documents(spark, ((n, generate_text(50, n)) for n in range(20)))
    model, plans = train_language_model(docs), []

    def record_plan_and_stage(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(language_model, "stage", record_plan_and_stage)
    assert score_documents(stage(docs), model, max_filter_bytes=0).count() == 20
    assert re.search(r"ReusedExchange \[[^\]]*text#", plans[0])
    assert score_documents(documents(spark, []), model, max_filter_bytes=0).count() == 0


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    model = train_language_model(empty_docs)
    assert score_documents(empty_docs, model).count() == 0
    scored = score_documents(documents(spark, [(1, "a b")]), model)
    assert values(scored, *RESULT_COLUMNS) == [(1, 3, 0, 0, 0)]


def test_query_base_scores_are_exact_and_model_beats_them_on_held_out_texts(spark):
    texts = {row["doc_id"]: row["text"] for row in given()}
    train_texts = {
        n: text for n, text in texts.items() if zlib.crc32(str(n).encode()) % 10
    }
    reference_scorer = build_unigram_scorer(list(train_texts.values()))
    n_train_tokens = sum(len(reference_tokenize(text)) for text in train_texts.values())
    rows = queries.language_model_scores(spark, data_dir()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_texts,
            n_train_tokens,
        )
        actual = row.n_tokens, row.n_known, row.base_score
        assert actual == pytest.approx(reference_scorer(texts[row.doc_id]), rel=1e-9)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.7
