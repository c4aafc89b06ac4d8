from collections import Counter
from math import log

import pytest

from tests.llm.support import documents, given, edge_case_rows, split_words
from tests.support import data_dir, values
from townwire.llm import queries
from townwire.llm.importance import gumbel_top_k, resample


def features(text: str) -> list:
    words = split_words(text, lower=True)
    return [*words, *zip(words, words[1:])]


def test_weights_equal_log_likelihood_ratio(spark):
    texts = ["a b a", "B a c", "c c d", "d"]
    buckets = 2**16
    raw, target = (
        Counter(sum(map(features, corpus), [])) for corpus in (texts, texts[:2])
    )

    def log_ratio(feature) -> float:
        raw_prob = (raw[feature] + 1) / (raw.total() + buckets)
        return log(
            (target[feature] + buckets * raw_prob)
            / (target.total() + buckets)
            / raw_prob
        )

    docs = documents(spark, enumerate(texts))
    sample = resample(docs, docs.filter("doc_id < 2"), 2, buckets)
    weights = [weight for _, weight in values(sample, "doc_id", "log_weight")]
    assert weights == pytest.approx(
        [sum(map(log_ratio, features(text))) for text in texts]
    )


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weighted = spark.range(60_000).selectExpr(
        "id AS doc_id", "1 AS n_features", "ln(1 + id % 3) AS log_weight"
    )
    counts = Counter(values(gumbel_top_k(weighted, 3000).filter("kept"), "doc_id % 3"))
    assert counts.total() == 3000
    assert [counts[group] for group in range(3)] == pytest.approx(
        [500, 1000, 1500], abs=90
    )


def test_gumbel_top_k_ranks_by_perturbed_weight_then_lowest_id(spark):
    # At a log weight of 1e30 the noise is lost to floating-point rounding, so those rows tie.
    weighted = spark.range(300, 0, -1).selectExpr(
        "id AS doc_id",
        "id % 50 AS n_features",
        "if(id % 9 = 0, 1e30, sin(id) * 3) AS log_weight",
    )

    def sort_key(row: tuple) -> tuple:
        doc_id, n_features, weight, hash_value = row
        uniform = ((hash_value % 2**64 >> 12) + 0.5) / 2**52
        return n_features == 0, log(-log(uniform)) - weight, doc_id

    ranked = sorted(
        values(weighted, *weighted.columns, "xxhash64(5, doc_id)"), key=sort_key
    )
    expected = [(rank, row[0], rank <= 70) for rank, row in enumerate(ranked, 1)]
    assert (
        values(gumbel_top_k(weighted, 70, seed=5), "draw", "doc_id", "kept") == expected
    )


@pytest.mark.parametrize("k", [0, 11, 100])
def test_edge_case_rows_get_unique_ranks_with_empty_texts_last(spark, k):
    sample = resample(
        documents(spark, edge_case_rows()), documents(spark, []), k
    ).collect()
    assert sorted(row.draw for row in sample) == list(
        range(1, len(edge_case_rows()) + 1)
    )
    assert sum(row.kept for row in sample) == min(k, len(sample))
    assert all(
        row.log_weight == 0 and (row.n_features == 0) == (row.draw > 11)
        for row in sample
    )


def test_empty_input_returns_no_rows(spark):
    assert resample(documents(spark, []), documents(spark, [(1, "a")]), 5).count() == 0


def test_held_out_documents_are_selected_by_quality(spark, tmp_path):
    sf_dir = data_dir("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labels.filter("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    kept_by_id = dict(
        values(queries.importance_sample(spark, str(tmp_path)), "doc_id", "kept")
    )
    held_out = (row for row in given("labels", "sf0.1") if row["doc_id"] % 4 == 0)
    outcomes = Counter((row["quality"], kept_by_id[row["doc_id"]]) for row in held_out)
    assert outcomes[1, False] < 0.03 * outcomes[1, True]
    assert outcomes[0, True] < 0.15 * outcomes[0, False]
