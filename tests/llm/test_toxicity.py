"""Test the toxicity classifier. The insults in this file are synthetic test data."""

import pickle
import random
import re
from collections import Counter
from math import exp, log1p

import pytest
from zstandard import STRATEGY_DFAST

from tests.llm.support import documents, given, edge_case_rows, generate_text
from tests.support import data_dir, table, values
from townwire.llm import queries
from townwire.llm.corpus import TABLES, held_out
from townwire.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from townwire.llm.window_lengths import CLOSING, OPENING, make_compressor

INSULTS = ["grumpwit", "clodhopper", "fuzzbrain", "wazzock"]


def generate_examples(start: int, stop: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows, appending two insults to every fourth text."""
    insults_per_doc = (
        random.Random(n).sample(INSULTS, 2 * (n % 4 == 0)) for n in range(start, stop)
    )
    return [
        (n, " ".join([generate_text(80, n), *insults]))
        for n, insults in enumerate(insults_per_doc, start)
    ]


def make_labels_df(spark, rows):
    return table(spark, TABLES["labels"], [(n, None, int(n % 4 == 0)) for n, _ in rows])


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_examples(100, 300)
    edge_case_labels_df = table(
        spark, TABLES["labels"], [(None, 1, 1), (1, 1, 0), (7, 1, None), (99, 1, 1)]
    )
    labels_df = make_labels_df(spark, rows + rows[:9]).union(edge_case_labels_df)
    return fit_toxicity(documents(spark, rows + edge_case_rows()), labels_df)


def test_classifies_unseen_texts(spark, model):
    rows = generate_examples(1000, 1100)
    scored_df = score_toxicity(documents(spark, rows), model)
    assert values(scored_df, "doc_id", "predicted") == [
        (n, int(n % 4 == 0)) for n, _ in rows
    ]


def test_learns_phrase_of_common_words_and_matches_reference_window_scoring(spark):
    common_words = [
        word
        for word, _ in Counter(generate_text(5000, 0).split()).most_common(20)
        if len(word) > 3
    ]

    def make_text(n: int) -> str:
        """Build a text with six shared words. It is toxic if they are in order or it has insults."""
        inserted_words = (
            common_words[:6]
            if n % 8 == 0
            else [*common_words[5::-1], *INSULTS[: 2 * (n % 8 == 4)]]
        )
        return " ".join(
            [generate_text(20 + n % 23, n), *inserted_words, generate_text(30, -n)]
        )

    train_rows = [(n, make_text(n)) for n in range(400)]
    test_rows = [(n, make_text(n)) for n in range(1000, 1200)]
    model = fit_toxicity(
        documents(spark, train_rows), make_labels_df(spark, train_rows)
    )
    scored_df = score_toxicity(documents(spark, test_rows), model)
    # A model that ignored word order would classify only 175 correctly.
    assert scored_df.filter("predicted = int(doc_id % 4 = 0)").count() >= 190

    words, passages = model.words, model.passages
    compressors = {
        "word": [make_compressor(words.toxic), make_compressor(words.ordinary)],
        "passage": [
            make_compressor(passages.toxic + passages.ordinary),
            make_compressor(passages.ordinary),
        ],
    }
    prefilter = make_compressor(passages.toxic, STRATEGY_DFAST)

    def reference_score(text: str) -> float:
        tokens = [word.encode() for word in re.findall(r"\w+", text.lower())]
        ngrams = (b" ".join(tokens[i : i + 8]) for i in range(0, len(tokens) - 4, 4))
        windows = {
            "word": [OPENING + word + CLOSING for word in set(tokens)],
            "passage": [
                ngram for ngram in ngrams if len(prefilter.compress(ngram)) < len(ngram)
            ],
        }
        features = [1, log1p(len(set(tokens)))]
        for kind, max_length, min_saving in model.thresholds:
            lengths = (
                [len(compressor.compress(window)) for compressor in compressors[kind]]
                for window in windows[kind]
            )
            features.append(
                log1p(sum(a <= max_length and b - a >= min_saving for a, b in lengths))
            )
        return 1 / (1 + exp(-sum(map(float.__mul__, model.weights, features))))

    actual = [score for _, score in values(scored_df, "doc_id", "score")]
    assert actual == pytest.approx([reference_score(text) for _, text in test_rows])


def test_workers_can_load_broadcast_without_this_package(spark, model, monkeypatch):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    score_toxicity(documents(spark, []), model)
    assert payloads and b"townwire" not in pickle.dumps(payloads)


def test_out_of_vocabulary_words_are_not_flagged_with_small_training_set(spark):
    train_rows = generate_examples(0, 60)
    test_rows = [(n, generate_text(80, n)) for n in range(1000, 1050)]
    model = fit_toxicity(
        documents(spark, train_rows), make_labels_df(spark, train_rows)
    )
    assert drop_toxic(documents(spark, test_rows), model).count() == len(test_rows)


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    rows = generate_examples(100, 300) + [
        (4 * n, f"{generate_text(300, 0)} wazzock {n}") for n in range(100, 400)
    ]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, rows))
    scored_df = score_toxicity(
        documents(spark, [(1, generate_text(300, 0)), *generate_examples(1000, 1002)]),
        model,
    )
    assert values(scored_df, "doc_id", "predicted") == [(1, 0), (1000, 1), (1001, 0)]


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_text = f"{generate_text(40_000, 1)} «{'!'.join(INSULTS).upper()}»"
    docs_df = documents(spark, [*edge_case_rows(), (7, toxic_text), (None, toxic_text)])
    assert all(
        0 <= score <= 1 for score in values(score_toxicity(docs_df, model), "score")
    )
    clean_df = documents(spark, edge_case_rows())
    assert Counter(drop_toxic(docs_df, model).collect()) == Counter(clean_df.collect())


@pytest.mark.parametrize(
    "rows, score",
    [([], 1 / 3), ([(1, "a"), (2, "b")], 1 / 5), ([(0, "a"), (4, "b")], 3 / 5)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, score):
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, rows))
    scores = values(
        score_toxicity(documents(spark, [(1, None), (2, "text")]), model), "score"
    )
    assert scores == pytest.approx([score, score])
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_fit_handles_examples_without_words(spark):
    rows = [(0, "?"), (1, None)]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, rows))
    assert values(score_toxicity(documents(spark, rows), model), "predicted") == [0, 0]


@pytest.mark.parametrize("bound", [{"max_documents": 1}, {"max_bytes": 600}])
def test_training_sample_respects_size_limits(spark, bound):
    rows = generate_examples(0, 40)
    assert (
        fit_toxicity(
            documents(spark, rows), make_labels_df(spark, rows), **bound
        ).thresholds
        == ()
    )


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(spark):
    input_dir = data_dir("sf0.1")
    assert queries.training_labels(spark, input_dir).filter(held_out(5)).isEmpty()
    labels = {row["doc_id"]: row["toxic"] for row in given("labels", "sf0.1")}
    scored_rows = queries.toxicity_scores(spark, input_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
