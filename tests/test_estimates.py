"""Tests that compare sketches with exact results and evaluate models on held-out data.

The pages and posts that the tests build are synthetic.
"""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import data_dir, collect_row_counts, run_duckdb_query, table, values
from townwire.models.article_body import detect_article_body
from townwire.models.comment_counts import estimate_comment_counts
from townwire.models.parishes import suggest_parishes, suggestion_accuracy
from townwire.models.topics import post_topics
from townwire.operators.articles import extract_article_text
from townwire.queries import news, quality, streets, videos, videos_sql
from townwire.schemas import ARTICLE_PAGES, POST_ARCHIVE, POSTAL_REGISTRY
from townwire.sources.tables import read_table

COUNTS_SCHEMA = (
    "line_no bigint, video_id string, views bigint, likes bigint, comments_count bigint"
)


def test_approx_distinct_commenters_are_within_five_percent(spark):
    def index_by_period(rows) -> dict:
        return {tuple(value for _, value in row[:3]): row[3][1] for row in rows}

    input_dir = data_dir("sf0.1")
    estimated = index_by_period(
        collect_row_counts(videos.approx_distinct_commenters(spark, input_dir))
    )
    exact = index_by_period(
        run_duckdb_query(input_dir, videos_sql.EXACT_DISTINCT_COMMENTERS)
    )
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_length_quantiles_are_within_one_percentile(spark):
    lengths = defaultdict(list)
    for row in (
        read_table(spark, data_dir(), "post_archive")
        .select("dataset", "text")
        .collect()
    ):
        if (row.text or "").strip():
            lengths[row.dataset].append(len(row.text.strip()))
    quantiles = quality.approx_text_length_quantiles(spark, data_dir()).collect()
    assert len(quantiles) == 6 * len(lengths)
    for dataset, percentile, n_texts, length in quantiles:
        exact_lengths = np.array(lengths[dataset])
        assert n_texts == len(exact_lengths) and length in exact_lengths
        assert (
            100 * np.mean(exact_lengths < length) - 1
            <= percentile
            <= 100 * np.mean(exact_lengths <= length) + 1
        )


def test_comment_count_estimates_match_least_squares_fit(spark):
    rng = random.Random(8)
    training_rows = [tuple(rng.randrange(10**n) for n in (6, 4, 3)) for _ in range(50)]
    counts = [
        *training_rows,
        (500, 20, None),
        (5, 5, -1),
        (None, 1, None),
        (-1, 1, None),
    ]
    rows = [(n, str(n), *metrics) for n, metrics in enumerate(counts)] + [
        (99, "0", 1, 1, 10**9)
    ]
    log_counts = np.log1p(training_rows)
    weights = np.linalg.lstsq(np.c_[np.ones(50), log_counts[:, :2]], log_counts[:, 2])[
        0
    ]
    expected = np.expm1(weights @ [1, np.log1p(500), np.log1p(20)])
    result_df = estimate_comment_counts(table(spark, COUNTS_SCHEMA, rows))
    assert values(result_df, "video_id", "n_trained") == [("50", 50)]
    assert result_df.first().estimate == pytest.approx(expected)


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(1, 2, 3), (40, 5, 6)],
        [(7, n, n) for n in range(9)],
        [(n * n - 1, n - 1, n) for n in range(1, 9)],
    ],
)
def test_comment_count_estimate_is_null_without_unique_fit(spark, known):
    rows = [(n, str(n), *metrics) for n, metrics in enumerate([*known, (5, 5, None)])]
    result_df = estimate_comment_counts(table(spark, COUNTS_SCHEMA, rows))
    assert values(result_df, "n_trained", "estimate") == [(len(known), None)]


def test_parish_suggestions_match_or_beat_previous_postcode_baseline(spark):
    suggestions_df = streets.suggest_missing_parishes(spark, data_dir())
    rows = values(
        suggestions_df, "postcode", "known_municipality", "known_parish", "confidence"
    )
    labels = [row[1:3] for row in rows if row[2]]
    baseline_accuracy = sum(a == b for a, b in zip(labels, labels[1:])) / len(labels)
    assert suggestion_accuracy(suggestions_df).first().accuracy >= baseline_accuracy
    assert all(0 < row[3] < 1 for row in rows)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], [None, None, None]),
        ([(1, "A"), (2, ""), (3, "B"), (3, "C")], [None, "A", "A"]),
        ([(1, "A"), (2, "B")], ["B", "A", "B"]),
    ],
)
def test_parish_suggestion_excludes_own_postcode_label(spark, labels, expected):
    registry_df = table(
        spark, POSTAL_REGISTRY, ({"cp4": "0", "cp3": suffix} for suffix in "123")
    )
    lookup_df = table(
        spark, "postcode bigint, parish string, municipality string", labels
    )
    actual = values(
        suggest_parishes(registry_df, lookup_df), "postcode", "suggested_parish"
    )
    assert actual == list(enumerate(expected, 1))


def test_body_model_agrees_with_rules_on_held_out_pages(spark):
    held_out_df = news.detect_article_body(spark, data_dir()).filter("held_out")
    n_pages, agreement = held_out_df.selectExpr(
        "count(rule_agreement)", "avg(rule_agreement)"
    ).first()
    assert n_pages > 10 and agreement > 0.95


def test_body_model_generalizes_to_layout_without_semantic_tags(spark):
    sentence = "A câmara aprovou ontem as obras da ponte velha, que começam em maio. "
    body = [sentence * 2, sentence * 3]
    html = (
        "<title>Obras na ponte</title><div><a href='/'>Início</a> <a href='/l'>Local</a></div>"
        f"<td>Obras na ponte</td><td>{body[0]}</td><td>{body[1]}</td><div>&copy; Folha</div>"
    )
    extra_pages = [
        (-1, "https://new.example/a", None, 200, html),
        (-2, "no url", None, 200, ""),
    ]
    extra_pages = table(spark, ARTICLE_PAGES, extra_pages)
    expected = ["", "\n".join(paragraph.strip() for paragraph in body)]
    combined_df = read_table(spark, data_dir(), "article_pages").union(extra_pages)
    for method, downloads_df in {
        "learned": combined_df,
        "length_rule": extra_pages,
    }.items():
        result_df = detect_article_body(downloads_df).filter("download_id < 0")
        assert values(result_df, "text", "judged_by") == [
            (text, method) for text in expected
        ]


# Synthetic publisher layouts where the tag-based rules find no article. Each ``{}`` is body text.
LAYOUTS = {
    "divs": "<div class=top><a href=/>Início</a> | <a href=/d>Desporto</a></div><h1>Ponte</h1>"
    "<div>{}</div><div>{}</div><div>{}</div><div>Partilhar</div>",
    "table": "<table><tr><td><a href=/1>Leia também a entrevista que fizemos ao presidente</a></td>"
    "<td>{}</td></tr><tr><td>{}</td><td>{}</td><td>12 de maio</td></tr></table>",
    "sections": "<ul><li><a href=/a>Agenda</a><li><a href=/o>Opinião</a></ul><main><section><p>{}"
    "<p>{}</section><section><p>{}</section></main><div>Publicidade</div>",
    "teaser": "<article><p>Breve: feira adiada</p></article><div><p>{}</p><p>{}</p><p>{}</p></div>"
    "<p><a href=/m>Mais notícias sobre o trânsito, as obras e os transportes do concelho</a></p>",
}


def test_body_model_extracts_labelled_bodies_where_rules_fail(spark):
    cookie_notice = (
        "<div>Este sítio usa cookies para melhorar a sua leitura, saiba mais aqui</div>"
    )
    sentence = "A obra número {} da ponte velha foi aprovada ontem e começa já em maio."
    pages, bodies = [], {}
    for page_no, site in enumerate(list(LAYOUTS) * 6, 1):
        body = [
            " ".join([sentence.format(f"{page_no}/{n}")] * (2 + n)) for n in range(3)
        ]
        html = f"<title>Ponte {page_no}</title>{LAYOUTS[site].format(*body)}{cookie_notice}"
        pages.append((-page_no, f"https://{site}.example/{page_no}", None, 200, html))
        bodies[-page_no] = set(body)
    extra_df = table(spark, ARTICLE_PAGES, pages)
    downloads_df = read_table(spark, data_dir(), "article_pages").union(extra_df)

    def compute_precision_recall(texts_df) -> tuple[float, float]:
        predicted = {
            n: set(text.split("\n"))
            for n, text in values(texts_df, "download_id", "text")
        }
        true_positives = sum(len(predicted[n] & body) for n, body in bodies.items())
        return true_positives / sum(map(len, predicted.values())), true_positives / sum(
            map(len, bodies.values())
        )

    assert (
        min(
            compute_precision_recall(
                detect_article_body(downloads_df).filter("download_id < 0")
            )
        )
        > 0.9
    )
    assert min(compute_precision_recall(extract_article_text(extra_df))) < 0.6


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(12)
    topics = ["agua", "festa", "obras", "lixo"]
    posts = [
        {
            "record_no": n,
            "municipality": topic,
            "text": " ".join(
                [
                    "sempre",
                    *(f"{topic}{word_id}" for word_id in rng.sample(range(20), 8)),
                ]
            ),
        }
        for n, topic in enumerate(topics * 100)
    ]
    posts.append({"record_no": -1, "municipality": "silent"})
    rows = post_topics(table(spark, POST_ARCHIVE, posts), n_topics=6).collect()
    assert {row.municipality for row in rows} == set(topics)
    for topic in topics:
        municipality_rows = [row for row in rows if row.municipality == topic]
        assert sum(row.n_posts for row in municipality_rows) == 100
        assert sum(row.share for row in municipality_rows) == pytest.approx(1)
        top_topic = max(municipality_rows, key=lambda row: row.share)
        assert all(term.startswith(topic) for term in top_topic.terms.split())
    assert post_topics(table(spark, POST_ARCHIVE, posts[-1:])).count() == 0


def test_topic_model_counts_all_posts_and_keeps_rare_terms_of_small_municipality(spark):
    rng = random.Random(3)

    def generate_text(topic: str, vocab_size: int, n_words: int) -> str:
        return " ".join(
            f"{topic}x{word_id}" for word_id in rng.sample(range(vocab_size), n_words)
        )

    texts = [("cidade", generate_text(f"tema{n % 3}", 900, 60)) for n in range(900)]
    texts += [("aldeia", generate_text("moinho", 12, 6)) for _ in range(8)] + [
        ("monte", "hapax")
    ]
    posts = (
        dict(record_no=n, municipality=town, text=text)
        for n, (town, text) in enumerate(texts)
    )
    rows = post_topics(table(spark, POST_ARCHIVE, posts), n_topics=5).collect()
    assert sum(row.n_posts for row in rows) == len(texts)
    top_topic = max(
        (row for row in rows if row.municipality == "aldeia"), key=lambda row: row.share
    )
    assert top_topic.n_posts >= 6 and {
        term[:6] for term in top_topic.terms.split()
    } == {"moinho"}
