"""Tests for the corpus pipeline. All insults and credentials are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text, token_ids
from tests.llm.test_toxicity import INSULTS, generate_examples, make_labels_df
from tests.support import table, values
from townwire.llm.corpus import TABLES
from townwire.session import stage

BENCHMARK_ITEM = generate_text(40, 900)
LABELLED_ROWS = generate_examples(100, 200)
INJECTED_ROWS = [
    (300, f"{generate_text(70, 300)} {' '.join(INSULTS)}"),
    (301, generate_text(200, 301)),
    (302, generate_text(200, 301) + " and more"),
    (303, f"{generate_text(70, 303)} {BENCHMARK_ITEM.upper()}"),
    (304, f"{generate_text(70, 304)} password=made-up-for-test"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    table(spark, TABLES["documents"], LABELLED_ROWS + INJECTED_ROWS).write.parquet(
        f"{root}/documents.parquet"
    )
    table(spark, TABLES["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{root}/benchmark.parquet"
    )
    make_labels_df(spark, LABELLED_ROWS).write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_each_stage_changes_only_expected_rows_with_edge_case_input(spark, folder):
    rows = LABELLED_ROWS + INJECTED_ROWS + edge_case_rows()
    masked = (304, f"{generate_text(70, 304)} password=[SECRET]")
    removed = {
        "toxicity": [*LABELLED_ROWS[::4], INJECTED_ROWS[0]],
        "near_duplicates": [
            INJECTED_ROWS[2],
            (5, "ONE"),
            (7, generate_text(60, 1)),
            (8, generate_text(60, 1)),
        ],
        "decontamination": [INJECTED_ROWS[3]],
        "secrets": [INJECTED_ROWS[4]],
    }
    docs, expected = documents(spark, rows), Counter(rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, step in filters:
        columns = docs.columns
        docs = stage(step(spark, docs, folder))
        expected = (
            expected - Counter(removed[name]) + Counter([masked] * (name == "secrets"))
        )
        assert (
            docs.columns == columns
            and Counter(values(docs, "doc_id", "text")) == expected
        )
    assert values(docs.filter("n_chars IS NOT NULL"), "n_chars") == [len(masked[1])]
    n_tokens = sum(len(token_ids(text, 1)) for _, text in expected.elements())
    assert sum(values(pack(spark, docs, folder), "length")) == n_tokens


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, step):
    assert step(spark, documents(spark, []), folder).count() == 0


def test_training_shards_contain_all_retained_documents(spark, folder, tmp_path):
    expected_ids = {doc_id for doc_id, _ in LABELLED_ROWS if doc_id % 4} | {301, 304}
    assert set(values(corpus_pipeline.run(spark, folder), "doc_id")) == expected_ids
    corpus_pipeline.write_training_shards(
        spark, folder, str(tmp_path / "out"), shards=2
    )
    shards_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(shards_df, "explode(doc_ids)") == sorted(expected_ids)
    assert set(values(shards_df, "shard", "length(ids)")) == {(0, 8192), (1, 8192)}
