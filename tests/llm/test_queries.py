"""Test every corpus query on edge-case and empty tables."""

from collections import Counter

import pytest

from tests.llm.support import documents, edge_case_rows
from tests.support import running_ahead, table, values
from townwire.llm import queries
from townwire.llm.corpus import TABLES

NAMES = (
    "secret_spans benchmark_leaks packed_pieces toxicity_scores shuffled_shards"
    " language_model_scores importance_sample near_duplicate_groups token_file_contents"
    " quality_verdicts manifest_proofs"
).split()
ROWS = {"odd": edge_case_rows(), "empty": []}


@pytest.fixture(scope="module")
def reported_ids(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")
    for dataset, rows in ROWS.items():
        labels = [
            (doc_id, n % 2, [0, 1, None][n % 3]) for n, (doc_id, _) in enumerate(rows)
        ]
        documents(spark, rows).write.parquet(f"{root}/{dataset}/documents.parquet")
        table(spark, TABLES["labels"], labels).write.parquet(
            f"{root}/{dataset}/labels.parquet"
        )
        benchmark_df = table(spark, TABLES["benchmark"], rows[:9])
        benchmark_df.write.parquet(f"{root}/{dataset}/benchmark.parquet")

    def count_doc_ids(name: str, tables: str) -> Counter:
        result_df = getattr(queries, name)(spark, f"{root}/{tables}")
        per_doc_df = (
            result_df.filter("start = 0") if name == "packed_pieces" else result_df
        )
        return Counter(row[0] for row in values(per_doc_df, "doc_id", "hash(*)"))

    with running_ahead(request, count_doc_ids) as futures:
        yield futures


@pytest.mark.parametrize("tables", ROWS)
@pytest.mark.parametrize("name", NAMES)
def test_every_document_is_reported(reported_ids, name, tables):
    assert reported_ids[name, tables].result() == Counter(
        doc_id for doc_id, _ in ROWS[tables]
    )


@pytest.mark.parametrize(
    "name, read", [("archived_pages", "pages"), ("vector_codes", "embeddings")]
)
def test_empty_pages_or_embeddings_return_no_rows(spark, tmp_path, name, read):
    table(spark, TABLES[read], []).write.parquet(f"{tmp_path}/{read}.parquet")
    assert getattr(queries, name)(spark, tmp_path).collect() == []
