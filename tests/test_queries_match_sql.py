"""Check that every query with a reference SQL statement returns exactly the same rows as it."""

import importlib

import pytest

from tests.support import (
    describe_row_diff,
    collect_row_counts,
    running_ahead,
    run_duckdb_query,
)
from townwire.cli import get_queries_by_name

QUERIES = get_queries_by_name()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.fixture(scope="module")
def differences(request, spark, folders):
    def compare_with_sql(name: str, tables: str) -> str:
        actual = collect_row_counts(QUERIES[name](spark, folders[tables]))
        return describe_row_diff(
            actual, run_duckdb_query(folders[tables], STATEMENTS[name])
        )

    with running_ahead(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["given", "damaged", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(differences, name, tables):
    assert differences[name, tables].result() == ""
