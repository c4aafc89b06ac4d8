from collections import Counter

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import values
from townwire.llm import ngram_counts
from townwire.llm.ngram_counts import count_ngrams

ROWS = [
    *edge_case_rows(),
    *((100 + n, "over and over " * 50 + generate_text(40, n % 7)) for n in range(30)),
]


def reference_ngram_counts(order: int) -> list[tuple[int, int]]:
    """Return sorted (width, count) pairs for all unigrams and for repeated longer n-grams."""
    counts = Counter()
    for _, text in ROWS:
        tokens = [" "] * order + [*split_words(text, lower=True), None]
        for end in range(order + 1, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - width : end]) for width in range(1, order + 1)
            )
    return sorted(
        (len(ngram), n) for ngram, n in counts.items() if n > 1 or len(ngram) == 1
    )


@pytest.mark.parametrize("order", [1, 3])
def test_single_stage_and_two_stage_counts_match_reference(spark, monkeypatch, order):
    docs_df = documents(spark, ROWS)
    direct_df = count_ngrams(docs_df, order)
    monkeypatch.setattr(ngram_counts, "BUCKET_TEXT_BYTES", 5000)
    monkeypatch.setattr(ngram_counts, "MAX_DIRECT_BUCKETS", 8)
    two_stage_df = count_ngrams(docs_df, order)
    assert "relay#" in get_physical_plan(
        two_stage_df
    ) and "relay#" not in get_physical_plan(direct_df)
    assert values(direct_df, "width", "count") == reference_ngram_counts(order)
    assert values(two_stage_df, *direct_df.columns) == values(
        direct_df, *direct_df.columns
    )


def test_empty_input_returns_no_counts(spark):
    assert count_ngrams(documents(spark, []), 2).count() == 0
