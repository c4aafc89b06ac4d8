import base64
import random
from collections import Counter
from itertools import pairwise
from math import log, nextafter

import zstandard

from tests.llm.support import (
    documents,
    given,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import data_dir, table, values
from townwire.llm import queries
from townwire.llm.corpus import TABLES
from townwire.llm.quality_rules import CompressionBands, fit_bands, evaluate_quality


def reference_quality_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def generate_noise(n_words: int) -> str:
    """Generate synthetic text from Base85-encoded random bytes."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def generate_templated_text(n_lines: int) -> str:
    """Generate repetitive text that contains no duplicate word 8-grams."""
    return "\n".join(
        f"the same old entry once more {line_number}" for line_number in range(n_lines)
    )


def test_edge_case_counts_match_reference(spark):
    phrase = "a b c d e f g h i"
    rows = edge_case_rows() + [
        (20, "x\n\n \n \nx\nx \nx\r\nx"),
        (21, f"{phrase} <#> {phrase} " + " ".join(map(str, range(41)))),
        (22, f"{phrase} <#> {phrase} " + " ".join(map(str, range(40)))),
        (23, phrase),
        (24, "a " * 9),
    ]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        reference_quality_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert evaluate_quality(documents(spark, [])).count() == 0


def reference_verdict(text: str, bands: CompressionBands) -> tuple[float, bool]:
    def compare_to_band(data: bytes) -> int:
        """Return -1 if the compression ratio is below the band for this length, 1 if above, else 0."""
        size = min(max(len(data), bands.limits[0][0]), bands.limits[-1][0])
        lower, upper = next(
            pair for pair in pairwise(bands.limits) if size <= pair[1][0]
        )
        weight = log(size / lower[0]) / log(upper[0] / lower[0])
        min_ratio, max_ratio = (
            a + weight * (b - a) for a, b in zip(lower[1:], upper[1:])
        )
        return (compression_ratio(data) > max_ratio) - (
            compression_ratio(data) < min_ratio
        )

    def compression_ratio(data: bytes) -> float:
        return len(zstandard.compress(data, 3)) / len(data)

    content = text.encode()
    chunk_ends = (
        [*range(1024, len(content), 1024), len(content)] if len(content) >= 1024 else []
    )
    comparisons = [compare_to_band(content[end - 1024 : end]) for end in chunk_ends]
    chunks_pass = 4 * max(comparisons.count(-1), comparisons.count(1)) <= len(
        comparisons
    )
    return (
        compression_ratio(content),
        not reference_quality_counts(0, text)[-1]
        and not compare_to_band(content)
        and chunks_pass,
    )


def test_ratios_verdicts_and_band_names_match_reference(spark):
    texts = [row["text"] for row in given()] + [
        f"{generate_text(900, 1)} {generate_noise(n)}" for n in (30, 90)
    ]
    docs_df = documents(spark, enumerate(texts))
    for bands, name in (
        (fit_bands(docs_df, 0.1), "fitted"),
        (fit_bands(docs_df.limit(9)), "default"),
    ):
        expected = [
            (n, *reference_verdict(text, bands), name) for n, text in enumerate(texts)
        ]
        assert (
            values(evaluate_quality(docs_df, bands), "doc_id", "ratio", "kept", "bands")
            == expected
        )


def test_band_limits_are_inclusive(spark):
    docs_df = documents(spark, [(1, generate_text(50, 1))])
    (ratio,) = values(evaluate_quality(docs_df), "ratio")
    for limit, expected_kept in (
        (ratio, True),
        (nextafter(ratio, 0), False),
        (nextafter(ratio, 9), False),
    ):
        assert values(
            evaluate_quality(docs_df, CompressionBands(((1, limit, limit),))), "kept"
        ) == [expected_kept]


def test_bands_reject_low_quality_text_that_passes_base_rules(spark):
    cases = [
        (generate_text(n_words, n_words), None) for n_words in (20, 100, 1000, 50_000)
    ] + [
        (generate_templated_text(40), "repetitive"),
        (generate_noise(60), "incompressible"),
        (
            f"{generate_text(2000, 1)} {generate_templated_text(200)}",
            "repetitive_chunks",
        ),
        (f"{generate_text(2000, 1)} {generate_noise(200)}", "incompressible_chunks"),
        (f"{generate_text(4000, 1)} {generate_noise(60)}", None),
    ]
    result_df = evaluate_quality(documents(spark, enumerate(text for text, _ in cases)))
    expected = [
        (n, False, reason is None, reason) for n, (_, reason) in enumerate(cases)
    ]
    assert values(result_df, "doc_id", "base_failed", "kept", "reason") == expected


def test_fitted_bands_are_narrower_and_accept_in_distribution_text(spark):
    texts = [generate_text(50 * 2 ** (n % 4), n) for n in range(500)]
    bands = fit_bands(documents(spark, enumerate(texts[:400])))
    assert (
        CompressionBands().at(1000)[0]
        < bands.at(1000)[0]
        < bands.at(1000)[1]
        < CompressionBands().at(1000)[1]
    )
    assert (
        sum(
            values(
                evaluate_quality(documents(spark, enumerate(texts[400:])), bands),
                "kept",
            )
        )
        > 95
    )
    assert fit_bands(documents(spark, [])) == CompressionBands()


def test_fitted_bands_accept_good_text_of_unseen_lengths(spark):
    bands = fit_bands(
        documents(spark, ((n, generate_text(170, n)) for n in range(100)))
    )
    unseen_df = documents(
        spark,
        enumerate(generate_text(n_words, 1) for n_words in (25, 50, 2000, 20_000)),
    )
    assert values(evaluate_quality(unseen_df, bands), "kept") == [True] * 4


def test_query_fits_bands_on_documents_labelled_good(spark, tmp_path):
    # Synthetic prose with table delimiters (pipes) between words.
    low_quality_texts = [
        generate_text(500, seed).replace(" ", " | ") for seed in range(2)
    ]
    docs_df = documents(
        spark,
        enumerate([generate_text(700, seed) for seed in range(60)] + low_quality_texts),
    )
    labels_df = table(spark, TABLES["labels"], [(n, int(n < 60), 0) for n in range(61)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert all(values(evaluate_quality(docs_df), "kept"))
    rejected_df = queries.quality_verdicts(spark, str(tmp_path)).filter("NOT kept")
    assert values(rejected_df, "doc_id", "reason") == [
        (60, "repetitive"),
        (61, "repetitive"),
    ]


def test_query_matches_reference_counts_without_shuffle(spark):
    verdicts_df = queries.quality_verdicts(spark, data_dir())
    assert (
        "Exchange" not in get_physical_plan(verdicts_df)
        and get_physical_plan(verdicts_df).count("EvalPython") == 1
    )
    rows = verdicts_df.collect()
    expected = (reference_quality_counts(row["doc_id"], row["text"]) for row in given())
    assert sorted(row[:7] for row in rows) == sorted(expected)
    good_doc_ids = {row["doc_id"] for row in given("labels") if row["quality"]}
    assert all(
        row.kept for row in rows if row.doc_id in good_doc_ids and not row.base_failed
    )
