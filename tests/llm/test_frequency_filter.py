import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import table, values
from townwire.llm import frequency_filter
from townwire.llm.corpus import assign_blocks
from townwire.llm.frequency_filter import (
    EXTRA_INSERTIONS,
    MAX_SEGMENT_WORDS,
    QUESTIONS,
    Layout,
    build_lookup_requests,
    build_filter,
    dequantize_counts,
    read_lookup_responses,
)


def test_full_segment_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    levels = rng.geometric(0.5, 20_000)
    layout = Layout(1, int(sum(levels + EXTRA_INSERTIONS)) // 8)
    present, absent = np.split(layout.addresses(np.arange(10**6)), [len(levels)])
    bits = layout.build_segment(present, levels)
    errors = layout.probe(bits, present) - levels
    assert errors.min() == 0 and np.mean(errors > 0) == pytest.approx(0.033, abs=0.003)
    assert np.mean(layout.probe(bits, absent) > 0) < 1e-4
    assert dequantize_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("n_held", [0, 3, 2000])
def test_segment_lookups_match_full_filter(spark, settings, monkeypatch, n_held):
    monkeypatch.setattr(frequency_filter, "MAX_SEGMENT_WORDS", n_held // 2 + 1)
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "2000"})
    rng = np.random.default_rng(3)
    keys = np.array([0, -1, -(2**63), *rng.integers(-(2**63), 2**63 - 1, 3000)])
    levels = rng.integers(1, 64, n_held)
    rows = zip(keys.tolist(), (2 ** (levels - 1)).tolist())
    count_filter = build_filter(table(spark, "key bigint, count bigint", rows))
    layout = count_filter.layout
    words = count_filter.words()
    assert all(layout.probe(words, layout.addresses(keys[:n_held])) >= levels)

    blocks = [
        np.sort(layout.addresses(subset)) for subset in (keys, keys[:5], keys[2000:])
    ]
    requests = pa.concat_tables(
        build_lookup_requests(*block) for block in enumerate(blocks)
    )
    assert sum(map(len, requests["fingerprints"].to_pylist())) == 4 * sum(
        map(len, blocks)
    )
    responses = count_filter.answer(
        spark.createDataFrame(requests, QUESTIONS)
    ).toArrow()
    for block, addresses in enumerate(blocks):
        block_levels = read_lookup_responses(
            responses.filter(pc.field("block") == block)
        )
        assert np.array_equal(block_levels, layout.probe(words, addresses))


def test_filter_scales_with_bounded_segment_size():
    layout = Layout.holding(10**13)
    assert layout.n_bytes >= 10**13 and layout.segment_words == MAX_SEGMENT_WORDS


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, 7, id)", "bigint(NULL)"])
def test_blocks_are_balanced_regardless_of_id_skew(spark, doc_id):
    docs = spark.range(6000).selectExpr(
        f"{doc_id} AS doc_id", "repeat('a', 92) AS text"
    )
    docs_with_blocks, n_blocks = assign_blocks(docs, 50_001)
    sizes = values(docs_with_blocks.groupBy("block").count(), "count")
    assert len(sizes) == n_blocks == 12 and sum(sizes) == 6000 and max(sizes) < 600
