"""Detect and drop documents that contain exact or approximate matches of benchmark text.

The benchmark is broadcast and matched in a single scan of the documents (see ``qgram_search``), so
leak detection shuffles no document text. A benchmark larger than one block requires one scan per
block, and each scan completes before the next block is collected.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.llm.corpus import materialize_lookup, row_key
from townwire.llm.qgram_search import MatchRule, PassageIndex
from townwire.llm.tasks import WorkerCache, text_udf
from townwire.llm.words import to_object_array
from townwire.operators.joins import skew_join
from townwire.session import stage

# Each worker's index uses about 25 bytes per character for a full block.
BLOCK_CHARACTERS = 6_000_000

_LEAK_FIELDS = ("item_id", "start", "end", "edits")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per full or partial match of a ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``key`` (the ``row_key``), ``item_id``, ``start``, ``end`` and ``edits``.
    Text is never truncated, and null or empty text on either side never matches. Items with
    identical text are reported separately, while duplicate rows in either table count once. IDs may
    be null, other columns are ignored, and the result is empty if either table is empty.
    """
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = -(-n_chars // block_characters)
    block_col = F.pmod(F.xxhash64("item_id", "text"), n_blocks)

    def scan_block(block_id: int) -> DataFrame:
        doc_matches = docs.select(
            row_key(docs),
            _find_block_matches(items.filter(block_col == block_id), rule),
        )
        matches = doc_matches.toDF("key", "copies").select(
            "key", F.inline_outer("copies")
        )
        return matches.filter("start IS NOT NULL")

    staged_matches = [stage(scan_block(block_id)) for block_id in range(1, n_blocks)]
    return reduce(DataFrame.union, staged_matches, scan_block(0)).distinct()


def leaks_per_document(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a sorted array of ``leaks``."""
    sorted_leaks = F.sort_array(
        F.collect_list(F.struct("start", "end", "item_id", "edits"))
    )
    leaks_by_key = leaks.groupBy("key").agg(sorted_leaks.alias("leaks"))
    joined = skew_join(
        docs.select("doc_id", row_key(docs).alias("key")), leaks_by_key, "key", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all columns."""
    contaminated_keys = materialize_lookup(leaks.select("key"))
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["key"], "left_anti"
    )


def _find_block_matches(block_items: DataFrame, rule: MatchRule) -> Column:
    """Return an array column of the matches in ``text`` for one block of benchmark items."""
    items = block_items.toArrow().to_pydict()
    index_cache = WorkerCache(
        block_items.sparkSession, partial(_index, rule), items["item_id"], items["text"]
    )
    arrow_type = pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))

    def search(texts: pa.Array) -> pa.Array:
        item_ids, index = index_cache.get()
        results = index.search(to_object_array(texts))
        return pa.array(
            [[(item_ids[i], *rest) for i, *rest in matches] for matches in results],
            arrow_type,
        )

    fields = ", ".join(f"`{name}` bigint" for name in _LEAK_FIELDS)
    return text_udf(search, f"array<struct<{fields}>>")("text")


def _index(
    rule: MatchRule, item_ids: list, texts: list[str]
) -> tuple[list, PassageIndex]:
    return item_ids, PassageIndex(texts, rule)
