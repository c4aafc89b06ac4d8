"""Exact Jaccard similarity self-join of documents on their word shingles.

Similar pairs are found and verified with count-vector R-trees (see ``count_tree``). No single tree
indexes the whole corpus, so the shingle sets are first partitioned into cells, such that every
similar pair shares at least one cell:

1. Deduplicate identical sets, keeping one representative.
2. Prune sets that provably have too many unique shingles to match, so they are never shuffled.
3. Apply prefix filtering: with shingles ordered by ascending frequency, similar sets share a prefix
   shingle. Sets that share one are assigned to the cell of their leader, the set with the fewest
   unique shingles. Boilerplate sorts last, so it does not group unrelated documents.
4. Merge large overlapping cells when that reduces the number of candidate pairs.
5. Search each cell in blocks of bounded size, replicating the leader to every block. Only sets not
   connected to the leader then need a cross-block search, and no pair is compared twice.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from townwire.llm.arrays import (
    to_list_array,
    to_struct_array,
    filter_offsets,
    run_start_mask,
)
from townwire.llm.corpus import materialize_lookup, split_by_id_uniqueness
from townwire.llm.count_tree import find_similar_pairs
from townwire.llm.tasks import text_udf
from townwire.llm.words import split_words
from townwire.operators.components import find_connected_components
from townwire.operators.joins import broadcast_if_small, skew_join
from townwire.session import stage

# Approximate per-block limits that determine how many blocks a cell is split into.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000

# Surrogate key for rows with a null or duplicate id.
_ALIAS = "xxhash64('alias', doc_id, text)"
_TILE = ("cell", "block", "visit")
_LINK = pa.struct({"partner": pa.int64(), "similarity": pa.float64()})
_SEARCHED = pa.schema(
    {
        "cell": pa.int64(),
        "doc_id": pa.int64(),
        "label": pa.int64(),
        "links": pa.list_(_LINK),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """The similarity graph produced by a Jaccard self-join.

    ``members`` holds each ``doc_id`` with ``n_shingles`` and the ``representative`` of its set.
    ``links`` holds the ``similarity`` of representatives ``left_id < right_id``, for enough pairs
    to connect every component. ``all_links()`` returns it for every similar pair. In all three,
    rows with a null or duplicate id use a surrogate ``node`` key, which ``aliases`` maps back to
    the original ``doc_id``.
    """

    members: DataFrame
    links: DataFrame
    all_links: Callable[[], DataFrame]
    aliases: DataFrame | None

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's lowest id."""
        if self.aliases is None:
            return self._node_components()
        return self._with_firsts().selectExpr(
            "doc_id", "n_shingles", "first.doc_id component_id"
        )

    def surplus(self) -> DataFrame:
        """Return the ``node`` of every member except the first in each component."""
        if self.aliases is None:
            return (
                self._node_components()
                .where("doc_id != component_id")
                .selectExpr("doc_id node")
            )
        return self._with_firsts().where("node != first.node").select("node")

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, its exact number of similar documents.

        If the join ran without ``every_link``, this repeats the cell search at that option's cost.
        """
        docs = self._per_row(self.members)
        sizes = docs.groupBy("representative").count()
        edges_expr = (
            "stack(2, left_id, right_id, right_id, left_id) AS (own, representative)"
        )
        neighbors = skew_join(
            self.all_links().selectExpr(edges_expr), sizes, "representative"
        )
        totals = (
            sizes.union(neighbors.select("own", "count"))
            .groupBy("representative")
            .agg(F.expr("sum(count) - 1 AS n_links"))
        )
        return skew_join(docs, totals, "representative").select("doc_id", "n_links")

    def _node_components(self) -> DataFrame:
        nodes = self.links.selectExpr(
            "explode(array(left_id, right_id)) AS node", "left_id AS key"
        )
        components = find_connected_components(nodes).withColumnRenamed(
            "node", "representative"
        )
        return skew_join(self.members, components, "representative", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(lowest, representative) AS component_id"
        )

    def _per_row(self, members: DataFrame) -> DataFrame:
        """Return one row per document, with its original ``doc_id`` and member id as ``node``."""
        nodes = members.withColumn("node", F.col("doc_id"))
        if self.aliases is None:
            return nodes
        unaliased = nodes.join(
            self.aliases.select("node").distinct(), "node", "left_anti"
        )
        return unaliased.unionByName(
            skew_join(self.aliases, nodes.drop("doc_id"), "node")
        )

    def _with_firsts(self) -> DataFrame:
        docs = stage(self._per_row(self._node_components()))
        first_member = F.expr("min(struct(doc_id IS NULL, doc_id, node)) AS first")
        return skew_join(
            docs, docs.groupBy("component_id").agg(first_member), "component_id"
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    every_link: bool = False,
    block_sets: int = BLOCK_SETS,
) -> JaccardJoin:
    """Link documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Links between already
    connected documents may be omitted unless ``every_link`` is set, which takes time and space
    quadratic in the group size. The connected components are the same either way.

    The threshold is inclusive. A text with fewer than ``width`` words is a single shingle, long
    texts are not truncated, and null or empty texts never match. Rows with a null or duplicate
    ``doc_id`` are included, and null ids sort last. Other columns are ignored, and empty input
    gives an empty result.
    """
    return _join(
        *split_by_id_uniqueness(docs), width, threshold, every_link, block_sets
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per ``jaccard_join`` component, with all columns.

    Texts without words never match, so they are retained. Rows with the same id and text are
    deduplicated.
    """
    unique, ambiguous = split_by_id_uniqueness(docs)
    duplicates = materialize_lookup(
        _join(unique, ambiguous, width, threshold, False, BLOCK_SETS).surplus()
    )
    retained = unique.join(
        duplicates, unique["doc_id"] == duplicates["node"], "left_anti"
    )
    if ambiguous is None:
        return retained
    aliased = ambiguous.selectExpr(f"{_ALIAS} AS node", "struct(*) AS row")
    deduped = aliased.groupBy("node").agg(
        F.expr("min_by(row, xxhash64(to_json(row))) AS row")
    )
    return retained.union(deduped.join(duplicates, "node", "left_anti").select("row.*"))


def _join(
    unique: DataFrame,
    ambiguous: DataFrame | None,
    width: int,
    threshold: float,
    every_link: bool,
    block_sets: int,
) -> JaccardJoin:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = unique.selectExpr("bigint(doc_id) AS doc_id", "text")
    aliases = None
    if ambiguous is not None:
        texts = texts.union(
            stage(ambiguous.selectExpr(f"{_ALIAS} AS doc_id", "text").distinct())
        )
        aliases = stage(
            ambiguous.selectExpr(f"{_ALIAS} AS node", "bigint(doc_id) AS doc_id")
        )
    profiles = stage(_build_set_profiles(texts, width, min_jaccard))
    duplicates = stage(_find_duplicate_sets(profiles))
    distinct = profiles.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    shingle_udf = text_udf(
        lambda batch: to_list_array(*shingle_sets(batch, width)), "array<bigint>"
    )
    candidates = texts.join(materialize_lookup(_filter_candidates(distinct)), "doc_id")
    sets = stage(candidates.withColumn("shingles", shingle_udf("text")).drop("text"))
    cells = stage(_split_cells(_assign_cells(sets, min_jaccard), block_sets))
    if not cells.where("blocks > 1").isEmpty():
        cells = stage(_split_cells(_merge_overlapping(cells), block_sets))

    @cache
    def get_links(all_pairs: bool) -> DataFrame:
        return stage(
            _find_links(
                cells,
                sets.select("doc_id", "shingles"),
                min_jaccard,
                all_pairs,
                block_sets,
            )
        )

    members = profiles.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(representative, doc_id) AS representative"
    )
    return JaccardJoin(
        members, get_links(every_link), partial(get_links, True), aliases
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    is_complete = words.places >= np.minimum(words.sizes, width)[words.owners] - 1
    hashes = words.ngram_hashes(width)[is_complete].view(np.int64)
    offsets = filter_offsets(is_complete, words.bounds)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[offsets < len(hashes)]] = True
    return hashes[is_run_start], filter_offsets(is_run_start, offsets)


def _build_set_profiles(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Compute each set's size, digest, ``probes`` and minimum overlap for threshold ``least``.

    Probes are the shingles in a fixed hash range, so their corpus-wide counts are exact.
    The range covers twice the fraction of a set that a matching set may lack.
    """
    max_probe_hash = min(int(2 * (1 - least) * 2**64), 2**64 - 1) - 2**63

    def profile_batch(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(batch, width)
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        is_probe = hashes <= max_probe_hash
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            probes=to_list_array(hashes[is_probe], filter_offsets(is_probe, offsets)),
        )

    schema = "struct<n_shingles bigint, digest binary, probes array<bigint>>"
    ceil_numerator = f"(n_shingles * {least.numerator} + {least.denominator - 1})"
    return (
        texts.select("doc_id", text_udf(profile_batch, schema)("text").alias("profile"))
        .select("doc_id", "profile.*")
        .withColumn("min_overlap", F.expr(f"{ceil_numerator} DIV {least.denominator}"))
    )


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Map each duplicate to its ``representative``, the lowest id with the same shingle set."""
    digests = profiles.where("n_shingles > 0").select("doc_id", "digest")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    duplicates = skew_join(digests, duplicate_digests, "digest").where(
        "doc_id > representative"
    )
    return duplicates.select("doc_id", "representative")


def _filter_candidates(profiles: DataFrame) -> DataFrame:
    """Keep the sets that can still reach ``min_overlap`` after excluding their unique probes."""
    unique_probe_counts = (
        profiles.selectExpr("doc_id", "explode(probes) AS probe")
        .groupBy("probe")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .count()
    )
    sizes = profiles.where("n_shingles > 0").select(
        "doc_id", "n_shingles", "min_overlap"
    )
    can_match = "n_shingles - coalesce(count, 0) >= min_overlap"
    return (
        sizes.join(unique_probe_counts, "doc_id", "left").where(can_match).drop("count")
    )


def _assign_cells(sets: DataFrame, least: Fraction) -> DataFrame:
    """Assign sets to cells, returning ``cell`` (the leader's id), ``doc_id`` and ``n_shingles``."""
    tokens = sets.selectExpr(
        "doc_id", "n_shingles", "min_overlap", "explode(shingles) AS shingle"
    )
    shared_shingles = tokens.groupBy("shingle").count().where("count > 1")
    doc_window = Window.partitionBy("doc_id")
    rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "shingle"))
    # Prefix filter: after dropping its ``min_overlap - 1`` most frequent shingles, a set still
    # contains the rarest shingle it shares with any matching set.
    prefixes = stage(
        skew_join(tokens, shared_shingles, "shingle")
        .withColumn("place", rank)
        .where("place >= min_overlap")
        .withColumn("n_own", F.col("n_shingles") - F.max("place").over(doc_window))
        .select("shingle", "doc_id", "n_shingles", "n_own", "place")
    )
    # Positional filter: the overlap is at most that shingle's rank, which bounds the match's size.
    max_size_sum = (
        f"bigint(place) * {least.numerator + least.denominator} DIV {least.numerator}"
    )
    prefixes = prefixes.withColumn("reach", F.expr(f"{max_size_sum} - n_shingles"))
    leaders = prefixes.groupBy("shingle").agg(
        F.expr("min(struct(n_own, doc_id)).doc_id AS cell"),
        F.expr("count(*) AS holders"),
        F.expr("min(n_shingles) AS smallest"),
        F.expr("max(reach) AS widest"),
    )
    return (
        skew_join(
            prefixes, leaders.where("holders > 1 AND smallest <= widest"), "shingle"
        )
        .where("doc_id = cell OR smallest <= reach AND n_shingles <= widest")
        .select("cell", "doc_id", "n_shingles")
        .distinct()
    )


def _split_cells(cells: DataFrame, block_sets: int) -> DataFrame:
    """Add the number of ``blocks`` each cell needs, and hash-partition its sets by ``block``."""
    load = F.greatest(F.count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    block_counts = cells.groupBy("cell").agg(F.ceil(load).alias("blocks"))
    block = F.expr("pmod(xxhash64(doc_id), blocks)")
    return skew_join(cells, block_counts, "cell").withColumn("block", block)


def _merge_overlapping(cells: DataFrame) -> DataFrame:
    """Merge large overlapping cells when that reduces candidate pairs, as with templated text.

    Any cell fully contained in a merged cell is dropped.
    """
    oversized = cells.where("blocks > 1")
    groups = find_connected_components(
        oversized.selectExpr("cell AS node", "doc_id AS key")
    )
    sizes = (
        oversized.groupBy("cell")
        .count()
        .join(groups.toDF("cell", "lowest"), "cell", "left")
    )
    sizes = sizes.selectExpr(
        "cell", "coalesce(lowest, cell) AS family", "pow(count, 2) AS pairs"
    )
    members = (
        skew_join(oversized, sizes, "cell")
        .select("family", "doc_id", "n_shingles")
        .distinct()
    )
    unmerged_pairs = sizes.groupBy("family").agg(F.sum("pairs").alias("pairs"))
    merge_stats = members.groupBy("family").count().join(unmerged_pairs, "family")
    groups_to_merge = merge_stats.where("pow(count, 2) <= pairs").select("family")
    merged = stage(skew_join(members, groups_to_merge, "family"))
    is_contained = F.expr(
        "count(family) = count(*) AND min(family) = max(family) AS is_within"
    )
    joined = cells.join(merged.drop("n_shingles"), "doc_id", "left")
    contained = joined.groupBy("cell").agg(is_contained).where("is_within")
    remaining = skew_join(cells, contained, "cell", "left_anti")
    return stage(remaining.select("cell", "doc_id", "n_shingles").union(merged))


def _find_links(
    cells: DataFrame,
    sets: DataFrame,
    least: Fraction,
    every_link: bool,
    block_sets: int,
) -> DataFrame:
    """Find links within each block, then across blocks for sets not connected to their leader."""

    def search(tiles: DataFrame) -> DataFrame:
        return (
            tiles.join(sets, "doc_id")
            .repartition(*_TILE)
            .sortWithinPartitions(*_TILE, F.expr("doc_id != cell"), "doc_id")
            .mapInArrow(
                partial(_search_tiles, least, every_link), from_arrow_schema(_SEARCHED)
            )
        )

    intra_block_tiles = cells.selectExpr(
        "cell",
        "explode(if(doc_id = cell, sequence(0, blocks - 1), array(block))) AS host",
        "0 AS visit",
        "doc_id",
        "doc_id AS label",
        "doc_id AS home",
        "true AS asks",
        "true AS indexed",
    )
    results = stage(search(intra_block_tiles.withColumnRenamed("host", "block")))
    oversized = cells.where("blocks > 1 AND doc_id != cell")
    if not oversized.isEmpty():
        labelled = stage(oversized.join(results.drop("links"), ["cell", "doc_id"]))
        results = results.union(search(_visits(labelled, block_sets)))
    links = results.selectExpr("doc_id", "inline(links)").selectExpr(
        "least(doc_id, partner) AS left_id",
        "greatest(doc_id, partner) AS right_id",
        "similarity",
    )
    return links.distinct()


def _visits(labelled: DataFrame, block_sets: int) -> DataFrame:
    """Build tiles that compare sets not connected to the leader with the rest of their cell.

    These sets are split into query blocks of bounded size. Each is compared with the blocks of
    leader-connected sets, all earlier query blocks, and itself. On the indexed side, query block
    ``n`` has block id ``-1 - n``. Sets with the same ``home`` have already been compared.
    """
    sets = labelled.drop("blocks").withColumnRenamed("block", "home")
    connected = _split_cells(sets.where("label = cell"), block_sets)
    queries = _split_cells(sets.where("label != cell"), block_sets)
    n_index_blocks = connected.groupBy("cell").agg(F.max("blocks").alias("hosts"))
    n_query_blocks = queries.groupBy("cell").agg(F.max("blocks").alias("parties"))

    def to_tiles(
        df: DataFrame, index_id: str, query_id: str, is_query: bool
    ) -> DataFrame:
        tiles = df.selectExpr(
            "*", f"{index_id} AS host", f"{query_id} AS visit", f"{is_query} AS asks"
        )
        columns = (
            "doc_id",
            "label",
            "home",
            "asks",
            "NOT asks OR host = -1 - visit AS indexed",
        )
        return tiles.selectExpr("cell", "host AS block", "visit", *columns)

    index_ids = "explode(sequence(-1 - block, coalesce(hosts, 0) - 1))"
    query_ids = "explode(sequence(0, parties - 1))"
    later_ids = "explode(sequence(block + 1, blocks - 1))"
    return (
        to_tiles(
            skew_join(queries, n_index_blocks, "cell", "left"),
            index_ids,
            "block",
            is_query=True,
        )
        .union(
            to_tiles(
                skew_join(connected, n_query_blocks, "cell"),
                "block",
                query_ids,
                is_query=False,
            )
        )
        .union(
            to_tiles(
                queries.where("block < blocks - 1"),
                "-1 - block",
                later_ids,
                is_query=False,
            )
        )
    )


def _search_tiles(
    least: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the tiles of a sorted partition one by one."""
    tiles = groupby(_iter_tile_rows(batches), lambda row: row[: len(_TILE)])
    results = (
        row for _, tile in tiles for row in _search_tile(tile, least, every_link)
    )
    for chunk in batched(results, BLOCK_SETS):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_SEARCHED)


def _iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        names = (*_TILE, "doc_id", "label", "home", "asks", "indexed")
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
        )
        hashes, offsets = (
            batch["shingles"].values.to_numpy(),
            batch["shingles"].offsets.to_pylist(),
        )
        yield from zip(
            *columns, (hashes[start:stop] for start, stop in pairwise(offsets))
        )


def _search_tile(
    rows: Iterator[tuple], least: Fraction, every_link: bool
) -> list[tuple]:
    """Return each query set's links and label, which is the cell id if connected to the leader."""
    (cell, *_), _, _, doc_ids, labels, origins, is_query, is_indexed, sets = zip(*rows)
    labels, links = np.array(labels), [[] for _ in sets]
    queries = np.flatnonzero(is_query).tolist()
    members = np.flatnonzero(is_indexed)
    pairs = find_similar_pairs(
        sets, queries, members, labels, least, not every_link, np.array(origins)
    )
    for query, member, overlap in pairs:
        union_size = len(sets[query]) + len(sets[member]) - overlap
        links[query].append((doc_ids[member], overlap / union_size))
    if doc_ids[0] == cell:
        labels[labels == labels[0]] = cell
    return [(cell, doc_ids[query], labels[query], links[query]) for query in queries]
