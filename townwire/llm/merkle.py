"""A Merkle manifest of a corpus: one root digest and an inclusion proof for every document.

A *leaf* is the SHA-256 of a document's fields. Each group's leaves are sorted by id and hashed
pairwise, level by level, to produce the group's *subroot*; a trailing unpaired node is hashed
alone. The subroots, sorted by group, are combined into the *root* in the same way. Digests are
hashed as lowercase hex strings.

Proofs are built by pointer jumping. Every node starts with a pointer to its parent and the proof
*segment* for that edge. Each self-join doubles the pointers' jump distance and concatenates their
segments, so a tree of depth 32 takes five joins. Segments and full proofs both consist of a
``path`` with one character per level and the raw bytes of the ``siblings``.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName, as_column
from townwire.operators.joins import skew_join
from townwire.operators.keys import union_all
from townwire.operators.ordering import number_rows
from townwire.session import stage
from townwire.sources.paths import HadoopFileSystem

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Proof path encoding: left sibling, right sibling, or no sibling.
LEFT, RIGHT, ALONE = "l", "r", "-"
# Each shuffle groups nodes into blocks of 2 ** 10 and hashes ten levels per block.
LEVELS_PER_PASS = 10

_DIGEST_BYTES = 32
# All trees share one range of slots. A node's id is slot * _LEVELS + level.
_LEVELS = 64


@dataclass(frozen=True)
class Manifest:
    """A Merkle ``root`` (``None`` for an empty corpus) and ``entries`` with one row per document.

    Each entry contains the ``doc_id``, ``leaf`` and ``subroot``, plus the proof's ``path`` and
    ``siblings``.
    """

    root: str | None
    entries: DataFrame

    def write(self, folder: str) -> None:
        """Write to a new folder. The root is written last so a partial manifest is never read."""
        self.entries.write.parquet(f"{folder}/entries")
        fs = HadoopFileSystem(self.entries.sparkSession, str(folder))
        fs.publish_text(f"{folder}/root.json", json.dumps({"root": self.root}))


def read_manifest(
    spark: SparkSession, folder: str, root: str | None = None
) -> Manifest:
    """Load a saved manifest. Raises ``ValueError`` if ``root`` is given and does not match."""
    saved_root = json.loads(
        HadoopFileSystem(spark, str(folder)).read_bytes(f"{folder}/root.json")
    )["root"]
    if root not in (None, saved_root):
        raise ValueError(
            f"The manifest in {folder} has the root {saved_root}, not {root}."
        )
    return Manifest(saved_root, spark.read.parquet(f"{folder}/entries"))


def leaf_digest(*cols: ColumnOrName) -> Column:
    """Hash the columns, encoding each as ``<number of bytes>:<text>``, or as ``-`` if null."""
    texts = (as_column(col).cast("string") for col in cols)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    group_col: str = "lang",
    fields: Sequence[str] = FIELDS,
    note: Column | None = None,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> Manifest:
    """Build a manifest of all rows, with one subtree per value of ``group_col``.

    Texts are hashed in full during the scan, so only digests are shuffled. No task processes more
    than one sorted range of a group, regardless of the group's size. ``note`` is an optional
    column to include in the entries.

    Null is a valid group, and null groups and ids sort first. Rows with the same id are ordered by
    leaf digest, and duplicate rows each get a leaf. Null and empty texts hash differently. Other
    columns are not read, and empty input produces no entries.
    """
    note_cols = [] if note is None else [note.alias("note")]
    leaf_cols = [
        F.col(group_col).alias("group"),
        "doc_id",
        leaf_digest(*fields).alias("leaf"),
    ]
    leaves = number_rows(
        stage(docs.select(*leaf_cols, *note_cols)), (), ["group", "doc_id", "leaf"], "n"
    )
    groups = stage(
        leaves.groupBy("group").agg(F.expr("min(n) AS start"), F.expr("count(*) size"))
    )
    totals = groups.selectExpr(
        "count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 1)"
    )
    n_groups, n_leaves, max_group_size = totals.first()
    height = (max_group_size - 1).bit_length()
    top_height = max(n_groups - 1, 0).bit_length()

    leaf_nodes = skew_join(leaves, groups, "group", nulls_match=True).selectExpr(
        "start",
        "if(size = 1, 0, length(bin(size - 1))) AS height",
        "n - start AS place",
        "leaf",
    )
    pointers, group_roots = _build_trees(
        leaf_nodes.withColumnRenamed("leaf", "digest"), height, levels_per_pass
    )
    subroots = stage(
        number_rows(group_roots, (), ["start"], "rank").join(groups, "start")
    )
    top_leaves = subroots.selectExpr(
        f"{n_leaves + 1}L AS start",
        f"{top_height} AS height",
        "rank - 1 AS place",
        "digest",
    )
    top_pointers, root = _build_trees(top_leaves, top_height, levels_per_pass)
    # A subroot is a node in both its group's tree and the top tree. An empty segment links the two.
    subroot_pointers = subroots.selectExpr(
        "node",
        f"({n_leaves} + rank) * {_LEVELS} AS ancestor",
        "'' AS path",
        "X'' AS siblings",
    )

    subroot_lookup = subroots.selectExpr("group", "digest AS subroot")
    entries = skew_join(leaves, subroot_lookup, "group", nulls_match=True).selectExpr(
        "* EXCEPT (group, n)",
        f"n * {_LEVELS} AS ancestor",
        "'' AS path",
        "X'' AS siblings",
    )
    pointers = union_all(pointers, subroot_pointers, top_pointers)
    in_top_tree = F.col("node") >= (n_leaves + 1) * _LEVELS
    with_proofs = _attach_proof_segments(
        entries, pointers, in_top_tree, depth=height + 1 + top_height
    )
    return Manifest(
        next((row.digest for row in root.collect()), None), with_proofs.drop("ancestor")
    )


def fold_proof(leaf: Column, path: Column, siblings: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""

    def make_state(digest: Column, offset: Column) -> Column:
        return F.struct(digest.alias("digest"), offset.alias("used"))

    def apply_proof_step(acc: Column, side: Column) -> Column:
        digest, offset = acc["digest"], acc["used"]
        sibling = F.lower(F.hex(F.substring(siblings, offset + 1, _DIGEST_BYTES)))
        hash_input = F.concat_ws(
            "", F.when(side == LEFT, sibling), digest, F.when(side == RIGHT, sibling)
        )
        return make_state(
            F.sha2(hash_input, 256),
            offset + F.when(side == ALONE, 0).otherwise(_DIGEST_BYTES),
        )

    sides = F.regexp_extract_all(path, F.lit("."), 0)
    return F.aggregate(sides, make_state(leaf, F.lit(0)), apply_proof_step)["digest"]


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``verified`` flag for its inclusion in the manifest.

    Only the root is trusted: a row needs an entry whose proof reproduces the root from the row's
    own leaf digest. Modified or added rows therefore fail even with a matching forged entry.
    Duplicate rows all get the same result.
    """
    verified_leaves = _filter_verified_entries(manifest).select("leaf").distinct()
    leaves = docs.select("doc_id", leaf_digest(*fields).alias("leaf"))
    joined = skew_join(
        leaves, verified_leaves.withColumn("found", F.lit(True)), "leaf", "left"
    )
    return joined.selectExpr("doc_id", "found IS NOT NULL AS verified")


def is_complete(manifest: Manifest) -> bool:
    """Check that the entries are exactly the tree's leaves, with none forged, duplicated or missing.

    Inclusion proofs cannot detect a document that was removed along with its entry, but their
    paths can. A leaf below ``n`` branching nodes covers ``2 ** -n`` of the tree, and the coverage of
    distinct leaves sums to 1 only if none is missing. The driver collects one count per depth.

    Leaves and internal nodes are hashed without domain separation, so an internal node could pass
    as the entry for its whole subtree. No document has that digest, so ``changes_since`` then
    reports it as removed.
    """
    branch_path = F.replace("path", F.lit(ALONE), F.lit("")).alias("forks")
    paths = stage(_filter_verified_entries(manifest).select(branch_path).distinct())
    depth_counts = dict(paths.groupBy(F.length("forks")).count().collect())
    if sum(depth_counts.values()) != manifest.entries.count():
        return False
    if not depth_counts:
        return manifest.root is None
    # Paths end at the root, so an ancestor's path is a suffix of its descendants' paths.
    ancestor_depths = F.filter(
        F.lit(list(depth_counts)), lambda depth: depth < F.length("forks")
    )
    ancestor_paths = paths.select(
        F.explode(F.transform(ancestor_depths, lambda depth: F.right("forks", depth)))
    )
    overlapping = paths.join(ancestor_paths.toDF("forks").distinct(), "forks")
    coverage = sum(Fraction(count, 2**depth) for depth, count in depth_counts.items())
    return coverage == 1 and overlapping.isEmpty()


def changes_since(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each ``doc_id`` whose rows differ from the manifest, with its ``change`` type.

    The type is ``added`` if the id only gained rows, ``removed`` if it only lost rows, and
    ``changed`` otherwise. Duplicate rows are counted individually, and null ids are treated as one
    id. The entries are not validated; see ``is_complete``.
    """
    current_leaves = docs.select(
        "doc_id", leaf_digest(*fields).alias("leaf"), F.lit(1).alias("weight")
    )
    return (
        current_leaves.union(manifest.entries.select("doc_id", "leaf", F.lit(-1)))
        .groupBy("doc_id", "leaf")
        .agg(F.sum("weight").alias("gained"))
        .filter("gained <> 0")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "if(min(gained) > 0, 'added', if(max(gained) < 0, 'removed', 'changed'))"
            )
        )
        .toDF("doc_id", "change")
    )


def _filter_verified_entries(manifest: Manifest) -> DataFrame:
    computed_root = fold_proof(F.col("leaf"), F.col("path"), F.col("siblings"))
    return manifest.entries.filter(computed_root == F.lit(manifest.root))


def _parent_digests(digests: Column) -> Column:
    pair_starts = F.sequence(F.lit(1), F.size(digests), F.lit(2))
    return F.transform(
        pair_starts, lambda i: F.sha2(F.concat_ws("", F.slice(digests, i, 2)), 256)
    )


def _build_trees(
    nodes: DataFrame, max_height: int, levels_per_pass: int
) -> tuple[DataFrame, DataFrame]:
    """Build the trees and return all parent pointers and each root's ``node`` and ``digest``.

    ``nodes`` holds the leaf level: each ``digest`` with its index in its tree (``place``), plus the
    tree's first slot (``start``) and ``height``.
    """
    pointers, roots = [], []
    for base_level in range(0, max(max_height, 1), levels_per_pass):
        levels = F.aggregate(
            F.array_repeat(
                F.lit(0), F.least(F.col("height") - base_level, F.lit(levels_per_pass))
            ),
            F.array("digests").cast("array<array<string>>"),
            lambda acc, _: F.array_append(acc, _parent_digests(F.element_at(acc, -1))),
        )
        blocks = stage(
            nodes.groupBy(
                "start", "height", F.shiftright("place", levels_per_pass).alias("block")
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, digest))).digest AS digests"
                )
            )
            .select("start", "height", "block", levels.alias("levels"))
        )
        pointers.append(_build_parent_pointers(blocks, base_level, levels_per_pass))
        block_root_expr = "element_at(levels, -1)[0] AS digest"
        block_roots = blocks.selectExpr(
            "start", "height", "block AS place", block_root_expr
        )
        nodes = block_roots.filter(f"height > {base_level + levels_per_pass}")
        roots.append(block_roots.filter(f"height <= {base_level + levels_per_pass}"))
    root_node_expr = f"start * {_LEVELS} + height AS node"
    return union_all(*pointers), union_all(*roots).selectExpr(
        "start", root_node_expr, "digest"
    )


def _build_parent_pointers(
    blocks: DataFrame, base_level: int, levels_per_pass: int
) -> DataFrame:
    """Return the parent and one-level proof segment of every ``node`` below a block's root."""
    levels_expr = "posexplode(slice(levels, 1, size(levels) - 1)) AS (up, digests)"
    siblings_expr = (
        "posexplode(transform(digests, (it, n) -> get(digests, n ^ 1))) AS (n, sibling)"
    )
    return (
        blocks.selectExpr("start", "block", levels_expr)
        .selectExpr("start", "block", "up", siblings_expr)
        .selectExpr(
            "start",
            f"{base_level} + up AS level",
            f"shiftleft(block, {levels_per_pass} - up) + n AS place",
            "unhex(sibling) AS sibling",
        )
        .selectExpr(
            f"(start + place) * {_LEVELS} + level AS node",
            f"(start + place DIV 2) * {_LEVELS} + level + 1 AS ancestor",
            f"if(sibling IS NULL, '{ALONE}', if(place % 2 = 0, '{RIGHT}', '{LEFT}')) AS path",
            "coalesce(sibling, X'') AS siblings",
        )
    )


def _jump_pointers(pointers: DataFrame, targets: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor. Pointers to the root are unchanged."""
    next_hops = targets.selectExpr(
        "node AS ancestor", "struct(ancestor, path, siblings) AS onward"
    )
    return skew_join(pointers, next_hops, "ancestor", "left").selectExpr(
        "* EXCEPT (ancestor, path, siblings, onward)",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "path || coalesce(onward.path, '') AS path",
        "siblings || coalesce(onward.siblings, X'') AS siblings",
    )


def _attach_proof_segments(
    entries: DataFrame, pointers: DataFrame, in_top_tree: Column, depth: int
) -> DataFrame:
    """Append the proof segments up to the root to entries that initially point at their leaves.

    All leaves are on level 0, so at a ``stride`` of 4 they can only reach levels 4, 8, 12 and so
    on, or the top tree of subroots. All other pointers are pruned. The table shrinks quickly, so the
    later skewed joins, in which whole groups point at one node, transfer very little data. Entries
    advance with the other pointers but are never jump targets, so they are not materialized
    between iterations.
    """
    level = F.col("node") % _LEVELS
    is_leaf = (level == 0) & ~in_top_tree
    entries = _jump_pointers(entries, pointers.filter(is_leaf))
    pointers = pointers.filter(~is_leaf)
    for stride in (2**n for n in range((depth - 1).bit_length())):
        pointers = stage(pointers)
        is_target = level % (2 * stride) == stride
        targets = pointers.filter(is_target | in_top_tree)
        entries = _jump_pointers(entries, targets)
        pointers = _jump_pointers(pointers.filter(~is_target | in_top_tree), targets)
    return entries
