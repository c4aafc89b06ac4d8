"""Traverse reply trees of any depth and size, stored as rows that reference their parent.

Nearly all trees are small enough to be collected into one row and traversed in a single step.
Larger trees are never collected. They are processed by pointer jumping, which takes a number of
joins logarithmic in the tree's depth.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from townwire.operators.joins import skew_join, split_by_group_size
from townwire.operators.keys import keep_first, union_all
from townwire.operators.ordering import (
    POSITION,
    number_rows,
    sort_rows,
    with_prefix_sum,
)
from townwire.session import checkpoint, pickle_module_by_value, stage

pickle_module_by_value(__name__)

MAX_COLLECTED_NODES = 50_000

_TRAVERSAL_FIELDS = (
    "node",
    "depth",
    "comment_no",
    "root",
    "n_descendants",
    "height",
    "subtree_total",
)
_TRAVERSAL_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _TRAVERSAL_FIELDS])
)


def flatten_comment_tree(
    comments: DataFrame,
    tree_keys: Sequence[str],
    order_by: Sequence[str],
    max_collected: int = MAX_COLLECTED_NODES,
) -> DataFrame:
    """Add ``depth`` and the breadth-first ``comment_no``, both 1-based, to each tree's comments.

    Rows need ``comment_id`` and ``parent_id``, which is null for roots. ``order_by`` sorts siblings
    and selects the first row when deduplicating ids. Comments with no path to a root, because of a
    missing parent or a cycle, are dropped.
    """
    small, large = split_by_group_size(
        _drop_null_comment_ids(comments), tree_keys, max_collected
    )
    traversed = _explode_nodes(
        _collect_trees(small, tree_keys, order_by, "0L"), tree_keys
    )
    if large is not None:
        traversed = union_all(
            traversed, _order_by_pointer_jumping(large, tree_keys, order_by)
        )
    return traversed.selectExpr(
        *comments.columns, "CAST(depth AS int) AS depth", "comment_no"
    )


def breadth_first_lists(
    comments: DataFrame, tree_keys: Sequence[str], order_by: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``flatten_comment_tree``, but collect the ``comment`` values into ordered arrays.

    Returns one row of ``comments`` for each tree of up to ``limit`` rows, and the flattened rows of
    the larger trees, if there are any.
    """
    small, large = split_by_group_size(
        _drop_null_comment_ids(comments), tree_keys, limit
    )
    comments_expr = "transform(places, place -> nodes[place.node].comment) AS comments"
    comment_lists = _collect_trees(small, tree_keys, order_by, "0L").selectExpr(
        *tree_keys, comments_expr
    )
    return comment_lists, (
        None if large is None else flatten_comment_tree(large, tree_keys, order_by)
    )


def subtree_totals(
    comments: DataFrame,
    tree_keys: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    max_collected: int = MAX_COLLECTED_NODES,
) -> DataFrame:
    """Add subtree aggregates to the comments that ``flatten_comment_tree`` keeps.

    The columns are ``root_id``, ``n_descendants``, ``height`` and ``subtree_total``: the sum of
    ``weight`` over the comment and its descendants, treating null as 0.
    """
    weight = f"coalesce(`{weight}`, 0L)"
    small, large = split_by_group_size(
        _drop_null_comment_ids(comments), tree_keys, max_collected
    )
    traversed = _explode_nodes(
        _collect_trees(small, tree_keys, order_by, weight), tree_keys
    )
    if large is not None:
        traversed = union_all(
            traversed, _totals_by_pointer_jumping(large, tree_keys, order_by, weight)
        )
    subtree_exprs = (
        "root_id",
        "n_descendants",
        "CAST(height AS int) AS height",
        "subtree_total",
    )
    return traversed.selectExpr(*comments.columns, *subtree_exprs)


def _drop_null_comment_ids(comments: DataFrame) -> DataFrame:
    return checkpoint(comments.where("comment_id IS NOT NULL"))


def _traverse_breadth_first(
    ids: list[str], parents: list[str | None], weights: list[int]
) -> list[tuple]:
    """Return ``_TRAVERSAL_FIELDS`` for each node reachable from a root, in breadth-first order."""
    index_by_id, children = {}, {}
    for node, (node_id, parent) in enumerate(zip(ids, parents)):
        if index_by_id.setdefault(node_id, node) == node:
            children.setdefault(parent, []).append(node)
    queue = [(node, 1, node) for node in children.get(None, ())]
    for node, depth, root in queue:
        queue += [(child, depth + 1, root) for child in children.get(ids[node], ())]
    n_descendants = [0] * len(ids)
    height = [0] * len(ids)
    for node, depth, _ in reversed(queue):
        if depth > 1:
            parent = index_by_id[parents[node]]
            n_descendants[parent] += n_descendants[node] + 1
            height[parent] = max(height[parent], height[node] + 1)
            weights[parent] += weights[node]
    return [
        (
            node,
            depth,
            comment_no,
            root,
            n_descendants[node],
            height[node],
            weights[node],
        )
        for comment_no, (node, depth, root) in enumerate(queue, 1)
    ]


@F.arrow_udf(from_arrow_type(_TRAVERSAL_TYPE))
def _traverse_trees(ids: pa.Array, parents: pa.Array, weights: pa.Array) -> pa.Array:
    trees = zip(ids.to_pylist(), parents.to_pylist(), weights.to_pylist())
    return pa.array([_traverse_breadth_first(*tree) for tree in trees], _TRAVERSAL_TYPE)


def _collect_trees(
    comments: DataFrame, tree_keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Collect each tree into one row with its ``nodes`` and their traversal results, ``places``.

    Only ids and weights are passed to the Python UDF. The other columns stay in the JVM.
    """
    fields = [
        *order_by,
        *(name for name in comments.columns if name not in (*tree_keys, *order_by)),
    ]
    node_expr = f"struct({', '.join(fields)}, {weight} AS _weight)"
    trees = comments.groupBy(*tree_keys).agg(
        F.expr(f"sort_array(collect_list({node_expr})) AS nodes")
    )
    traversal = _traverse_trees("nodes.comment_id", "nodes.parent_id", "nodes._weight")
    return trees.withColumn("places", traversal)


def _explode_nodes(trees: DataFrame, tree_keys: Sequence[str]) -> DataFrame:
    explode_expr = """
        inline(transform(places, place -> struct(
            place, nodes[place.node] AS node, nodes[place.root].comment_id AS root_id)))"""
    return trees.selectExpr(*tree_keys, explode_expr).selectExpr(
        *tree_keys, "node.*", "root_id", "place.* EXCEPT (node, root)"
    )


def _totals_by_pointer_jumping(
    comments: DataFrame, tree_keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Return the comments reachable from a root, with ``depth`` and the ``subtree_totals`` columns.

    After iteration k, a node's ``up`` points to its ancestor 2**k levels above, and its totals cover
    descendants fewer than 2**k levels below. Propagating them to that ancestor doubles the depth it
    covers. If no new node reaches a root in an iteration, only paths into cycles remain unresolved.
    """
    nodes = _with_parent_positions(comments, tree_keys, order_by)
    initial_totals = ("1L AS size", f"{weight} AS subtree_total", "0L AS height")
    state = stage(nodes.selectExpr(*_initial_pointer_exprs("1L"), *initial_totals))
    aggregates = [F.sum(name).alias(name) for name in ("size", "subtree_total")]
    aggregates += [
        F.max(name).alias(name) for name in ("up", "root_id", "path_total", "height")
    ]
    prev_n_resolved = None
    while True:
        n_resolved, n_unresolved = state.selectExpr(
            "count_if(up IS NULL)", "count(up)"
        ).first()
        if not n_unresolved or n_resolved == prev_n_resolved:
            break
        contributions = state.where("up IS NOT NULL").selectExpr(
            f"up AS {POSITION}",
            "size",
            "subtree_total",
            "height + path_total AS height",
        )
        summed = (
            union_all(_jump_pointers(state), contributions)
            .groupBy(POSITION)
            .agg(*aggregates)
        )
        state = stage(summed.where("path_total IS NOT NULL"))
        prev_n_resolved = n_resolved
    totals = state.where("up IS NULL").selectExpr(
        "* EXCEPT (up, path_total, size)",
        "path_total AS depth",
        "size - 1 AS n_descendants",
    )
    return nodes.join(totals, POSITION)


def _order_by_pointer_jumping(
    comments: DataFrame, tree_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number comments breadth-first by sorting on depth, then on depth-first preorder position.

    The two orders agree within a level. Preorder position is a sum along the path from the root:
    the parent's position, plus one, plus the subtree sizes of all preceding siblings.
    """
    with_sizes = stage(_totals_by_pointer_jumping(comments, tree_keys, order_by, "0L"))
    edges = with_sizes.selectExpr(
        f"{POSITION} AS node", "_parent", "comment_id", "n_descendants"
    )
    offsets = with_prefix_sum(
        edges, "_parent", "node", F.expr("n_descendants + 1"), "skipped"
    )
    state = offsets.withColumnRenamed("node", POSITION).selectExpr(
        *_initial_pointer_exprs("skipped + 1")
    )
    max_hops = with_sizes.selectExpr("coalesce(max(depth), 1) - 1").first()[0]
    for _ in range(max_hops.bit_length()):
        state = _jump_pointers(stage(state))
    with_preorder = with_sizes.join(state.select(POSITION, "path_total"), POSITION)
    return number_rows(with_preorder, tree_keys, ["depth", "path_total"], "comment_no")


def _with_parent_positions(
    comments: DataFrame, tree_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate comments and add ``POSITION`` (sibling order) and the ``_parent`` position."""
    deduplicated = keep_first(comments, [*tree_keys, "comment_id"], order_by)
    nodes = sort_rows(deduplicated, order_by)
    parents = nodes.selectExpr(
        *tree_keys, "comment_id AS parent_id", f"{POSITION} AS _parent"
    )
    joined = skew_join(
        nodes, parents, ["parent_id", *tree_keys], "left", nulls_match=True
    )
    return stage(joined.where("parent_id IS NULL OR _parent IS NOT NULL"))


def _initial_pointer_exprs(weight: str) -> tuple[str, ...]:
    return POSITION, "_parent AS up", "comment_id AS root_id", f"{weight} AS path_total"


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each ``up`` pointer to its target's ``up`` and add the target's ``path_total``.

    A node whose target no longer exists descends from an orphaned comment and is dropped too.
    """
    ancestors = state.select(POSITION, "up", "root_id", "path_total").toDF(
        "up", "next", "root", "more"
    )
    pointer_updates = {"up": F.col("next"), "root_id": F.col("root")}
    jumped = (
        skew_join(state.where("up IS NOT NULL"), ancestors, "up")
        .withColumns(pointer_updates | {"path_total": F.expr("path_total + more")})
        .select(*state.columns)
    )
    return state.where("up IS NULL").union(jumped)
