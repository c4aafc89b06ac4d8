"""Nest comments into their posts and flatten them back into rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townwire.functions.records import (
    COMMENT_SEPARATOR,
    build_comment_struct,
    list_length,
    build_metrics_struct,
    render_comment,
    render_comments,
)
from townwire.operators.joins import Keys, as_list, skew_join, split_by_group_size
from townwire.operators.keys import union_all
from townwire.operators.ordering import number_rows
from townwire.schemas import POST, STORED_COMMENT, STORED_METRICS, conform_to_schema
from townwire.session import checkpoint

# Longer comment lists stay as flat rows within a job. This does not affect results or output files.
MAX_COLLECTED_COMMENTS = 10_000


def _collect_sorted_comments(order_by: Sequence[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, "comment")))[
        "comment"
    ].alias("comments")


def comment_hash(comment: Column) -> Column:
    """Return a 64-bit hash of all fields of a comment."""
    return F.xxhash64(F.to_json(comment))


@dataclass(frozen=True)
class Posts:
    """Posts and their ordered comments, stored so that row size stays bounded.

    ``records`` has one row per post. A post with an oversized comment list has an empty array and a
    ``list_id`` referencing ``long_lists``, which has one row per ``comment`` and ``comment_no``.
    """

    records: DataFrame
    long_lists: DataFrame | None = None

    @classmethod
    def of(cls, archive: "DataFrame | Posts") -> "Posts":
        """Wrap a DataFrame of fully nested posts, or return a ``Posts`` instance unchanged."""
        return archive if isinstance(archive, cls) else cls(archive)

    def with_records(self, records: DataFrame) -> "Posts":
        """Return a copy with ``records`` replaced, e.g. after filtering or adding columns."""
        return Posts(records, self.long_lists)

    def union(self, *others: "Posts") -> "Posts":
        """Union with other posts, prefixing list ids so that they cannot collide."""
        parts = [part._set_apart(index) for index, part in enumerate((self, *others))]
        long_lists = [part.long_lists for part in parts if part.long_lists is not None]
        records = union_all(*(part.records for part in parts))
        return Posts(records, union_all(*long_lists) if long_lists else None)

    def checkpoint(self) -> "Posts":
        long_lists = None if self.long_lists is None else checkpoint(self.long_lists)
        return Posts(checkpoint(self.records), long_lists)

    def ordinary(self) -> DataFrame:
        """Return the records whose comments are stored inline."""
        if self.long_lists is None:
            return self.records
        return self.records.filter("list_id IS NULL").drop("list_id")

    def long(self) -> "Posts":
        """Return the posts whose comments are stored in ``long_lists``."""
        return self.with_records(self.records.filter("list_id IS NOT NULL"))

    def long_rows(self) -> DataFrame:
        """Return ``comment_rows`` for only the posts with long lists."""
        return skew_join(self.long_lists, self.records, "list_id").drop("list_id")

    def comment_rows(self) -> DataFrame:
        """Return one row per post and ``comment``, collecting no lists (see ``comment_rows``)."""
        exploded = comment_rows(self.ordinary())
        if self.long_lists is None:
            return exploded
        return exploded.unionByName(self.long_rows().drop("comments"))

    def nested(self) -> DataFrame:
        """Return one row per post with all its ``comments``.

        A long list must then fit in one row, but Spark only collects it if that column is read.
        """
        if self.long_lists is None:
            return self.records
        arrays = self.long_lists.groupBy("list_id").agg(
            _collect_sorted_comments(["comment_no"])
        )
        oversized = self.records.filter("list_id IS NOT NULL").drop("comments")
        return self.ordinary().unionByName(
            oversized.join(arrays, "list_id", "left").drop("list_id")
        )

    def digested(self, hashed: bool = False) -> DataFrame:
        """Return one row per post, replacing non-null ``comments`` with a 64-bit hash of the list.

        Equal lists hash equally whether stored inline or in ``long_lists``, and none is collected.
        Set ``hashed`` if each comment has already been replaced with its ``comment_hash``.
        """

        def positional_hash(comment: Column, position: Column) -> Column:
            return F.xxhash64(
                position.cast("bigint"), comment if hashed else comment_hash(comment)
            )

        hashes = F.transform(
            "comments", lambda comment, index: positional_hash(comment, index + 1)
        )
        inline_digest = F.aggregate(
            hashes, F.expr("0L"), lambda acc, x: acc.bitwiseXOR(x)
        )
        if self.long_lists is None:
            return self.records.withColumn("comments", inline_digest)
        flat_digest = F.bit_xor(
            positional_hash(F.col("comment"), F.col("comment_no"))
        ).alias("_digest")
        digests = checkpoint(self.long_lists.groupBy("list_id").agg(flat_digest))
        records = self.records.withColumn("comments", inline_digest)
        joined = skew_join(records, digests, "list_id", "left", measure=True)
        digest = F.coalesce("_digest", "comments")
        return joined.withColumn("comments", digest).drop(*digests.columns)

    def _set_apart(self, prefix: int) -> "Posts":
        if self.long_lists is None:
            return self
        prefixed = {"list_id": F.concat(F.lit(f"{prefix}/"), "list_id")}
        return Posts(
            self.records.withColumns(prefixed), self.long_lists.withColumns(prefixed)
        )


def nest_comments(
    posts: DataFrame,
    comments: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    max_gathered: int = MAX_COLLECTED_COMMENTS,
    posts_repeat: bool = True,
    counts: DataFrame | None = None,
) -> Posts:
    """Add the ordered ``comments`` and their count, ``n_comments``, to each post.

    ``comments`` must contain the join keys, the ``order_by`` columns and ``comment``, and is read
    more than once. Posts without comments get an empty array, and orphaned comments are dropped.

    If the keys are unique in ``posts``, ``posts_repeat=False`` avoids a shuffle of the comments.
    Passing precomputed ``counts`` per key avoids a scan of them (see ``split_by_group_size``).
    """
    regular, oversized = split_by_group_size(
        comments, keys, max_gathered, counts=counts
    )
    comment_lists = regular.groupBy(*as_list(keys)).agg(
        _collect_sorted_comments(order_by)
    )
    if oversized is not None:
        # Checkpoint first: a sort reads its input twice, which would scan all comments twice.
        oversized = number_rows(
            checkpoint(oversized), keys, order_by, "comment_no", measure=True
        )
    return attach_comments(posts, comment_lists, oversized, keys, posts_repeat)


def attach_comments(
    posts: DataFrame,
    comment_lists: DataFrame,
    flat_comments: DataFrame | None,
    keys: Keys,
    posts_repeat: bool = True,
) -> Posts:
    """Join already ordered comments to their posts (see ``nest_comments``).

    ``comment_lists`` has a ``comments`` array for each key with few comments. ``flat_comments``
    covers the other keys, with one row per ``comment`` and ``comment_no``. Those posts are not
    joined to ``comment_lists``, so reading only them does not collect other posts' comments.
    """
    keys = as_list(keys)
    join = skew_join if posts_repeat else DataFrame.join
    inline_cols = {
        "comments": F.coalesce("comments", F.array()),
        "n_comments": list_length("comments"),
    }

    def with_comment_lists(df: DataFrame) -> DataFrame:
        return join(df, comment_lists, keys, "left").withColumns(inline_cols)

    if flat_comments is None:
        return Posts(with_comment_lists(posts))

    list_id = F.to_json(F.struct(*keys)).alias("list_id")
    counts = (
        flat_comments.groupBy(*keys)
        .agg(F.expr("count(*) AS _total"))
        .select("*", list_id)
    )
    with_counts = skew_join(posts, checkpoint(counts), keys, "left", measure=True)
    regular = with_comment_lists(
        with_counts.filter("_total IS NULL").drop("_total", "list_id")
    )
    oversized_cols = {
        "comments": F.array().cast(regular.schema["comments"].dataType),
        "n_comments": F.col("_total"),
        # A non-nullable list_id lets Spark prune this branch when filtering on list_id IS NULL.
        "list_id": F.coalesce("list_id", F.lit("")),
    }
    oversized = (
        with_counts.filter("_total IS NOT NULL")
        .withColumns(oversized_cols)
        .drop("_total")
    )
    return Posts(
        union_all(regular, oversized),
        flat_comments.select(list_id, "comment_no", "comment"),
    )


def comment_rows(archive: DataFrame) -> DataFrame:
    """Explode to one row per ``comment``, numbered from 1. A post with none gets a single row 0."""
    return (
        archive.selectExpr("*", "posexplode_outer(comments) AS (_place, comment)")
        .withColumn("comment_no", F.expr("coalesce(_place + 1L, 0)"))
        .drop("comments", "_place")
    )


def build_post_json_fragment(post_json: Column, comment_json: Column) -> Column:
    """Build the fragment of a post's JSON contributed by each row of ``Posts.long_rows``.

    ``post_json`` is the post serialized with an empty comments array, which must be its last field.
    """
    prefix = F.left(post_json, F.length(post_json) - 2)
    suffix = "]}"
    return F.concat(
        F.when(F.expr("comment_no = 1"), prefix).otherwise(""),
        comment_json,
        F.when(F.expr("comment_no = n_comments"), suffix).otherwise(","),
    )


def unnest_comments(posts: Posts, *extra_exprs: str) -> DataFrame:
    """Build the comment export: one row per comment, with empty cells for a post without any.

    ``extra_exprs`` are SQL expressions for extra columns and may use ``comment`` and ``comment_no``.
    """
    return posts.comment_rows().selectExpr(
        *extra_exprs,
        "platform_id AS post_id",
        "created_at AS post_date",
        "text AS post_text",
        "if(comment_no = 0, '', comment.comment_id) AS comment_id",
        "if(comment_no = 0, '', comment.text) AS comment_text",
    )


def flat_post_export(archive: DataFrame | Posts, *extra_cols: str) -> DataFrame:
    """Build the post export: one row per record, with its comments rendered as a single string.

    Long lists are rendered in parallel blocks, and only the resulting strings are concatenated.
    """

    def concat_sorted(order_by: str) -> Column:
        texts = F.sort_array(F.collect_list(F.struct(order_by, "cell")))["cell"]
        return F.array_join(texts, COMMENT_SEPARATOR).alias("cell")

    posts = Posts.of(archive)
    post_cols = (
        *extra_cols,
        "created_at",
        "author",
        "text",
        "metrics.likes",
        "metrics.replies",
    )
    export_df = posts.ordinary().select(
        *post_cols, render_comments("comments").alias("comments")
    )
    if posts.long_lists is None:
        return export_df
    cells = (
        posts.long_lists.withColumn("cell", render_comment(F.col("comment")))
        .groupBy("list_id", F.expr(f"comment_no DIV {MAX_COLLECTED_COMMENTS} AS block"))
        .agg(concat_sorted("comment_no"))
        .groupBy("list_id")
        .agg(concat_sorted("block"))
    )
    return export_df.union(
        posts.long().records.join(cells, "list_id").select(*post_cols, "cell")
    )


def to_post_schema(archive: DataFrame) -> DataFrame:
    """Convert ``POST_ARCHIVE`` records to the wider ``POST`` schema that the jobs write."""
    if "n_comments" in archive.columns:
        raise ValueError(
            "To carry on with a job's own archive, give its folder as the output."
        )
    metrics = build_metrics_struct(
        **{name: f"metrics.{name}" for name in STORED_METRICS}
    )
    comments = F.transform(
        "comments",
        lambda comment: build_comment_struct(
            **{name: comment[name] for name in STORED_COMMENT}
        ),
    )
    widened_cols = {
        "metrics": F.when(F.isnotnull("metrics"), metrics),
        "comments": comments,
        "n_comments": list_length("comments"),
    }
    return conform_to_schema(archive.withColumns(widened_cols), POST)
