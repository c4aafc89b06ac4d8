"""Upsert support for archives that store one post per key."""

from functools import partial

from pyspark.sql import DataFrame

from townwire.operators.joins import Keys, as_list, skew_join
from townwire.operators.keys import keep_first, union_all
from townwire.operators.nesting import Posts
from townwire.plans.ingest import ARCHIVE
from townwire.session import checkpoint
from townwire.sources.post_tables import IndexedPosts, read_posts
from townwire.sources.store import Change, Store

# Lower values take precedence: latest run, then earliest arrival. Null ``run_id`` sorts last.
_PRECEDENCE_EXPR = "struct(run_id IS NULL, -run_id, fetch_id, pos)"


class UpsertedArchive:
    """A store's ``ARCHIVE`` table, falling back to ``initial_records`` until a run adds a post.

    Initial records are deduplicated by key, keeping the first. After every commit the JSON files
    contain exactly one record per key. Later runs read only the archive's index, append their
    posts, and rewrite only the files that contain a replaced post.
    """

    def __init__(self, store: Store, initial_records: DataFrame, keys: Keys):
        self._store = store
        self._start_from = initial_records
        self._keys = as_list(keys)
        self._stored = IndexedPosts(store, ARCHIVE, keys)

    def posts(self) -> Posts:
        """Return the archive as of the store's last commit."""
        if self._store.has(ARCHIVE):
            return read_posts(self._store, ARCHIVE)
        return Posts(keep_first(self._start_from, self._keys, ["record_no"]))

    def entries(self) -> DataFrame:
        """Return one row per archived post, with its keys, arrival order and ``n_comments``."""
        return (
            self._stored.entries() if self._store.has(ARCHIVE) else self.posts().records
        )

    def upsert(self, incoming: Posts) -> tuple[Posts, list[Change]]:
        """Return the posts to upsert and the changes that write them.

        ``incoming`` must have unique keys. A late-arriving post does not replace one with higher
        precedence, but a reprocessed item replaces its own earlier record.
        """
        if not self._store.has(ARCHIVE):
            combined = union_all(incoming.records, self._start_from, rank="origin")
            deduplicated = keep_first(combined, self._keys, ["origin", "record_no"])
            return incoming, self._stored.exchange(
                None, incoming.with_records(deduplicated)
            )

        join_on_keys = partial(skew_join, keys=self._keys, nulls_match=True)
        incoming_keys = incoming.records.selectExpr(
            *self._keys, f"{_PRECEDENCE_EXPR} AS challenger"
        )
        matched = join_on_keys(self.entries(), incoming_keys, measure=True)
        matched = checkpoint(
            matched.selectExpr("*", f"challenger <= {_PRECEDENCE_EXPR} AS gives_way")
        )
        retained_keys = matched.filter("NOT gives_way").select(*self._keys)
        upserts = incoming.with_records(
            join_on_keys(incoming.records, retained_keys, how="left_anti")
        )
        return upserts, self._stored.exchange(matched.filter("gives_way"), upserts)
