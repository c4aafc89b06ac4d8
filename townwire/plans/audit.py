"""Data quality audit of the archives written by the ingest jobs.

An ingest job relies on the archive index and skips most files, so it would not detect a missing,
truncated or modified file. The audit is a read-only scan of all files that reports these faults:

- ``unreadable_record``: a line that cannot be parsed as a post.
- ``wrong_comment_count``: a post whose comment list length differs from its ``n_comments``.
- ``repeated_key``: a key shared by multiple records. Snapshots may contain duplicate posts.
- ``lost_record``, ``unexpected_record``: an expected post that is missing from the archive, or vice
  versa. The news archive is reconciled against its CSV copy and the YouTube archive against the
  flat tables. Both comparisons cover every value, so a modified record is reported as both faults.
  The other archives are reconciled against their index.
- ``unmarked_post``: an ingested Bluesky post that is missing from the seen ids.
- ``not_in_history``: an ingested Reddit post that is missing from the raw history.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.functions.records import as_json, list_length
from townwire.operators.joins import skew_join
from townwire.operators.keys import union_all, filter_unseen
from townwire.operators.nesting import Posts
from townwire.plans.bluesky import SEEN_IDS
from townwire.plans.collection import JOBS
from townwire.plans.ingest import ARCHIVE
from townwire.plans.news import ARCHIVE_CSV
from townwire.plans.reddit import HISTORY
from townwire.plans.youtube import COMMENTS, VIDEOS, read_stored_rows
from townwire.platforms import reddit, youtube
from townwire.schemas import POST, conform_to_schema
from townwire.session import checkpoint, run_concurrently, stage
from townwire.sources.landing import ARRIVAL_ORDER
from townwire.sources.post_tables import IndexedPosts, scan_posts
from townwire.sources.store import Store, Table

# The unique key columns of each archive. All other sources store snapshots.
KEYS_BY_SOURCE = {
    "bluesky": ("platform_id",),
    "news": ("link",),
    "reddit": tuple(reddit.STORY_KEY),
    "youtube": ("platform_id",),
}
SNAPSHOT_KEY = ("municipality",)

# ``key`` is JSON-encoded. ``part`` is the part file (the first, if there are several), when known.
FAULTS = Table("faults", dict.fromkeys(("source", "fault", "key", "part"), "string"))
TOTALS = Table(
    "totals",
    {
        "source": "string",
        **dict.fromkeys(("n_posts", "n_comments", "n_faults"), "bigint"),
    },
)


@dataclass(frozen=True)
class AuditResult:
    """The ``FAULTS`` rows and one ``TOTALS`` row per source."""

    faults: DataFrame
    totals: DataFrame


def audit_archives(
    spark: SparkSession,
    ingest_dir: str,
    report_dir: str,
    sources: Sequence[str] = tuple(JOBS),
) -> AuditResult:
    """Audit the archives written by ``run_all_ingests`` and overwrite the report in ``report_dir``.

    A source that was never ingested has no posts and no faults.
    """
    stores = {source: Store(spark, f"{ingest_dir}/{source}") for source in sources}
    audits = run_concurrently(
        spark, (partial(_audit_source, *pair) for pair in stores.items())
    )
    store = Store(spark, report_dir)
    store.commit(
        FAULTS.replace(union_all(*(audit.faults for audit in audits))),
        TOTALS.replace(union_all(*(audit.totals for audit in audits))),
    )
    return AuditResult(store.read(FAULTS), store.read(TOTALS))


def _audit_source(source: str, store: Store) -> AuditResult:
    keys = KEYS_BY_SOURCE.get(source, SNAPSHOT_KEY)
    archive = scan_posts(store, ARCHIVE)
    fingerprints = stage(
        _fingerprint_posts(archive, keys, "part", "unreadable IS NULL AS sound")
    )
    posts = fingerprints.filter("sound")
    faults_by_type = {
        "unreadable_record": fingerprints.filter("NOT sound").select("part"),
        "wrong_comment_count": posts.filter("NOT n_listed <=> n_comments"),
        **_reconcile_records(source, store, posts, keys),
    }
    if source in KEYS_BY_SOURCE:
        key_counts = posts.groupBy("key").agg(
            F.expr("min(part) AS part"), F.expr("count(*) AS held")
        )
        faults_by_type["repeated_key"] = key_counts.filter("held > 1")
    ingested_posts = posts.filter("run_id IS NOT NULL")
    if source == "bluesky":
        faults_by_type["unmarked_post"] = filter_unseen(
            ingested_posts, store.read(SEEN_IDS), "platform_id", "seen_id"
        )
    if source == "reddit":
        history = scan_posts(store, HISTORY).records.select(*ARRIVAL_ORDER).distinct()
        faults_by_type["not_in_history"] = skew_join(
            ingested_posts, history, ARRIVAL_ORDER, "left_anti"
        )

    fault_dfs = (
        df.withColumn("fault", F.lit(fault)) for fault, df in faults_by_type.items()
    )
    faults = stage(
        conform_to_schema(
            union_all(*fault_dfs).withColumn("source", F.lit(source)), FAULTS.schema
        )
    )
    totals = union_all(posts.select("n_listed"), faults.select("fault")).selectExpr(
        "count(n_listed) AS n_posts",
        "coalesce(sum(n_listed), 0) AS n_comments",
        "count(fault) AS n_faults",
    )
    return AuditResult(faults, totals.withColumn("source", F.lit(source)))


def _fingerprint_posts(
    posts: Posts, keys: Sequence[str], *extra_exprs: str, hashed: bool = False
) -> DataFrame:
    """Return one narrow row per post with its comment count and a ``digest`` of all its values."""
    records = posts.records.withColumn("n_listed", list_length("comments"))
    if posts.long_lists is not None:
        list_lengths = checkpoint(posts.long_lists.groupBy("list_id").count())
        records = skew_join(records, list_lengths, "list_id", "left", measure=True)
        records = records.withColumn("n_listed", F.coalesce("count", "n_listed"))
    key = as_json(F.struct(*keys))
    digest = F.xxhash64(as_json(F.struct(*POST)))
    fingerprints = posts.with_records(records).digested(hashed)
    fingerprints = fingerprints.withColumns({"key": key, "digest": digest})
    return fingerprints.selectExpr(
        *keys, *ARRIVAL_ORDER, "key", "digest", "n_comments", "n_listed", *extra_exprs
    )


def _reconcile_records(
    source: str, store: Store, posts: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the missing and unexpected records, if the source has a reference table."""
    indexed_posts = IndexedPosts(store, ARCHIVE, keys)
    compare_cols = ["key", "digest"]
    if source == "news":
        expected = _fingerprint_posts(Posts(store.read(ARCHIVE_CSV)), keys)
    elif source == "youtube" and store.has(COMMENTS):
        tables = (read_stored_rows(store, table) for table in (VIDEOS, COMMENTS))
        expected = _fingerprint_posts(
            youtube.youtube_posts(*tables, hashed=True), keys, hashed=True
        )
    elif indexed_posts.is_indexed():
        expected = indexed_posts.entries().withColumn("key", as_json(F.struct(*keys)))
        compare_cols = ["key", *ARRIVAL_ORDER, "n_comments", "part"]
    else:
        return {}
    count_diffs = (
        union_all(posts, expected, rank="side")
        .groupBy(*compare_cols)
        .agg(
            F.expr("sum(if(side = 0, 1, -1)) AS surplus"),
            F.expr("min(part) AS first_part"),
        )
        .withColumn("part", F.col("first_part"))
    )
    mismatches = stage(count_diffs.filter("surplus <> 0"))
    return {
        "lost_record": mismatches.filter("surplus < 0"),
        "unexpected_record": mismatches.filter("surplus > 0"),
    }
