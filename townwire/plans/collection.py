"""Main entry point: ingest multiple sources and log the outcome of each."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.operators.archives import combine_archives
from townwire.operators.keys import apply_overrides, union_all
from townwire.operators.nesting import Posts
from townwire.operators.ordering import number_rows
from townwire.operators.runs import FAILED, SUCCEEDED
from townwire.plans.accounts import ingest_facebook, ingest_instagram, ingest_threads
from townwire.plans.bluesky import SEEN_IDS, ingest_bluesky
from townwire.plans.ingest import ARCHIVE, IngestResult, ingest_counts
from townwire.plans.news import ingest_news
from townwire.plans.reddit import HISTORY, HIGH_WATER_MARKS, ingest_reddit
from townwire.plans.youtube import COMMENTS, VIDEOS, ingest_youtube, read_stored_rows
from townwire.schemas import to_ddl
from townwire.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    checkpoint,
    configured,
    run_concurrently,
)
from townwire.sources.landing import filter_landed_as_of
from townwire.sources.post_tables import read_posts
from townwire.sources.store import Store, Table
from townwire.sources.tables import read_optional_table, read_table

log = logging.getLogger(__name__)

ACTIVE_SOURCES = ("bluesky", "news", "reddit", "youtube")
# Sources whose collectors maintain a snapshot file that can be exported and imported.
SNAPSHOT_SOURCES = ("instagram", "threads")

# Maps each source to its job and to the input table for each of the job's additional arguments.
JOBS: dict[str, tuple[Callable[..., IngestResult], dict[str, str]]] = {
    "bluesky": (ingest_bluesky, {"archive": "post_archive", "state": "ingest_state"}),
    "news": (
        ingest_news,
        {
            "links": "news_links",
            "downloads": "article_pages",
            "archive": "post_archive",
        },
    ),
    "reddit": (ingest_reddit, {"archive": "post_archive", "state": "ingest_state"}),
    "youtube": (
        ingest_youtube,
        {"videos": "stored_videos", "comments": "stored_comments"},
    ),
    "facebook": (ingest_facebook, {}),
    "instagram": (ingest_instagram, {}),
    "threads": (ingest_threads, {}),
}
# These tables hold previous results, so they do not exist in a new installation.
_OPTIONAL_TABLES = {"post_archive", "ingest_state", "stored_videos", "stored_comments"}

RUN_LOG = Table(
    "run_log",
    {
        "source": "string",
        "status": "string",
        "error": "string",
        "existing": "bigint",
        "added": "bigint",
        "accumulated": "bigint",
        "seconds": "double",
        "started_at": "timestamp",
        "run_id": "bigint",
        "entry_id": "bigint",
        "run_seconds": "double",
        # Always null, since a job covers all municipalities. Run log reports group by this column.
        "municipality": "string",
    },
)
# A source's landed page count per run, as of the last time its job read that run.
PAGES_READ = Table("pages_read", {"run_id": "bigint", "count": "bigint"})


def ingest_source(
    spark: SparkSession,
    source: str,
    data_dir: str,
    output: str,
    only_new: bool = False,
    **settings: object,
) -> IngestResult:
    """Run one source's job on the input tables under ``data_dir``, forwarding any ``settings``.

    With ``only_new``, the job runs incrementally and reads only the runs with new pages since its
    last incremental execution. Those runs are read in full, so a late-arriving page is always
    ingested and can be joined to its parent pages.
    """
    job, input_tables = JOBS[source]
    inputs = {
        argument: (
            read_optional_table if table_name in _OPTIONAL_TABLES else read_table
        )(spark, data_dir, table_name)
        for argument, table_name in input_tables.items()
    }
    pages = read_table(spark, data_dir, "landed_pages")
    if not only_new:
        return job(pages, output=output, **inputs, **settings)

    source_pages = filter_landed_as_of(pages, settings.get("day")).filter(
        pages.source == source
    )
    landed_counts = checkpoint(source_pages.groupBy("run_id").count())
    processed_counts = Store(spark, output).read(PAGES_READ)
    changed_run_ids = [
        row.run_id for row in landed_counts.subtract(processed_counts).collect()
    ]
    result = job(
        pages.filter(pages.run_id.isin(changed_run_ids)),
        output=output,
        **inputs,
        **settings,
    )
    # Record progress after the job's own commit. A failure between the two commits is safe: the
    # next execution reprocesses these runs and finds nothing new.
    if changed_run_ids:
        Store(spark, output).commit(
            PAGES_READ.replace(
                apply_overrides(processed_counts, landed_counts, "run_id")
            )
        )
    return result


def ingest_snapshots(spark: SparkSession, data_dir: str, output: str) -> Posts:
    """Ingest the ``SNAPSHOT_SOURCES`` concurrently and return the union of their snapshots."""
    ingest = partial(ingest_source, spark, data_dir=data_dir)
    jobs = (
        partial(ingest, source, output=f"{output}/{source}")
        for source in SNAPSHOT_SOURCES
    )
    return Posts.union(*(result.archive for result in run_concurrently(spark, jobs)))


def read_all_posts(
    spark: SparkSession, output: str, sources: Sequence[str] = tuple(JOBS)
) -> Posts:
    """Read and combine the archives written by ``run_all_ingests``, for use in exports."""
    stores = (Store(spark, f"{output}/{source}") for source in sources)
    return combine_archives(*(read_posts(store, ARCHIVE) for store in stores))


def read_all_archives(
    spark: SparkSession, output: str, sources: Sequence[str] = tuple(JOBS)
) -> DataFrame:
    """Return ``read_all_posts`` as a DataFrame with one row per post, for use in reports."""
    return read_all_posts(spark, output, sources).nested()


def read_reddit_history(spark: SparkSession, output: str) -> Posts:
    """Read the raw Reddit history written by ``run_all_ingests``, numbered latest run first."""
    history = read_posts(Store(spark, f"{output}/reddit"), HISTORY)
    order_by = [F.desc_nulls_last("run_id"), "fetch_id", "pos", "record_no"]
    return history.with_records(number_rows(history.records, (), order_by, "record_no"))


def read_flat_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the video, comment and state tables under ``output``, keyed by input table name."""
    bluesky_store, reddit_store, youtube_store = (
        Store(spark, f"{output}/{source}")
        for source in ("bluesky", "reddit", "youtube")
    )
    return {
        "stored_videos": read_stored_rows(youtube_store, VIDEOS),
        "stored_comments": read_stored_rows(youtube_store, COMMENTS),
        "ingest_state": union_all(
            bluesky_store.read(SEEN_IDS), reddit_store.read(HIGH_WATER_MARKS)
        ),
    }


def _try_ingest(
    ingest: Callable[[str], IngestResult], source: str
) -> dict[str, object]:
    entry = dict.fromkeys(RUN_LOG.schema) | {
        "source": source,
        "started_at": datetime.now(UTC),
    }
    start = time.monotonic()
    try:
        entry |= {"status": SUCCEEDED, **ingest_counts(ingest(source)).first().asDict()}
    except Exception as error:
        log.exception("Ingesting %s failed", source)
        entry |= {"status": FAILED, "error": f"{type(error).__name__}: {error}"}
    return entry | {"seconds": time.monotonic() - start}


def run_all_ingests(
    spark: SparkSession,
    data_dir: str,
    output: str,
    sources: Sequence[str] = ACTIVE_SOURCES,
    only_new: bool = False,
    settings: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Ingest the sources concurrently, each into ``<output>/<source>``.

    If a source fails, the error is logged, its outputs are unchanged and the others continue.
    Returns the entries appended to the run log, one per source, with the total duration in
    ``run_seconds``.

    See ``ingest_source`` for ``only_new``. ``settings`` holds additional job arguments per source,
    such as ``{"youtube": {"cap": 800}}``.
    """
    if not sources or not set(sources) <= JOBS.keys():
        raise ValueError(f"Name one or more of these sources: {', '.join(JOBS)}")

    def ingest(source: str) -> IngestResult:
        source_settings = (settings or {}).get(source, {})
        return ingest_source(
            spark, source, data_dir, f"{output}/{source}", only_new, **source_settings
        )

    start = time.monotonic()
    jobs = (partial(_try_ingest, ingest, source) for source in dict.fromkeys(sources))
    with configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        entries = run_concurrently(spark, jobs)
    elapsed_seconds = time.monotonic() - start

    store = Store(spark, f"{output}/runs")
    run_id = store.version + 1
    for index, entry in enumerate(entries):
        entry.update(
            run_id=run_id,
            entry_id=run_id * len(JOBS) + index,
            run_seconds=elapsed_seconds,
        )
        log.info("%(source)s: %(status)s after %(seconds).2f s", entry)
    log.info("Run %d took %.2f s", run_id, elapsed_seconds)
    report = spark.createDataFrame(
        pa.Table.from_pylist(entries), to_ddl(RUN_LOG.schema)
    )
    store.commit(RUN_LOG.append(report))
    return report
