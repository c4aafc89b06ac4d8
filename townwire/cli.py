"""Command-line interface. Run with ``python -m townwire <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from townwire.operators.nesting import Posts
from townwire.operators.periods import SearchCalendar
from townwire.operators.runs import SUCCEEDED
from townwire.plans import (
    audit,
    collection,
    daily,
    exports,
    gazetteer,
    handover,
    takeover,
)
from townwire.plans.news import backfill_news
from townwire.plans.quality import quarantine_invalid_posts, report_archive_files
from townwire.plans.warehouse import import_post_tables
from townwire.plans.youtube import refresh_stored_videos
from townwire.platforms.youtube import ARCHIVE_CAP
from townwire.queries import (
    archives,
    ingests,
    migrations,
    news,
    pages,
    quality,
    reddit,
    streets,
    videos,
)
from townwire.schemas import INPUT_TABLES
from townwire.session import build_session
from townwire.sources.store import Store, resolve_current_paths
from townwire.sources.tables import read_optional_table, read_table, read_tables
from townwire.streaming import archives as archive_streams
from townwire.streaming import monitors, posts
from townwire.streaming.runtime import read_inbox

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    archives,
    ingests,
    migrations,
    news,
    pages,
    quality,
    reddit,
    streets,
    videos,
)
MAX_DISPLAY_ROWS = 50

# Single-table rewrite jobs: command -> (job function, input table, help text).
REWRITES = {
    "compact-archive": (
        exports.compact_archive,
        "post_archive",
        "drop repeats, newest first",
    ),
    "export-posts": (
        exports.export_flat_posts,
        "post_archive",
        "write the posts as a flat sheet",
    ),
    "validate-posts": (
        quarantine_invalid_posts,
        "post_archive",
        "set invalid records aside",
    ),
    "unify-posts": (
        exports.write_common_posts,
        "landed_pages",
        "write the common post table",
    ),
    "reject-pages": (
        exports.quarantine_pages,
        "landed_pages",
        "set unusable pages aside",
    ),
}
# Streaming jobs: name -> (job function, inbox table, tables that provide the initial state).
STREAMS = {
    "unseen-posts": (posts.stream_unseen_posts, "landed_pages", ["ingest_state"]),
    "posts-with-threads": (posts.stream_posts_with_threads, "landed_pages", []),
    "upsert-archive": (
        archive_streams.stream_upsert_archive,
        "landed_pages",
        ["post_archive"],
    ),
    "insert-news": (
        archive_streams.stream_insert_news,
        "landed_pages",
        ["post_archive"],
    ),
    "reddit-marks": (
        archive_streams.stream_reddit_marks,
        "landed_pages",
        ["ingest_state"],
    ),
    "quality-counters": (monitors.stream_quality_counters, "post_archive", []),
    "fetch-health": (monitors.stream_fetch_health, "landed_pages", []),
}


def get_queries_by_name(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    settings = {"youtube": {"cap": args.video_cap, "incremental": args.only_new}}
    ingest_args = (args.data, args.output, args.sources)
    if args.day:
        report_df = daily.ingest_day(spark, args.day, *ingest_args, settings)
    else:
        report_df = collection.run_all_ingests(
            spark, *ingest_args, args.only_new, settings
        )
    _show(report_df)
    return 0 if report_df.filter(f"status <> '{SUCCEEDED}'").isEmpty() else 1


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    result = audit.audit_archives(spark, args.ingested, args.output, args.sources)
    _show(result.totals.orderBy("source"), result.faults)
    return 0 if result.faults.isEmpty() else 1


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = read_tables(
        spark, args.data, "landed_pages", "news_links", "article_pages"
    )
    archive_df = read_optional_table(spark, args.data, "post_archive")
    calendar = SearchCalendar(args.as_of, args.start)
    _show(
        backfill_news(*inputs, f"{args.output}/news", calendar, archive_df).orderBy(
            "period_start"
        )
    )


def _refresh_videos(spark: SparkSession, args: argparse.Namespace) -> None:
    pages_df = read_table(spark, args.data, "landed_pages")
    videos_df = read_optional_table(spark, args.data, "stored_videos")
    _show(
        refresh_stored_videos(pages_df, f"{args.output}/youtube", videos_df)
        .groupBy("action")
        .count()
    )


def _rewrite(spark: SparkSession, args: argparse.Namespace) -> None:
    rewrite, table_name, _ = REWRITES[args.command]
    # Drop comments: showing them would collect each post's full list, however large, into one row.
    _show(rewrite(_read_input(spark, args, table_name), args.output).drop("comments"))


def _quality(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(*report_archive_files(spark, dict(args.archive), args.output))


def _build_gazetteer(spark: SparkSession, args: argparse.Namespace) -> None:
    registry = args.registry or read_table(spark, args.data, "postal_registry")
    postcodes = args.postcodes or read_table(spark, args.data, "postcode_parishes")
    lookups_df = read_optional_table(spark, args.data, "parish_lookups")
    municipality = args.municipality
    streets_df = gazetteer.build_gazetteer(
        spark, registry, postcodes, args.output, lookups_df, municipality
    )
    if municipality:
        gazetteer.write_street_list(
            streets_df, municipality, f"{args.output}/street_list"
        )
    counts_df = spark.read.parquet(
        *resolve_current_paths(spark, f"{args.output}/streets_per_parish")
    )
    _show(counts_df.orderBy("municipality", "level", "parish"))


def _merge_gazetteer(spark: SparkSession, args: argparse.Namespace) -> None:
    base = args.base or read_table(spark, args.data, "stored_streets")
    inputs = read_tables(spark, args.data, "landed_pages", "parish_lookups")
    merged_df = gazetteer.merge_gazetteer(
        base, *inputs, args.output, municipality=args.municipality
    )
    if args.municipality:
        gazetteer.write_street_list(
            merged_df, args.municipality, f"{args.output}/street_list"
        )
    growth_df = spark.read.parquet(
        *resolve_current_paths(spark, f"{args.output}/growth")
    )
    _show(growth_df.orderBy("municipality", "parish"))


def _take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    migrated_df = takeover.take_over(spark, args.root, args.data)
    quarantine_df = Store(spark, args.data).read(takeover.QUARANTINE)
    _show(
        migrated_df.groupBy("target").count(),
        quarantine_df.groupBy("name", "reason").count(),
    )


def _take_over_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshots = takeover.take_over_snapshots(spark, args.root, args.output)
    _show(snapshots.records.groupBy("dataset").count())


def _read_input(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> DataFrame | Posts:
    """Read an input table. With ``--ingested``, use the ingest archives for ``post_archive``."""
    if name == "post_archive" and args.ingested:
        return collection.read_all_posts(spark, args.data)
    return read_table(spark, args.data, name)


def _export_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.ingested:
        other_sources = [source for source in collection.JOBS if source != "reddit"]
        reddit_history = collection.read_reddit_history(spark, args.data)
        archive = collection.read_all_posts(spark, args.data, other_sources).union(
            reddit_history
        )
        handover.export_account_snapshots(archive, args.output)
    else:
        archive = read_table(spark, args.data, "post_archive")
    handover.export_collector_archives(archive, args.output)
    handover.export_clean_reddit_archive(archive, args.output)


def _export_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = {
        name: read_optional_table(spark, args.data, name)
        for name in handover.STORED_TABLES
    }
    if args.ingested:
        tables |= collection.read_flat_tables(spark, args.data)
        tables["post_archive"] = collection.read_all_archives(
            spark, args.data, ["news"]
        )
    if args.streets:
        tables["stored_streets"] = gazetteer.read_gazetteer(spark, args.streets)
    exported_df = handover.export_collector_tables(*tables.values(), args.output)
    _show(exported_df.groupBy("name").count())


def _import_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    table_names = ("post_archive", "stored_videos", "stored_comments")
    inputs = (read_optional_table(spark, args.data, name) for name in table_names)
    _show(
        *(
            df.groupBy("source").count()
            for df in import_post_tables(*inputs, args.output)
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, landing_table, state_tables = STREAMS[args.name]
    stream_df = read_inbox(spark, args.inbox, INPUT_TABLES[landing_table])
    initial_state = read_tables(spark, args.data, *state_tables) if args.data else []
    start_stream(
        stream_df, args.output, *initial_state, interval=args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = get_queries_by_name()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="townwire")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, handler: Callable, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument("data", help="folder of the input tables")
        command.add_argument("output", help="folder of the job's outputs")
        command.set_defaults(run=handler)
        return command

    command = add_job("ingest", _ingest, "ingest landed pages into the archives")
    command.add_argument(
        "--sources",
        nargs="+",
        choices=collection.JOBS,
        default=collection.ACTIVE_SOURCES,
    )
    command.add_argument(
        "--only-new",
        action="store_true",
        help="read only the runs that have gained pages",
    )
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the same, up to the end of this UTC landing day",
    )
    command.add_argument(
        "--video-cap",
        type=int,
        nargs="?",
        const=ARCHIVE_CAP,
        help="admit videos only until a municipality has this many, %(const)s unless given",
    )

    command = add_job(
        "backfill-news", _backfill, "fill the news archive with months of history"
    )
    command.add_argument(
        "--start", type=date.fromisoformat, default=SearchCalendar.history_start
    )
    command.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    add_job(
        "refresh-videos",
        _refresh_videos,
        "let the newest details replace the stored videos",
    )
    add_job(
        "import-posts",
        _import_posts,
        "write keyed tables of all stored posts and comments",
    )

    command = add_job(
        "export-tables", _export_tables, "write the collectors' tables and state files"
    )
    command.add_argument("--streets", help="a gazetteer to take the street lists from")
    archive_commands = [
        command,
        add_job("export-archives", _export_archives, "write their JSON archives"),
    ]
    for name, (_, table_name, summary) in REWRITES.items():
        command = add_job(name, _rewrite, summary)
        if table_name == "post_archive":
            archive_commands.append(command)
    for command in archive_commands:
        command.add_argument(
            "--ingested",
            action="store_true",
            help="the first folder is the output of an ingest",
        )

    command = add_job(
        "build-gazetteer", _build_gazetteer, "list streets from the postal registry"
    )
    command.add_argument(
        "--registry", help="the registry as a Latin-1 file, instead of a table"
    )
    command.add_argument(
        "--postcodes", help="the postcode list as a CSV file, instead of a table"
    )
    command.add_argument(
        "--municipality", help="build for this one alone, with its street list"
    )

    command = add_job(
        "merge-gazetteer", _merge_gazetteer, "add the map's streets to a gazetteer"
    )
    command.add_argument(
        "--base", help="a gazetteer or street list to start from, as CSV"
    )
    command.add_argument(
        "--municipality", help="whose two-column street list to read and write"
    )

    command = commands.add_parser("quality", help="profile JSON archives")
    command.add_argument("output", help="folder of the report")
    command.add_argument(
        "--archive",
        nargs=2,
        action="append",
        required=True,
        metavar=("DATASET", "LOCATION"),
    )
    command.set_defaults(run=_quality)

    command = commands.add_parser(
        "audit", help="find lost, repeated and damaged archive records"
    )
    command.add_argument("ingested", help="folder of the ingests' outputs")
    command.add_argument("output", help="folder of the report")
    command.add_argument(
        "--sources", nargs="+", choices=collection.JOBS, default=collection.JOBS
    )
    command.set_defaults(run=_audit)

    command = commands.add_parser(
        "take-over", help="turn collectors' files into input tables"
    )
    command.add_argument("root", help="folder that holds one folder per municipality")
    command.add_argument("data", help="folder of the input tables to write")
    command.set_defaults(run=_take_over)

    summary = "turn collectors' Instagram and Threads files into snapshots"
    command = commands.add_parser("take-over-snapshots", help=summary)
    command.add_argument("root", help="folder that holds one folder per municipality")
    command.add_argument("output", help="folder of the ingests' outputs")
    command.set_defaults(run=_take_over_snapshots)

    command = commands.add_parser(
        "stream", help="run a streaming job on an inbox of Parquet files"
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument("inbox", help="folder in which the files land")
    command.add_argument("output", help="folder of the job's outputs and progress")
    command.add_argument(
        "--data", help="folder of the input tables that hold earlier results"
    )
    command.add_argument(
        "--interval", help="keep running and look this often, as in '1 minute'"
    )
    command.set_defaults(run=_stream)

    command = commands.add_parser("query", help="run a ready-made query")
    command.add_argument("name", choices=sorted(get_queries_by_name()), metavar="name")
    command.add_argument("data", help="folder of the input tables")
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("townwire").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0
