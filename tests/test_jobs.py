"""Tests for job outputs, idempotency, failure recovery and incremental ingestion.

All posts, accounts and addresses are synthetic.
"""

import json

import pytest

from tests.support import (
    read_csv_rows,
    list_data_files,
    feed,
    get_file_mtimes,
    read_json_records,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire import cli
from townwire.operators import archives
from townwire.operators.nesting import MAX_COLLECTED_COMMENTS
from townwire.plans import (
    accounts,
    bluesky,
    collection,
    exports,
    gazetteer,
    news,
    reddit,
    youtube,
)
from townwire.plans.ingest import ARCHIVE, QUARANTINE, ingest_counts
from townwire.plans.quality import quarantine_invalid_posts, report_archive_files
from townwire.schemas import INPUT_TABLES, POST, conform_to_schema
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.store import Store


def rows(spark, name: str, *records: dict):
    return table(spark, INPUT_TABLES[name], records)


def interrupt_before_publish(job) -> None:
    def raise_interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish_text", raise_interrupt)
        job()


def assert_files_unchanged(job, directory) -> None:
    mtimes_before = get_file_mtimes(directory)
    job()
    assert get_file_mtimes(directory) == mtimes_before


def test_bluesky_retries_failed_threads_and_recovers_from_interruption(spark, tmp_path):
    def make_reply(text: str) -> dict:
        return {
            "post": {
                "author": {"handle": "ana"},
                "record": {"text": text},
                "like_count": 2,
            }
        }

    search = {
        "posts": [
            {"uri": uri, "record": {"text": uri}} for uri in ("a", "a", "b", "seen")
        ]
    }
    thread = {
        "thread": {"replies": [make_reply("um"), {"blocked": True}, make_reply("dois")]}
    }
    first_run = [
        page(1, "bluesky search", search),
        page(2, "bluesky thread", thread, parent_key="a"),
        page(3, "bluesky thread", "{", parent_key="b"),
        page(4, "bluesky thread", {}, parent_key="seen"),
    ]
    second_run = [
        page(5, "bluesky search", search, run_id=2),
        page(6, "bluesky thread", {}, parent_key="b", run_id=2),
    ]
    stored = (
        {"record_no": n, "dataset": "bluesky", "platform_id": uri, "text": f"old {n}"}
        for n, uri in enumerate(["a", "c", "c", ""])
    )
    archive = rows(spark, "post_archive", *stored)
    state = rows(spark, "ingest_state", {"source": "bluesky", "seen_id": "seen"})

    def ingest(*pages):
        return bluesky.ingest_bluesky(
            make_landed_pages_df(spark, *pages), tmp_path, archive, state
        )

    ingest(*first_run)
    first_run_files = list_data_files(spark, tmp_path / "archive")
    interrupt_before_publish(lambda: ingest(*second_run))
    result = ingest(*second_run)
    assert_files_unchanged(lambda: ingest(*first_run, *second_run), tmp_path)

    assert values(result.archive.nested(), "platform_id", "text", "comments.text") == [
        ("a", "a", ["um", "dois"]),
        ("b", "b", []),
        ("c", "old 1", None),
    ]
    assert tuple(ingest_counts(result).first()) == (2, 1, 3)
    assert set(first_run_files) < set(list_data_files(spark, tmp_path / "archive"))
    assert [(row[2], row[5]) for row in read_csv_rows(spark, tmp_path / "export")] == [
        ("a", "[@ana: um (Likes: 2)] | [@ana: dois (Likes: 2)]"),
        ("b", ""),
    ]
    store = Store(spark, tmp_path)
    assert values(store.read(bluesky.SEEN_IDS), "seen_id") == ["a", "b", "seen"]
    quarantined = store.read(QUARANTINE)
    assert values(quarantined, "fetch_id", "reason", "payload") == [
        (3, "malformed", "{")
    ]


def test_reddit_retains_history_and_archives_latest_repost(spark, tmp_path):
    def make_post(post_id: str | None, created_utc: float | None) -> dict:
        return {"id": post_id, "title": "t", "created_utc": created_utc}

    comments = [
        {"id": "y", "parent_id": "x", "body": "<b>dois</b>!"},
        {"id": "x", "body": "u-m"},
    ]
    posts = [
        make_post("late", 100),
        make_post("a", 101),
        make_post(None, 999),
        make_post("timeless", None),
    ]
    first_run = [page(1, "reddit hot", {"items": posts})]
    second_run = [
        page(
            2,
            "reddit hot",
            {"items": [make_post("a", 101), *[make_post("b", 102)] * 2]},
            run_id=2,
        ),
        page(3, "reddit comments", {"items": comments}, parent_key="b", run_id=2),
    ]
    archive = rows(
        spark, "post_archive", {"record_no": 1, "dataset": "reddit", "platform_id": "o"}
    )
    high_water_marks = (
        {"source": "reddit", "municipality": name, "mark": 100.0}
        for name in ("Alvor", "Sé")
    )
    state = rows(spark, "ingest_state", *high_water_marks)

    def ingest(*pages):
        return reddit.ingest_reddit(
            make_landed_pages_df(spark, *pages), tmp_path, archive, state
        )

    ingest(*first_run)
    result = ingest(*second_run)
    assert_files_unchanged(lambda: ingest(*first_run, *second_run), tmp_path)

    assert values(
        result.archive.nested(), "platform_id", "author", "comments.text"
    ) == [
        ("b", "Deleted", ["um", "dois!"]),
        ("o", None, None),
    ]
    written = read_json_records(spark, tmp_path / "archive")
    assert sorted(record["platform_id"] for record in written) == ["b", "o"]
    store = Store(spark, tmp_path)
    assert values(store.read(reddit.HISTORY), "platform_id") == ["a", "b", "b", "o"]
    assert values(store.read(reddit.HIGH_WATER_MARKS), "municipality", "mark") == [
        ("Alvor", 102),
        ("Sé", 100),
    ]
    assert values(store.read(QUARANTINE), "pos", "reason") == [
        (2, "no_id"),
        (3, "no_time"),
    ]


def test_large_reddit_thread_keeps_all_comments_in_breadth_first_order(spark, tmp_path):
    n_comments = MAX_COLLECTED_COMMENTS + 7
    # Node n's parent is n // 2, so ID order is breadth-first. The deeper half lands first.
    nodes = [
        {"id": str(n), "parent_id": str(n // 2) if n > 1 else None, "score": n}
        for n in range(1, n_comments + 1)
    ]
    posts = [
        {"id": name, "title": name, "created_utc": 1}
        for name in ("viral", "viral", "quiet")
    ]
    pages = make_landed_pages_df(
        spark,
        page(1, "reddit hot", {"items": posts}),
        page(2, "reddit comments", {"items": nodes[4999:]}, parent_key="viral"),
        page(
            3, "reddit comments", {"items": nodes[:4999]}, parent_key="viral", page_no=2
        ),
        page(4, "reddit comments", {"items": nodes[:2]}, parent_key="quiet"),
    )
    result = reddit.ingest_reddit(pages, tmp_path)
    assert values(
        result.archive.comment_rows(), "platform_id", "comment_no", "comment.likes"
    ) == [
        *(("quiet", n, n) for n in (1, 2)),
        *(("viral", n, n) for n in range(1, n_comments + 1)),
    ]
    history = read_json_records(spark, tmp_path / "history")
    assert [len(record["comments"]) for record in history] == [
        2,
        n_comments,
        n_comments,
    ]


def test_ingest_rejects_its_own_archive_as_seed_table(spark, tmp_path):
    with pytest.raises(ValueError, match="its folder as the output"):
        bluesky.ingest_bluesky(
            make_landed_pages_df(spark), tmp_path, Store(spark, tmp_path).read(ARCHIVE)
        )


def test_news_archive_is_sorted_newest_first_and_recovers_from_csv(spark, tmp_path):
    first_page = page(
        1, "news feed", feed(("a", "A - Sol", "2026-01-02"), ("x", None, "2026-01-01"))
    )
    second_feed = feed(
        ("a", "other", "2026-02-01"), ("b", "B", "ontem"), ("c", "C", "2026-03-01")
    )
    second_page = page(2, "news feed", second_feed, run_id=2)
    links = rows(
        spark, "news_links", {"link": "a", "url": "v"}, {"link": "a", "url": "u"}
    )
    article = {
        "download_id": 1,
        "url": "u",
        "status": 200,
        "html": '<p>"corpo", sim</p>',
    }
    stored = {"record_no": 9, "dataset": "news", "created_at": "15/01/2026", "text": ""}
    downloads = rows(spark, "article_pages", article)
    archive = rows(spark, "post_archive", stored)

    def ingest(*pages):
        return news.ingest_news(
            make_landed_pages_df(spark, *pages),
            links,
            downloads,
            tmp_path / "out",
            archive,
        )

    ingest(first_page)
    (tmp_path / "out" / "archive").rename(tmp_path / "mislaid")
    ingest(second_page)
    assert_files_unchanged(lambda: ingest(first_page, second_page), tmp_path)

    written = read_json_records(spark, tmp_path / "out" / "archive")
    assert [
        (row["record_no"], row["link"], row["source_name"], row["text"])
        for row in written
    ] == [
        (1, "c", "", ""),
        (2, None, None, ""),
        (3, "a", "Sol", '"corpo", sim'),
        (4, "b", "", ""),
    ]
    assert [
        row[0] for row in read_csv_rows(spark, tmp_path / "out" / "archive_csv")
    ] == list("1234")


def test_youtube_appends_in_thread_order_and_refreshes_on_request(spark, tmp_path):
    def make_thread(comment_id: str, n_replies: int) -> dict:
        return {
            "snippet": {
                "totalReplyCount": n_replies,
                "topLevelComment": {"id": comment_id},
            }
        }

    details = [
        {"id": x, "statistics": {"commentCount": "4"}}
        for x in ("new", "old", "unasked")
    ]
    threads = {"items": [make_thread("t1", 2), make_thread("t2", 0)]}
    pages = make_landed_pages_df(
        spark,
        page(
            1,
            "youtube search",
            {"items": [{"id": {"videoId": x}} for x in ("new", "old")]},
        ),
        page(2, "youtube videos", {"items": details}),
        page(3, "youtube comment_threads", threads, parent_key="new"),
        page(
            4,
            "youtube replies",
            {"items": [{"id": "r1"}, {"id": "known"}]},
            parent_key="t1",
        ),
        page(5, "youtube replies", {"items": [{"id": "undeclared"}]}, parent_key="t2"),
    )
    videos = rows(
        spark, "stored_videos", {"line_no": 7, "video_id": "old", "title": ""}
    )
    existing_comment = {"line_no": 3, "video_id": "new", "comment_id": "known"}
    comments = rows(spark, "stored_comments", existing_comment)

    for _ in range(2):
        result = youtube.ingest_youtube(pages, tmp_path, videos, comments)
        assert not any(path.endswith(".csv") for path in result.existing.inputFiles())
        columns = ("platform_id", "title", "metrics.comments", "comments.comment_id")
        assert values(result.archive.nested(), *columns) == [
            ("new", None, 4, ["known", "t1", "r1", "t2"]),
            ("old", "", None, []),
        ]
    csv_rows = read_csv_rows(spark, tmp_path / "comments")
    assert [(row[0], row[2]) for row in csv_rows] == list(
        zip("3456", ["known", "t1", "r1", "t2"])
    )

    youtube.refresh_stored_videos(pages, tmp_path)
    assert_files_unchanged(
        lambda: youtube.refresh_stored_videos(pages, tmp_path), tmp_path
    )
    refreshed = Store(spark, tmp_path).read(youtube.VIDEOS)
    assert values(refreshed, "line_no", "video_id", "comments_count") == [
        (7, "old", 4),
        (8, "new", 4),
        (9, "unasked", 4),
    ]


def test_youtube_cap_selects_videos_in_search_order(spark, tmp_path):
    video_ids = ("old", "z", "z", "b", "a")
    pages = make_landed_pages_df(
        spark,
        page(
            1, "youtube search", {"items": [{"id": {"videoId": x}} for x in video_ids]}
        ),
        page(2, "youtube videos", {"items": [{"id": x} for x in sorted(video_ids)]}),
    )
    videos = table(spark, INPUT_TABLES["stored_videos"], [(1, "Alvor", "old")])
    result = youtube.ingest_youtube(pages, tmp_path, videos, cap=3)
    assert values(result.archive.nested(), "platform_id") == ["b", "old", "z"]


def test_video_with_many_comments_is_one_record_in_archive_and_reports(spark, tmp_path):
    n_comments = 25_000
    video_rows = [(2, "Alvor", "viral"), (1, "Alvor", "quiet")]
    videos = table(spark, INPUT_TABLES["stored_videos"], video_rows).fillna(
        "2026-01-01"
    )
    comments = spark.range(n_comments).selectExpr(
        "-id AS line_no",
        "'viral' AS video_id",
        "string(id DIV 2) AS author",
        "1L AS likes",
    )
    comments = conform_to_schema(comments, INPUT_TABLES["stored_comments"])
    youtube.rebuild_youtube_archive(videos, comments, tmp_path / "youtube")

    authors = [str(n // 2) for n in reversed(range(n_comments))]
    quiet_video, viral_video = read_json_records(
        spark, tmp_path / "youtube" / "archive"
    )
    assert (
        list(viral_video) == list(quiet_video) == list(POST)
        and viral_video["n_comments"] == n_comments
    )
    assert [comment["author"] for comment in viral_video["comments"]] == authors

    records = collection.read_all_archives(spark, tmp_path)
    assert values(records, "record_no", "comments.author") == [(1, []), (2, authors)]
    top_posts = archives.most_discussed_posts(
        collection.read_all_posts(spark, tmp_path)
    )
    assert values(top_posts, "n_comments", "comment_likes", "n_commenters") == [
        (n_comments, n_comments, n_comments // 2)
    ]
    activity = archives.daily_activity(records)
    assert values(activity, "n_posts", "n_comments") == [(2, n_comments)]
    assert (
        "collect_list" not in activity._jdf.queryExecution().executedPlan().toString()
    )
    assert values(
        exports.compact_archive(records, tmp_path / "compact"), "sort_no"
    ) == [1, 2]
    cli.main(
        ["compact-archive", str(tmp_path), str(tmp_path / "streamed"), "--ingested"],
        spark,
    )
    compacted = read_json_records(spark, tmp_path / "compact" / "archive")
    assert read_json_records(spark, tmp_path / "streamed" / "archive") == compacted
    exports.export_flat_posts(
        collection.read_all_posts(spark, tmp_path), tmp_path / "sheet"
    )
    assert len(read_csv_rows(spark, tmp_path / "sheet" / "export")) == 2


def test_refresh_retains_videos_missing_from_later_run(spark, tmp_path):
    for run_id, video_id in enumerate("ab", 1):
        details = page(
            run_id, "youtube videos", {"items": [{"id": video_id}]}, run_id=run_id
        )
        refreshed = youtube.refresh_stored_videos(
            make_landed_pages_df(spark, details), tmp_path
        )
    assert values(refreshed, "video_id", "action", "run_id") == [
        ("a", "kept", None),
        ("b", "inserted", 2),
    ]


def test_snapshot_is_not_overwritten_by_empty_failed_or_older_runs(spark, tmp_path):
    def make_listing_page(
        fetch_id: int, municipality: str, run_id: int, *post_ids: str
    ) -> dict:
        posts = {"data": [{"id": post_id} for post_id in post_ids]}
        return page(
            fetch_id, "facebook posts", posts, municipality=municipality, run_id=run_id
        )

    municipalities = ["empty", "failed", "newer", "older"]
    first_batch = [
        make_listing_page(n, name, 2, "kept") for n, name in enumerate(municipalities)
    ]
    second_batch = [
        make_listing_page(5, "empty", 3),
        make_listing_page(6, "newer", 3, "b", "a"),
        make_listing_page(7, "older", 1, "c"),
    ]
    second_batch.append(
        page(8, "facebook posts", {"error": {}}, municipality="failed", run_id=3)
    )
    accounts.ingest_facebook(make_landed_pages_df(spark, *first_batch), tmp_path)
    snapshot = accounts.ingest_facebook(
        make_landed_pages_df(spark, *second_batch), tmp_path
    ).archive.records

    assert values(snapshot, "municipality", "record_no", "platform_id") == [
        ("empty", 1, "kept"),
        ("failed", 1, "kept"),
        ("newer", 1, "b"),
        ("newer", 2, "a"),
        ("older", 1, "kept"),
    ]
    header = "\ufeffpost_id,post_date,post_text,comment_id,comment_text\n"
    export_files = list_data_files(spark, tmp_path / "export")
    assert all(path.read_text().startswith(header) for path in export_files)
    assert len(read_csv_rows(spark, tmp_path / "export")) == 5


def test_quality_report_reads_json_arrays_and_treats_missing_file_as_empty(
    spark, tmp_path
):
    base = {"source": "s", "platform_id": "a", "created_at": 1736150400}
    records = [
        base | {"text": " ab "},
        base | {"text": "abc"},
        {"created_at": " "},
        {},
        7,
    ]
    (tmp_path / "posts.json").write_text(json.dumps(records))
    paths = {"gone": tmp_path / "gone.json", "posts": tmp_path / "posts.json"}
    report = report_archive_files(spark, paths, tmp_path / "report")

    assert values(
        report.profile, "dataset", "total", "valid", "text_mean", "valid_pct"
    ) == [
        ("gone", 0, 0, 0, None),
        ("posts", 5, 1, 2, 20.0),
    ]
    assert dict(values(report.problems, "problem", "n_records")) == {
        **dict.fromkeys(
            ("missing_text", "missing_source", "missing_id", "short_text"), 2
        ),
        **dict.fromkeys(("missing_date", "invalid_date", "duplicate_ids"), 1),
    }
    assert tuple(report.summary.first()) == (5, 1, 20.0, 5, 1, "gone")


def test_validation_and_compaction_write_complete_records(spark, tmp_path):
    stored = [
        ("a", "2025-01-01"),
        ("b", "ontem"),
        ("a", "2025-09-01"),
        ("c", "2025-02-01"),
    ]
    stored.append(("", ""))
    records = rows(
        spark,
        "post_archive",
        *(
            dict(
                record_no=n,
                dataset="d",
                source="s",
                text="t",
                platform_id=post_id,
                created_at=date,
            )
            for n, (post_id, date) in enumerate(stored)
        ),
    )
    assert values(quarantine_invalid_posts(records, tmp_path), "record_no") == [1, 4]
    clean = spark.read.parquet(*map(str, list_data_files(spark, tmp_path / "clean")))
    assert values(clean, "record_no") == [0, 2, 3] and clean.columns == records.columns

    exports.compact_archive(records, tmp_path)
    assert [
        row["record_no"] for row in read_json_records(spark, tmp_path / "archive")
    ] == [3, 0, 1]


def test_gazetteer_builds_from_files_and_merges_incrementally(spark, tmp_path):
    registry = (
        ";;;;;Rua;;São;;João;;;;;1000;1;\r\n;;;;;Beco;nan;;;Alto;;;;;1000;001;\r\n"
    )
    (tmp_path / "registry.txt").write_bytes(registry.encode("latin-1"))
    (tmp_path / "postcodes.csv").write_text(
        "CodigoPostal,Outro,Concelho,Freguesia Final (Pós RATF)\n1000001.0,x,Alvor,Sé\n"
    )
    inputs = (tmp_path / "registry.txt", tmp_path / "postcodes.csv")
    gazetteer.build_gazetteer(spark, *inputs, tmp_path / "built")
    alias = {"kind": "alias", "municipality": "Alvor", "name": "alvor", "parish": "SÉ"}

    def merge(street: str):
        ways = {"elements": [{"tags": {"name": street, "highway": "yes"}}]}
        pages = make_landed_pages_df(
            spark, page(1, "map ways", ways), page(2, "map ways", None, status=504)
        )
        lookups = rows(spark, "parish_lookups", alias)
        base_path = tmp_path / "built/streets"
        return gazetteer.merge_gazetteer(base_path, pages, lookups, tmp_path / "out")

    merge("Rua Sao Joao")
    merged = merge("Adro")
    expected = [[street, "SÉ"] for street in ("Adro", "Beco Alto", "Rua Sao Joao")]
    assert [
        row[1:] for row in read_csv_rows(spark, tmp_path / "out/streets", ";")
    ] == expected
    growth = spark.read.parquet(
        *map(str, list_data_files(spark, tmp_path / "out/growth"))
    )
    assert values(growth, "n_before", "n_after") == [(2, 3)]
    assert values(Store(spark, tmp_path / "out").read(QUARANTINE), "reason") == [
        "http_error"
    ]

    gazetteer.write_street_list(merged, "Alvor", tmp_path / "list")
    assert (
        list_data_files(spark, tmp_path / "list")[0]
        .read_text()
        .startswith("\ufeffNome da rua;")
    )
    streets = gazetteer.read_street_list(spark, tmp_path / "list", "Alvor")
    assert values(streets, "street", "parish") == list(map(tuple, expected))


def test_gazetteer_merge_accepts_two_column_street_list_as_base(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        "\ufeffNome da rua;Freguesia\r\nRua A;SÉ\r\n".encode()
    )
    (tmp_path / "other.csv").write_text("rua;freguesia\nRua A;SÉ\n")

    def merge(filename: str, **kwargs: str):
        inputs = (make_landed_pages_df(spark), rows(spark, "parish_lookups"))
        return gazetteer.merge_gazetteer(
            tmp_path / filename, *inputs, tmp_path / "out", **kwargs
        )

    with pytest.raises(ValueError, match="Name the municipality"):
        merge("list.csv")
    with pytest.raises(ValueError, match="header"):
        merge("other.csv", municipality="Alvor")
    merge("list.csv", municipality="Alvor")
    assert read_csv_rows(spark, tmp_path / "out/streets", ";") == [
        ["Alvor", "Rua A", "SÉ"]
    ]
