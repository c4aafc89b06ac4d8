"""Tests for archive audits. All posts are synthetic, and the corruption is deliberate."""

import json

import pytest

from tests.support import (
    list_data_files,
    feed,
    get_file_mtimes,
    make_landed_pages_df,
    page,
    table,
    values,
)
from townwire import cli
from townwire.operators.nesting import nest_comments
from townwire.plans import bluesky, news, reddit, youtube
from townwire.plans.audit import audit_archives
from townwire.plans.ingest import ARCHIVE
from townwire.schemas import (
    COMMENT,
    INPUT_TABLES,
    POST,
    STORED_COMMENTS,
    STORED_VIDEOS,
    to_struct_ddl,
)
from townwire.sources.post_tables import IndexedPosts
from townwire.sources.store import Store


@pytest.fixture
def faults(spark, tmp_path):
    """Return a function that audits one source and lists each fault with its first key value."""

    def run_audit(source: str) -> list[tuple]:
        faults_df = audit_archives(
            spark, tmp_path, tmp_path / "report", [source]
        ).faults
        return values(
            faults_df, "fault", "map_values(from_json(key, 'map<string, string>'))[0]"
        )

    return run_audit


def corrupt_table(spark, location, transform) -> None:
    """Replace each line of a table's data files with ``transform(line, parsed_record)``."""
    for path in list_data_files(spark, location):
        path.write_text(
            "".join([transform(line, json.loads(line)) for line in path.open()])
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_detects_missing_truncated_duplicate_and_untracked_posts(
    spark, tmp_path, faults
):
    uris = ["whole", "gone", "cut", "twice", "emptied"]
    output_dir = tmp_path / "bluesky"
    thread = {"thread": {"replies": [{"post": {"like_count": 1}}]}}
    thread_pages = [
        page(n, "bluesky thread", thread, parent_key=uri)
        for n, uri in enumerate(uris, 2)
    ]
    search_page = page(1, "bluesky search", {"posts": [{"uri": uri} for uri in uris]})
    bluesky.ingest_bluesky(
        make_landed_pages_df(spark, search_page, *thread_pages), output_dir
    )

    def corrupt_line(line: str, record: dict) -> str:
        without_comments = json.dumps(record | {"comments": []}) + "\n"
        replacements = {
            "gone": "",
            "cut": line[:-9] + "\n",
            "twice": line * 2,
            "emptied": without_comments,
        }
        return replacements.get(record["platform_id"], line)

    corrupt_table(spark, output_dir / "archive", corrupt_line)
    store = Store(spark, output_dir)
    store.commit(
        bluesky.SEEN_IDS.replace(
            store.read(bluesky.SEEN_IDS).filter("seen_id <> 'whole'")
        )
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert faults("bluesky") == [
        ("lost_record", "cut"),
        ("lost_record", "gone"),
        ("repeated_key", "twice"),
        ("unexpected_record", "twice"),
        ("unmarked_post", "whole"),
        ("unreadable_record", None),
        ("wrong_comment_count", "emptied"),
    ]
    command = ["audit", str(tmp_path), f"{tmp_path}/report", "--sources"]
    assert [
        cli.main([*command, source], spark) for source in ("bluesky", "facebook")
    ] == [1, 0]
    assert get_file_mtimes(output_dir) == mtimes_before


def test_detects_comment_mismatch_with_flat_tables(spark, tmp_path, faults):
    videos_df = table(spark, STORED_VIDEOS, [(1, "Alvor", "a"), (2, "Alvor", "b")])
    comments_df = table(spark, STORED_COMMENTS, [(1, "a", "first"), (2, "b", "second")])
    youtube.ingest_youtube(
        make_landed_pages_df(spark), tmp_path / "youtube", videos_df, comments_df
    )
    corrupt_table(
        spark,
        tmp_path / "youtube/archive",
        lambda line, _: line.replace("second", "edited"),
    )
    assert faults("youtube") == [("lost_record", "b"), ("unexpected_record", "b")]


def test_detects_article_mismatch_with_csv_copy(spark, tmp_path, faults):
    feed_xml = feed(("a", "Kept", "2026-07-01"), ("b", "Original", "2026-07-02"))
    empty_dfs = (
        table(spark, INPUT_TABLES[name], []) for name in ("news_links", "article_pages")
    )
    news.ingest_news(
        make_landed_pages_df(spark, page(1, "news feed", feed_xml)),
        *empty_dfs,
        tmp_path / "news",
    )
    corrupt_table(
        spark,
        tmp_path / "news/archive",
        lambda line, _: line.replace("Original", "Edited"),
    )
    assert faults("news") == [("lost_record", "b"), ("unexpected_record", "b")]


def test_detects_post_missing_from_history(spark, tmp_path, faults):
    items = [{"id": post_id, "title": post_id, "created_utc": 5} for post_id in "ab"]
    pages_df = make_landed_pages_df(spark, page(1, "reddit hot", {"items": items}))
    reddit.ingest_reddit(pages_df, tmp_path / "reddit")
    corrupt_table(
        spark,
        tmp_path / "reddit/history",
        lambda line, record: line * (record["title"] == "a"),
    )
    assert faults("reddit") == [("not_in_history", "b")]


def test_snapshot_audit_allows_duplicates_but_detects_missing_long_post(
    spark, mounted, tmp_path, faults
):
    post_rows = [
        dict(municipality=town, platform_id=town) for town in ("Sé", "Sé", "Luz", None)
    ]
    comment_rows = [("Luz", n, {"likes": n}) for n in range(3)]
    posts = nest_comments(
        table(spark, POST, post_rows).drop("comments"),
        table(
            spark,
            f"platform_id string, n int, comment {to_struct_ddl(COMMENT)}",
            comment_rows,
        ),
        "platform_id",
        ["n"],
        max_gathered=2,
    )
    store = Store(spark, tmp_path / "threads")
    store.commit(*IndexedPosts(store, ARCHIVE, "municipality").replace(posts))
    totals_df = audit_archives(spark, mounted, f"{mounted}/report", ["threads"]).totals
    assert values(totals_df, *totals_df.columns) == [("threads", 4, 3, 0)]

    (long_post_file,) = (tmp_path / "threads/archive").rglob("part-long-*")
    long_post_file.unlink()
    assert faults("threads") == [("lost_record", "Luz")]
