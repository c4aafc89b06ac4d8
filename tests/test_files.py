"""Tests for table commits and JSON/CSV round trips. All malformed files are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from itertools import starmap

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import (
    list_data_files,
    get_file_mtimes,
    collect_row_counts,
    table,
    values,
)
from townwire.schemas import REGISTRY_ROW, VIDEO_ROW
from townwire.sources import archives, files, formats
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.store import Store, Table, resolve_current_paths

NOTES_SCHEMA = {"n": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    *(' a,b;"c" ', '"', '""', "\\", '\\"', "x\\", "#x", "null", "NaN", "\t"),
    *(
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "a\r",
        "ação 😀 e\u0301 \u2028",
        "x" * 200_000,
    ),
    *("\0", "a,\0", '\0"\0'),
]
FIRST = Table("first", NOTES_SCHEMA)
SECOND = Table("second", NOTES_SCHEMA, formats.JSON_LINES)


def make_notes_df(spark, *texts):
    return table(spark, NOTES_SCHEMA, enumerate(texts))


def test_commit_replaces_and_appends(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(FIRST).count() == 0
    store.commit(
        FIRST.replace(make_notes_df(spark, "a")),
        SECOND.append(make_notes_df(spark, "a")),
    )
    stale_store = Store(spark, tmp_path)
    updated_df = store.read(FIRST).selectExpr("upper(text) AS text")
    store.commit(FIRST.replace(updated_df), SECOND.append(make_notes_df(spark, "b")))

    assert values(Store(spark, tmp_path).read(FIRST), "n", "text") == [(None, "A")]
    assert values(
        files.read_json_snapshot(spark, tmp_path / "second", NOTES_SCHEMA), "text"
    ) == ["a", "b"]
    assert values(stale_store.read(FIRST), "text") == ["a"]
    assert store.superseded_paths() == stale_store.paths(FIRST.name)
    assert stale_store.superseded_paths() == []


def test_commit_is_atomic_on_write_failure(spark, tmp_path):
    store = Store(spark, tmp_path)
    failing_df = (
        make_notes_df(spark, "b")
        .repartition(1)
        .selectExpr("string(raise_error(text)) AS text")
    )
    with pytest.raises(PySparkException):
        store.commit(
            FIRST.replace(make_notes_df(spark, "b")), SECOND.append(failing_df)
        )
    assert (
        resolve_current_paths(spark, tmp_path / "first")
        == resolve_current_paths(spark, tmp_path)
        == []
    )

    store.commit(FIRST.append(make_notes_df(spark, "a")))
    with pytest.raises(PySparkException):
        store.commit(
            FIRST.replace(make_notes_df(spark, "b")), SECOND.append(failing_df)
        )
    assert values(Store(spark, tmp_path).read(FIRST), "text") == ["a"]


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    Store(spark, tmp_path).commit(FIRST.append(make_notes_df(spark, "a")))
    with pytest.raises(FileExistsError):
        stale_store.commit(FIRST.append(make_notes_df(spark, "b")))
    assert values(Store(spark, tmp_path).read(FIRST), "text") == ["a"]


@pytest.mark.parametrize(
    "dialect",
    [formats.COMMA, formats.COMMA_BOM, formats.SEMICOLON_BOM, formats.COMMA_LOSSLESS],
)
def test_csv_round_trip(spark, tmp_path, dialect):
    df = (
        make_notes_df(spark, *EDGE_CASE_TEXTS, "", None)
        .selectExpr("text AS head", "n", "text")
        .repartition(3)
    )
    files.write_csv_snapshot(df.limit(1), tmp_path, dialect)
    files.write_csv_snapshot(df, tmp_path, dialect)

    texts = [*EDGE_CASE_TEXTS, "" if dialect.keep_empty else None, None]
    actual_df = files.read_csv_table(
        spark, tmp_path, {"head": "string", **NOTES_SCHEMA}, dialect
    )
    assert values(actual_df, "n", "head", "text") == [
        (n, text, text) for n, text in enumerate(texts)
    ]

    rows = []
    csv.field_size_limit(10**6)
    for path in list_data_files(spark, tmp_path):
        content = io.StringIO(path.read_bytes().decode(), newline="")
        header, *data_rows = csv.reader(content, delimiter=dialect.separator)
        assert header == ["\ufeff" * dialect.bom + "head", "n", "text"]
        rows += data_rows
    assert sorted(row[2] for row in rows) == sorted([*EDGE_CASE_TEXTS, "", ""])


@pytest.mark.parametrize(
    "dialect", [formats.COMMA, formats.SEMICOLON_BOM, formats.REGISTRY_CSV]
)
@pytest.mark.parametrize("width", [1, 3])
def test_reads_random_csv_files_written_by_stdlib(spark, tmp_path, dialect, width):
    rng = random.Random(width)
    columns = list("abc"[:width])
    expected = Counter()

    def generate_value() -> str:
        return "".join(
            rng.choices('a é,;"\r\n\\#\t\0', k=rng.choice([0, 1, 2, 3, 6, 3000]))
        )

    def format_record(row: list[str]) -> str:
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, delimiter=dialect.separator, quoting=quoting).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    for file_index, row_count in enumerate([2500, *range(1, 40)]):
        rows = [[generate_value() for _ in columns] for _ in range(row_count)]
        *records, last_record = map(format_record, [columns] * dialect.header + rows)
        terminated_records = "".join(
            record + rng.choice(["\n", "\r\n"]) for record in records
        )
        text = (
            "\ufeff" * dialect.bom
            + terminated_records
            + last_record
            + rng.choice(["", "\n", "\r\n"])
        )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode(dialect.encoding))
        expected.update(tuple(value or None for value in row) for row in rows)
    actual_df = files.read_csv_table(
        spark, tmp_path, dict.fromkeys(columns, "string"), dialect
    )
    actual = Counter(map(tuple, actual_df.collect()))
    assert (
        min(
            (actual - expected) + (expected - actual),
            key=lambda row: len(str(row)),
            default=0,
        )
        == 0
    )


def test_append_preserves_existing_files(spark, tmp_path):
    files.append_csv(make_notes_df(spark, "a"), tmp_path, list(NOTES_SCHEMA))
    mtimes_before = get_file_mtimes(tmp_path)
    files.append_csv(make_notes_df(spark), tmp_path, list(NOTES_SCHEMA))
    assert get_file_mtimes(tmp_path) == mtimes_before
    files.append_csv(
        make_notes_df(spark, "a", "b").select("text", "n"), tmp_path, list(NOTES_SCHEMA)
    )
    assert get_file_mtimes(tmp_path).items() > mtimes_before.items()
    assert values(files.read_csv_table(spark, tmp_path, NOTES_SCHEMA), "text") == [
        "a",
        "a",
        "b",
    ]


def test_json_snapshot_supports_self_overwrite_and_skips_empty_input(spark, tmp_path):
    df = make_notes_df(spark, *EDGE_CASE_TEXTS, "", None)
    assert files.write_json_snapshot(df, tmp_path)
    assert files.write_json_snapshot(
        files.read_json_snapshot(spark, tmp_path, NOTES_SCHEMA), tmp_path
    )
    assert not files.write_json_snapshot(make_notes_df(spark), tmp_path)
    assert collect_row_counts(
        files.read_json_snapshot(spark, tmp_path, NOTES_SCHEMA)
    ) == collect_row_counts(df)
    raw_json = "".join(path.read_text() for path in list_data_files(spark, tmp_path))
    assert "ação 😀" in raw_json and '"text":null' in raw_json


def test_reads_first_available_location(spark, tmp_path):
    candidates = {
        "json": (tmp_path / "json", formats.JSON_LINES),
        "csv": (tmp_path / "csv", formats.COMMA),
    }

    def load():
        return values(
            files.read_first_available(spark, candidates, NOTES_SCHEMA),
            "loaded_from",
            "text",
        )

    assert load() == []
    files.write_csv_snapshot(make_notes_df(spark, "a"), tmp_path / "csv")
    assert load() == [("csv", "a")]
    files.write_json_snapshot(make_notes_df(spark, "b"), tmp_path / "json")
    assert load() == [("json", "b")]


def test_json_archive_tolerates_malformed_files_and_non_object_elements(
    spark, tmp_path
):
    contents = [
        b'\xef\xbb\xbf[\n{"n": 1, "text": "a\xffb"},\n7, null, "{}", [],\n{"n": "2", "text": ""}]',
        b'{"records": [{"n": 3}]}',
        b'[{"n": 4}, {"n"',
        b"[]",
        b"",
    ]
    for n, content in enumerate(contents):
        (tmp_path / f"{n}.json").write_bytes(content)
    actual_df = files.read_json_archive(spark, tmp_path, NOTES_SCHEMA)
    assert values(actual_df, "element_no", "is_record", "stray_value", "n", "text") == [
        (0, True, None, 1, "a�b"),
        (1, False, "7", None, None),
        (2, False, None, None, None),
        (3, False, "{}", None, None),
        (4, False, "[]", None, None),
        (5, True, None, 2, ""),
    ]
    assert (
        files.read_json_archive(spark, tmp_path / "absent", NOTES_SCHEMA).count() == 0
    )


def test_normalizes_collector_specific_comment_schemas(spark, tmp_path):
    records = [
        {
            "metrics": {"views": "12"},
            "comments": [{"comment_author": "a", "comment_upvotes": 1}],
        },
        {"metrics": {}, "replies": [{"reply_id": "r", "author": "b", "likes": "2"}]},
    ]
    (tmp_path / "posts.json").write_text(json.dumps(records, indent=4))
    actual_df = archives.read_archive(spark, tmp_path / "posts.json", "mixed")
    comment_fields = (
        f"comments[0].{name}" for name in ("comment_id", "author", "likes")
    )
    assert values(
        actual_df, "record_no", "dataset", "metrics.views", *comment_fields
    ) == [
        (1, "mixed", 12, None, "a", 1),
        (2, "mixed", None, "r", "b", 2),
    ]


def test_windows_csv_preserves_line_breaks_and_reads_invalid_counts_as_null(
    spark, tmp_path
):
    with open(
        tmp_path / "videos [1].csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        rows = [
            ["z", "", "x\r\ny", "a\nb\r", "", "", "1.5", "x", "3"],
            ["a", *[""] * 6, "-2", ""],
        ]
        csv.writer(file).writerows([list(VIDEO_ROW), rows[0], [], rows[1]])
    actual_df = files.read_csv_table(spark, tmp_path, VIDEO_ROW)
    columns = ("video_id", "title", "description", "views", "likes", "comments_count")
    assert values(actual_df, *columns) == [
        ("a", None, None, None, -2, None),
        ("z", "x\r\ny", "a\nb\r", None, None, 3),
    ]


CELLS = st.tuples(st.text('aé ,;"\r\n\\#', max_size=4), st.booleans())
RECORDS = st.tuples(st.lists(CELLS, max_size=4), st.sampled_from(["\n", "\r\n"]))


@pytest.mark.parametrize(
    "dialect", [formats.COMMA, formats.SEMICOLON_BOM, formats.REGISTRY_CSV]
)
@given(
    st.lists(
        st.tuples(st.lists(RECORDS, max_size=12), st.booleans()),
        min_size=40,
        max_size=40,
    )
)
@example(
    [
        (
            [
                ([("1", False), ("x", False)], "\r\n"),
                ([("3\n", True), ("z", False)], "\n"),
            ],
            False,
        )
    ]
)
@example(
    [([([("1", False), ("x\r", True)], end) for end in ("\r\n", "\n", "\r\n")], True)]
)
def test_csv_reader_matches_stdlib_on_mixed_line_endings(
    spark, tmp_path_factory, dialect, contents
):
    def format_cell(value: str, quoted: bool) -> str:
        needs_quotes = quoted or set(value) & set('"\r\n' + dialect.separator)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    csv_dir, expected = tmp_path_factory.mktemp("csv"), []
    for file_index, (records, has_trailing_newline) in enumerate(contents):
        text = "".join(
            dialect.separator.join(starmap(format_cell, cells)) + end
            for cells, end in records
        )
        text = text if has_trailing_newline else text.rstrip("\r\n")
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=dialect.separator)
        expected += (
            tuple(value or None for value in [*row, ""][:2]) for row in reader if row
        )
        header = "\ufeff" * dialect.bom + f"a{dialect.separator}b\r\n" * dialect.header
        (csv_dir / f"{file_index}.csv").write_bytes(
            (header + text).encode(dialect.encoding)
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(HadoopFileSystem, "read_bytes")
        actual_df = files.read_csv_table(
            spark, csv_dir, {"a": "string", "b": "string"}, dialect
        )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    assert Counter(values(actual_df, "b")) == Counter(
        last_value for _, last_value in expected
    )
    assert actual_df.count() == len(expected)


def test_registry_supports_mixed_line_endings_without_trailing_newline(spark, tmp_path):
    towns = ["SÉ\r\n", "B\n", '"C\r"\r\n', "\r\n", '"D\nD"']
    (tmp_path / "mixed.txt").write_bytes(
        "".join(";" * 16 + town for town in towns).encode("latin-1")
    )
    actual = values(files.read_postal_registry(spark, tmp_path), "cpalf")
    assert actual == [None, "B", "C\r", "D\nD", "SÉ"]


def test_registry_supports_different_line_endings_per_file(spark, tmp_path):
    towns = [
        "AAA\r\n",
        "BBB\n",
        '"C\r\nC"\r\n',
        '"D\r"\n',
        "EEE\r\n" + ";" * 16 + "FFF",
    ]
    for file_index, town in enumerate(towns):
        (tmp_path / f"{file_index}.txt").write_bytes((";" * 16 + town).encode())
    actual = values(files.read_postal_registry(spark, tmp_path), "cpalf")
    assert actual == ["AAA", "BBB", "C\r\nC", "D\r", "EEE", "FFF"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_registry_is_read_as_latin_1_text(spark, tmp_path, line_end):
    fields = [
        "01",
        "",
        "0003",
        " São João\xa0",
        '"a;""b"""',
        "nan",
        *[""] * 8,
        "0100",
        "007",
        "SÉ",
    ]
    (tmp_path / "registry.txt").write_bytes(
        (";".join(fields) + line_end).encode("latin-1") * 2
    )
    expected = (
        "01",
        None,
        "0003",
        " São João\xa0",
        'a;"b"',
        "nan",
        *[None] * 8,
        *fields[-3:],
    )
    actual_df = files.read_postal_registry(spark, tmp_path / "registry.txt")
    assert values(actual_df, *REGISTRY_ROW) == [expected] * 2


@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n"])
def test_registry_preserves_line_break_in_first_record(spark, tmp_path, line_break):
    df = table(
        spark, REGISTRY_ROW, [{"dd": f"a{line_break}b"}, {}, {"cpalf": "x"}]
    ).coalesce(1)
    formats.REGISTRY_CSV.writer(df).save(str(tmp_path / "registry"))
    assert collect_row_counts(
        files.read_postal_registry(spark, tmp_path / "registry")
    ) == collect_row_counts(df)
