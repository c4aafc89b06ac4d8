"""Test text, date, address and record expressions against plain Python and known examples."""

import random
import re
import sys
from datetime import date, datetime

import pyarrow.compute as pc

from tests.support import evaluate_column_function, table
from townwire.functions import addresses, dates, records, text

EDGE_CASE_CHARACTERS = (
    "aZ9_ .,!?-<>/&çÃºß½ΣİЙ한街😀\t\n\r\x1c\x85\xa0\u0301\u0327\u2003\u200b\u3000\ufe0f"
)


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(12)))
        for _ in range(1500)
    ]


def check(spark, function, expected: dict, input_type: str = "string") -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, input_type),
            )
        )
        == expected
    )


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_strip_matches_python(spark):
    check(
        spark,
        text.strip,
        {None: None} | {value: value.strip() for value in generate_edge_case_texts()},
    )


def test_name_folding_and_tokenization_match_python(spark):
    def fold_name(name: str) -> str:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(name, "NFD"), r"\p{Mn}", ""
        )
        return unaccented.as_py().lower().strip()

    check(
        spark,
        text.fold_name,
        {None: None}
        | {value: fold_name(value) for value in generate_edge_case_texts()},
    )
    check(
        spark,
        text.words,
        {
            value: re.findall(r"[^\W_]+", fold_name(value))
            for value in generate_edge_case_texts()
        },
    )


def test_clean_text_examples(spark):
    expected = {
        "<b>Olá</b>, guarda-chuva!": "Olá, guardachuva!",
        "a &amp; b": "a amp b",
        "1<2 e 3>2": "12",
        "<>x<\ny> ½ <z": "x ½ z",
        None: "",
    }
    check(spark, text.clean_text, expected)


def test_clean_text_preserves_alphanumerics_whitespace_and_basic_punctuation(spark):
    def clean(raw: str) -> str:
        untagged = "".join(re.split("<[^>]+>", raw))
        return "".join(
            c for c in untagged if c.isalnum() or c.isspace() or c in "_.,!?"
        )

    check(
        spark,
        text.clean_text,
        {value: clean(value) for value in generate_edge_case_texts()},
    )


def test_clean_text_handles_many_unclosed_angle_brackets(spark):
    assert evaluate_column_function(
        spark, text.clean_text, [">" + "<" * 500_000 + "fim"]
    ) == ["fim"]


def test_publisher_is_last_title_segment(spark):
    expected = {
        "A - B - Jornal ": "Jornal",
        "A-B": "",
        "a - - b": "- b",
        "A – B": "",
        None: "",
    }
    check(spark, text.publisher_from_title, expected)


def test_looks_like_date_checks_only_prefix(spark):
    date_like = ["2025-99-99junk", " Mon, 6 Jan 2025", "06/01/2025", "1736150400000\n"]
    not_date_like = [
        "6/1/2025",
        "1736150400.0",
        "1" * 14,
        "x2025-01-06",
        "2025",
        " ",
        None,
    ]
    check(
        spark,
        dates.looks_like_date,
        {value: value in date_like for value in date_like + not_date_like},
    )


def test_supported_date_formats_parse_to_utc(spark):
    ten_am_utc = datetime(2025, 1, 6, 10)
    expected = {
        "2025-01-06": datetime(2025, 1, 6),
        "06/01/2025": datetime(2025, 1, 6),
        "2025-01-06 10:00:00": ten_am_utc,
        "\xa02025-01-06T10:00:00Z\n": ten_am_utc,
        "2025-01-06T11:30:00+01:30": ten_am_utc,
        "2025-01-06T07:00:00-0300": ten_am_utc,
        "2025-01-06T10:00:00.25": ten_am_utc.replace(microsecond=250_000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "Sun, 6 Jan 2025 10:00:00 GMT": ten_am_utc,
        "Mon, 06 Jan 2025 11:00:00 +0100": ten_am_utc,
        "Mon, 06 Jan 2025 10:00:00 -0000": ten_am_utc,
        "1736157600": ten_am_utc,
        "1736157600000": ten_am_utc,
        "86400000000": datetime(1972, 9, 27),
    }
    check(spark, dates.parse_created_at, expected)


def test_invalid_and_partial_dates_parse_to_null(spark):
    unparseable = [
        *(
            None,
            "",
            "2025",
            "ontem",
            "2025-01-06 (aprox.)",
            "2025-01-06T10:00",
            "2025-01-06Z",
        ),
        *("2025-13-45", "2025-02-29", "31/04/2025", "0000-01-01", "6/1/2025", "1" * 14),
        *("2025-01-06T24:00:00Z", "2025-01-06T10:00:60", "2025-01-06T10:00:00.1234567"),
        *("Mon, 30 Feb 2025 10:00:00 GMT", "Mon, 6 Fev 2025 10:00:00 GMT"),
        *("Mon, 6 Jan 2025 24:00:00 GMT", "Mon, 6 Jan 2025 10:00:00 EST"),
    ]
    check(spark, dates.parse_created_at, dict.fromkeys(unparseable))


def test_day_and_hour_truncation_uses_utc(spark):
    def parse_day(column):
        return dates.utc_day(dates.parse_created_at(column))

    def parse_hour(column):
        return dates.utc_hour(dates.parse_created_at(column))

    check(
        spark,
        parse_day,
        {"2025-01-06": date(2025, 1, 6), "1969-12-31 23:59:59.5": date(1969, 12, 31)},
    )
    check(spark, parse_hour, {"2025-01-06 10:10:00": datetime(2025, 1, 6, 10)})


def test_format_epoch_drops_fractional_seconds(spark):
    expected = {86400.9: "1970-01-02 00:00:00", -0.5: "1969-12-31 23:59:59"}
    expected |= {1e300: None, None: None}
    check(spark, dates.format_epoch, expected, "double")


def test_normalize_parish_strips_case_sensitive_prefix_once(spark):
    expected = {
        " União das Freguesias de Alto e Baixo ": "ALTO E BAIXO",
        "União das freguesias de União das freguesias de Sé": "UNIÃO DAS FREGUESIAS DE SÉ",
        "UNIÃO DAS FREGUESIAS DE SÉ": "UNIÃO DAS FREGUESIAS DE SÉ",
        None: "",
    }
    check(spark, addresses.normalize_parish, expected)


def test_street_name_skips_missing_parts_and_keeps_duplicates(spark):
    parts_df = table(
        spark, "a string, b string, c string, d string", [(" de ", None, "nan ", "de")]
    )
    assert parts_df.select(addresses.street_name(*"abcd")).first()[0] == "de de"


def test_postal_key_pads_without_truncating(spark):
    expected = {
        ("1234", "5"): 1234005,
        (" 12\xa0", "05 "): 12005,
        ("12345", "6789"): 123456789,
        ("12a4", "5"): None,
        ("+12", "5"): None,
        ("1 2", "5"): None,
        ("1234", ""): None,
        ("1234", None): None,
        ("9" * 17, "999"): None,
    }
    postal_codes_df = table(spark, "cp4 string, cp3 string", expected)
    rows = postal_codes_df.withColumn(
        "key", addresses.postal_key("cp4", "cp3")
    ).collect()
    assert {(row.cp4, row.cp3): row.key for row in rows} == expected


def test_comments_render_with_none_for_missing_values(spark):
    comment_arrays = [
        [{"author": "ana", "text": "oi | 100%"}, None, {"likes": 1234567}],
        [],
        None,
    ]
    input_type = "array<struct<author string, text string, likes bigint>>"
    assert evaluate_column_function(
        spark, records.render_comments, comment_arrays, input_type
    ) == [
        "[@ana: oi | 100% (Likes: None)] | [@None: None (Likes: None)]"
        " | [@None: None (Likes: 1234567)]",
        "",
        "",
    ]
