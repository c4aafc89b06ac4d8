"""Column expressions that parse and format CSV text, preserving every character of each value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+")?[^{separator}\n]*+'


def csv_records(text: Column, separator: str) -> Column:
    """Split a CSV file's contents into records, removing each LF or CRLF record terminator."""
    field_regex = _field_pattern(separator)
    records = F.regexp_extract_all(
        text, F.lit(rf"({field_regex}(?:{separator}{field_regex})*+)\n?")
    )
    return F.transform(records, lambda record: F.regexp_replace(record, r"\r\z", ""))


def csv_cells(record: Column, separator: str, keep_empty: bool = False) -> Column:
    """Parse a CSV record into values, preserving quoted content. Empty values become null.

    With ``keep_empty``, a quoted empty value is returned as ``''``.
    """
    null_values = [""] if keep_empty else ["", '""']

    def unquote(cell: Column) -> Column:
        content = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~cell.isin(null_values),
            F.when(cell.startswith('"'), content).otherwise(cell),
        )

    pattern = F.lit(f"({_field_pattern(separator)}){separator}")
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(separator)), pattern), unquote
    )


def format_csv_record(values: Iterable[Column], separator: str) -> Column:
    """Format a CSV record with no line terminator, quoting as needed and writing nulls as empty."""

    def format_cell(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(value.rlike(rf'["{separator}\r\n]'), quoted), value, F.lit("")
        )

    return F.concat_ws(
        separator, *(format_cell(value.cast("string")) for value in values)
    )
