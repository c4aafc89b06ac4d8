"""Parse and format platform timestamps. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName, as_column, null_to_empty, strip

# Matches an ISO, feed-style or day-first date prefix, or a string that is entirely an epoch value.
_DATE_PATTERN = (
    r"(?U)^(?:\d{4}-\d{2}-\d{2}"
    r"|[A-Z][a-z]{2}, \d{1,2} [A-Z][a-z]{2} \d{4}"
    r"|\d{2}/\d{2}/\d{4}"
    r"|\d{10,13}\z)"
)

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}"
_ISO_DAY = rf"{_YEAR}-\d{{2}}-\d{{2}}"
_ISO_TIME = rf"{_ISO_DAY}[T ]{_TIME_OF_DAY}(?:\.\d{{1,6}})?"
_ISO_ZONED = rf"{_ISO_TIME}(?:Z|[+-]\d{{2}}:?\d{{2}})"
_FEED_DATE = rf"[A-Z][a-z]{{2}}, \d{{1,2}} [A-Z][a-z]{{2}} {_YEAR} {_TIME_OF_DAY} (?:GMT|[+-]\d{{4}})"
_DAY_FIRST = rf"\d{{2}}/\d{{2}}/{_YEAR}"

# Minimum and maximum epoch seconds for a four-digit year (0001 to 9999).
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def looks_like_date(text: ColumnOrName) -> Column:
    """Check whether the text starts with a date pattern. Format only: ``2025-13-45`` passes."""
    return null_to_empty(strip(text)).rlike(_DATE_PATTERN)


def parse_created_at(text: ColumnOrName) -> Column:
    """Parse a date string to a timestamp, or return null unless the whole string is a valid date.

    Accepts ISO dates with optional time and zone, feed dates, ``dd/MM/yyyy``, epoch seconds
    (10 digits) and epoch milliseconds (11 to 13). Zone defaults to UTC and time to midnight.
    """
    text = strip(text)

    def append_suffix(suffix: str) -> Column:
        return F.concat(text, F.lit(suffix))

    without_weekday = F.replace(F.substr(text, F.lit(6)), F.lit("GMT"), F.lit("Z"))
    parsers = {
        _ISO_ZONED: text.try_cast("timestamp"),
        _ISO_TIME: append_suffix("Z").try_cast("timestamp"),
        _FEED_DATE: F.try_to_timestamp(
            without_weekday, F.lit("d MMM yyyy HH:mm:ss XX")
        ),
        r"\d{11,13}": F.timestamp_millis(text.try_cast("bigint")),
        r"\d{10}": F.timestamp_seconds(text.try_cast("bigint")),
        _ISO_DAY: append_suffix("T00:00:00Z").try_cast("timestamp"),
        _DAY_FIRST: F.try_to_timestamp(append_suffix(" 00Z"), F.lit("dd/MM/yyyy HHX")),
    }
    return F.coalesce(
        *(F.when(text.rlike(rf"^{pattern}\z"), ts) for pattern, ts in parsers.items())
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def format_epoch(seconds: ColumnOrName) -> Column:
    """Format epoch seconds, rounded down, as UTC ``yyyy-MM-dd HH:mm:ss``; null if out of range."""
    seconds = as_column(seconds)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp = epoch + F.floor(seconds) * F.expr("INTERVAL 1 SECOND")
    return F.when(seconds.between(*_EPOCH_RANGE), timestamp.cast("string"))
