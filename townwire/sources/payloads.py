"""Strict parsing of response bodies: JSON objects and RSS documents.

Spark's parsers stop after the first value and ignore trailing content. Both formats are therefore
parsed inside a wrapper, which only closes properly around exactly one complete value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from townwire.functions.text import strip

_ENVELOPE_TYPE = (
    "struct<error variant, cursor string, after string, nextPageToken string,"
    " paging struct<next string>>"
)

_FEED_FIELDS = ("link", "title", "pubDate")
_FEED_ITEM = ", ".join(f"{name} array<string>" for name in _FEED_FIELDS)
_FEED_SCHEMA = (
    f"rss array<struct<channel array<struct<item array<struct<{_FEED_ITEM}>>>>>>"
)
_XML_IGNORABLE = r"\s++|<!--.*?-->|<\?(?!xml\s).*?\?>"
_XML_PROLOG = rf"(?s)^\ufeff?(?:<\?xml\s.*?\?>)?(?:{_XML_IGNORABLE}|<!DOCTYPE[^>]*>)*+(?=<rss[\s/>])"
_FEED_END = rf"(?s)<(?:/rss\s*|rss[^<>]*/)>(?:{_XML_IGNORABLE})*+\z"


def json_document(payload: str) -> str:
    """Build SQL that parses a payload once into a variant, for use by the functions below."""
    return f"""try_parse_json(concat('[', {payload}, ',"end"]'))"""


def json_value(document: str, path: str, dtype: str) -> str:
    """Build SQL for the value at a dotted path, or null if it cannot be cast to ``dtype``."""
    return f"try_variant_get({document}, '$[0].{path}', '{dtype}')"


def json_envelope(document: str) -> str:
    """Build SQL for a response's ``error`` and cursors. Null unless it is one well-formed object."""
    return f"""
        CASE WHEN try_variant_get({document}, '$[1]', 'string') = 'end'
              AND try_variant_get({document}, '$[2]', 'variant') IS NULL
             THEN try_variant_get({document}, '$[0]', '{_ENVELOPE_TYPE}') END"""


def has_next_page(envelope: str) -> str:
    """Build a SQL predicate that checks whether the envelope has a next-page cursor."""
    cursors = (
        f"{envelope}.{path}"
        for path in ("cursor", "after", "nextPageToken", "paging.next")
    )
    return f"concat_ws('', {', '.join(cursors)}) <> ''"


def feed_roots(payload: Column) -> Column:
    """Parse the ``rss`` elements of a payload. A well-formed feed has exactly one."""
    wrapped = F.concat(
        F.regexp_replace(payload, _XML_PROLOG, "<wrapper>"), F.lit("</wrapper>")
    )
    return F.when(payload.rlike(_FEED_END), F.from_xml(wrapped, _FEED_SCHEMA)["rss"])


def feed_items(roots: Column) -> Column:
    """Extract the items of a feed's channels, trimming fields and converting empty ones to null."""

    def normalize_item(item: Column) -> Column:
        return F.struct(
            *(
                F.nullif(strip(F.get(item[name], 0)), F.lit("")).alias(name)
                for name in _FEED_FIELDS
            )
        )

    return F.transform(
        F.flatten(F.array_compact(F.get(roots, 0)["channel"]["item"])), normalize_item
    )
