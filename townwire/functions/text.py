"""Unicode-aware text expressions. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace: the separator categories plus the control characters that separate text.
# Spark's ``trim`` and the ``\s`` class each cover only a subset.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"

# Matches a markup tag. The second alternative consumes the rest of the input when no '>' remains,
# which keeps matching linear for text with many '<' characters.
_TAG = r"<(?:[^>]++>|([^>]*+\z))"
# Matches anything except letters, underscores, basic punctuation, numbers and whitespace. Nesting
# the classes lets the most common characters short-circuit after one or two checks.
_SYMBOLS = rf"[^\p{{L}}[[ _.,!?][\p{{N}}{WHITE_SPACE_CLASS}]]]"
_PUBLISHER_SEPARATOR = " - "


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def _fold(text: ColumnOrName) -> Column:
    text = as_column(text)
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}", "")
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.lower(F.when(has_non_ascii, unaccented).otherwise(text))


def fold_name(text: ColumnOrName) -> Column:
    """Normalize text to NFD, remove non-spacing marks, lowercase and trim.

    Spark SQL has no normalization function, so this calls the ICU library bundled with Spark.
    Spark allows such calls in projections and filters, so select the result before joining on it.
    """
    return strip(_fold(text))


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Normalize text and split it into alphanumeric tokens. Null input returns null."""
    return F.regexp_extract_all(
        _fold(text), F.lit(rf"[\p{{L}}\p{{N}}]{{{min_length},}}"), 0
    )


def clean_text(text: ColumnOrName) -> Column:
    """Remove markup tags and symbols other than ``_.,!?``. Null input returns ``''``."""
    text = null_to_empty(text)
    without_tags = F.when(
        text.contains(">"), F.regexp_replace(text, _TAG, "$1")
    ).otherwise(text)
    return F.regexp_replace(without_tags, _SYMBOLS, "")


def publisher_from_title(title: ColumnOrName) -> Column:
    """Extract the publisher after the last `` - `` in a feed headline, or ``''`` if absent."""
    suffix = F.element_at(F.split(title, _PUBLISHER_SEPARATOR), -1)
    return F.when(
        as_column(title).contains(_PUBLISHER_SEPARATOR), strip(suffix)
    ).otherwise("")
