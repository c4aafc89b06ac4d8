"""Column expressions for postal registry and postcode list fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName, null_to_empty, strip

# Both spellings of the merged-parish prefix used in the postcode list.
MERGED_PARISH_PREFIXES = ("União das freguesias de ", "União das Freguesias de ")
# Placeholder values the registry uses for a missing street name part.
MISSING_NAME_PARTS = ("", "nan")


def normalize_parish(name: ColumnOrName) -> Column:
    """Normalize a parish name to gazetteer format: uppercase, without the merged-parish prefix."""
    prefix_pattern = f"^(?:{'|'.join(MERGED_PARISH_PREFIXES)})"
    return F.upper(F.regexp_replace(strip(null_to_empty(name)), prefix_pattern, ""))


def street_name(*parts: ColumnOrName) -> Column:
    """Concatenate the trimmed, non-missing parts of a street name with single spaces."""
    cleaned_parts = (
        F.when(~part.isin(*MISSING_NAME_PARTS), part) for part in map(strip, parts)
    )
    return F.concat_ws(" ", *cleaned_parts)


def postal_key(area: ColumnOrName, extension: ColumnOrName) -> Column:
    """Combine a postcode's two parts into a numeric key, or return null unless both are digits.

    The extension is zero-padded to three digits, so ``1234`` and ``5`` give 1234005.
    """
    area, extension = strip(area), strip(extension)
    is_valid = F.concat(area, F.lit("-"), extension).rlike(r"^[0-9]+-[0-9]+\z")
    padded_extension = F.lpad(extension, F.greatest(F.length(extension), F.lit(3)), "0")
    return F.when(is_valid, F.concat(area, padded_extension).try_cast("bigint"))
