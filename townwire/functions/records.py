"""Column expressions for building and reading the nested fields of an archive record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from townwire.functions.text import ColumnOrName, as_column, null_to_empty
from townwire.schemas import COMMENT, METRICS, Schema

# Comment format, comment separator and null placeholder used by the flat export.
COMMENT_FORMAT = "[@%s: %s (Likes: %s)]"
COMMENT_SEPARATOR = " | "
MISSING_VALUE = "None"


def _build_struct(schema: Schema, values: Mapping[str, ColumnOrName]) -> Column:
    if unknown_fields := values.keys() - schema.keys():
        raise ValueError(f"Unknown fields: {sorted(unknown_fields)}")
    return F.struct(
        *(
            (
                as_column(values[name]).alias(name)
                if name in values
                else F.expr(f"CAST(NULL AS {data_type}) AS {name}")
            )
            for name, data_type in schema.items()
        )
    )


def build_metrics_struct(**counts: ColumnOrName) -> Column:
    """Build a record's ``metrics`` struct. Counts the platform does not provide are null."""
    return _build_struct(METRICS, counts)


def build_comment_struct(**fields: ColumnOrName) -> Column:
    """Build one element of a record's ``comments`` array. Fields not provided are null."""
    return _build_struct(COMMENT, fields)


def field_defaults(defaults: Mapping[str, object]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that fills nulls with the given defaults."""
    return {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}


def list_length(values: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def as_json(value: ColumnOrName) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def render_comment(comment: Column) -> Column:
    """Format a comment struct as a string for a spreadsheet cell."""
    values = (comment[name].cast("string") for name in ("author", "text", "likes"))
    return F.format_string(
        COMMENT_FORMAT, *(F.coalesce(value, F.lit(MISSING_VALUE)) for value in values)
    )


def render_comments(comments: ColumnOrName) -> Column:
    """Format and join comments for a spreadsheet cell, or return ``''`` if there are none."""
    return null_to_empty(
        F.array_join(F.transform(comments, render_comment), COMMENT_SEPARATOR)
    )
