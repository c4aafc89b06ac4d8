"""JSON and CSV readers and writers for archives, exports and registries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.schemas import REGISTRY_ROW, Schema, empty_table, to_struct_ddl
from townwire.session import configure
from townwire.sources.formats import COMMA, JSON_LINES, REGISTRY_CSV, Csv, Format
from townwire.sources.store import (
    DEFAULT_TABLE,
    Store,
    resolve_current_paths,
    infer_table,
)

# Map the required headers of the published postcode list to column names.
POSTCODE_LIST_HEADERS = {
    "Concelho": "municipality",
    "CodigoPostal": "postcode",
    "Freguesia Final (Pós RATF)": "parish",
}


def read_location(
    spark: SparkSession, location: str, schema: Schema, file_format: Format
) -> DataFrame:
    """Read a location (see ``resolve_current_paths``), or return an empty DataFrame if missing."""
    paths = resolve_current_paths(spark, location)
    return (
        file_format.read(spark, paths, schema) if paths else empty_table(spark, schema)
    )


def read_csv_table(
    spark: SparkSession, location: str, schema: Schema, dialect: Csv = COMMA
) -> DataFrame:
    """Read CSV files with ``schema``, allowing quoted line breaks and a byte-order mark."""
    return read_location(spark, location, schema, dialect)


def read_json_snapshot(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read JSON Lines files with ``schema``."""
    return read_location(spark, location, schema, JSON_LINES)


def read_first_available(
    spark: SparkSession, candidates: Mapping[str, tuple[str, Format]], schema: Schema
) -> DataFrame:
    """Read the first candidate that exists, or return an empty DataFrame if none does.

    ``candidates`` maps a label to a location and its format; ``loaded_from`` holds the label.
    """
    for label, (location, file_format) in candidates.items():
        if paths := resolve_current_paths(spark, location):
            return file_format.read(spark, paths, schema).withColumn(
                "loaded_from", F.lit(label)
            )
    return empty_table(spark, {**schema, "loaded_from": "string"})


def read_whole_text_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per ``file``, with its ``text`` as valid UTF-8 without a byte-order mark."""
    if not (paths := resolve_current_paths(spark, location)):
        return empty_table(spark, {"file": "string", "text": "string"})
    text_sql = r"regexp_replace(make_valid_utf8(value), '^\\uFEFF', '') AS text"
    contents_df = configure(spark).read.text(paths, wholetext=True)
    return contents_df.selectExpr("_metadata.file_path AS file", text_sql)


def read_json_archive(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read files that each contain a JSON array, returning one row per element.

    Missing locations and non-array files yield no rows, and invalid UTF-8 is replaced. ``file`` and
    ``element_no`` give each element's source file and index. Non-object elements have ``is_record``
    set to false, their text in ``stray_value`` and null record fields.

    JSON arrays are not splittable, so each file is read by one task and must fit in its memory.
    The jobs themselves write JSON Lines, which has no such limit.
    """
    explode_sql = (
        "posexplode_outer(from_json(text, 'array<variant>')) AS (element_no, element)"
    )
    return (
        read_whole_text_files(spark, location)
        .selectExpr("file", explode_sql)
        .filter("element_no IS NOT NULL")
        .selectExpr(
            "*", f"try_variant_get(element, '$', '{to_struct_ddl(schema)}') AS record"
        )
        .selectExpr(
            "file",
            "element_no",
            "record IS NOT NULL AS is_record",
            "if(record IS NULL, try_variant_get(element, '$', 'string'), NULL) AS stray_value",
            "record.*",
        )
    )


def read_postal_registry(spark: SparkSession, location: str) -> DataFrame:
    """Read the national postcode file (17 string fields, semicolon-delimited, Latin-1, no header)."""
    return REGISTRY_CSV.read(spark, [str(location)], REGISTRY_ROW)


def read_postcode_list(spark: SparkSession, location: str) -> DataFrame:
    """Read ``municipality``, ``postcode`` and ``parish`` from a UTF-8 CSV file with a header.

    The header may use these names or those of the published list. Other columns are ignored.
    """
    postcodes_df = COMMA.read_text(spark, [str(location)]).withColumnsRenamed(
        POSTCODE_LIST_HEADERS
    )
    # Spreadsheet tools export integer columns with missing values as floats, e.g. 1000001.0.
    postcode = F.regexp_replace("postcode", r"\.0*\z", "").try_cast("bigint")
    return postcodes_df.select("municipality", postcode.alias("postcode"), "parish")


def write_json_snapshot(df: DataFrame, location: str) -> bool:
    """Overwrite a snapshot with nested JSON records unless ``df`` is empty. Return True if written."""
    if df.isEmpty():
        return False
    Store(df.sparkSession, location).commit(
        infer_table(df, DEFAULT_TABLE, JSON_LINES).replace(df)
    )
    return True


def write_csv_snapshot(df: DataFrame, location: str, dialect: Csv = COMMA) -> None:
    """Overwrite a CSV export, serializing nested values as JSON strings."""
    Store(df.sparkSession, location).commit(
        infer_table(df, DEFAULT_TABLE, dialect).replace(df)
    )


def append_csv(
    df: DataFrame, location: str, columns: Sequence[str], dialect: Csv = COMMA
) -> None:
    """Append rows to a CSV table as new files, using the given column order."""
    df = df.select(*columns)
    store = Store(df.sparkSession, location)
    table = infer_table(df, DEFAULT_TABLE, dialect)
    if not (store.has(table) and df.isEmpty()):
        store.commit(table.append(df))
