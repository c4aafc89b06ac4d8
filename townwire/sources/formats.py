"""File formats, each configured so that values round-trip through a write and a read."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from townwire.functions.delimited import csv_cells
from townwire.operators.joins import add_optimizer_barrier
from townwire.schemas import Schema, to_ddl

BYTE_ORDER_MARK = "\ufeff"
# Multiline CSV files are not splittable across tasks, so cap their size.
CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Parquet:
    """Parquet format, used for state and intermediate tables."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        return spark.read.schema(to_ddl(schema)).parquet(*paths)


@dataclass(frozen=True)
class JsonLines:
    """One UTF-8 JSON record per line, with explicit nulls and unescaped non-ASCII characters."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("json").option("ignoreNullFields", False)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        return spark.read.schema(to_ddl(schema)).json(list(paths))


@dataclass(frozen=True)
class Csv:
    """A CSV dialect. Values are quoted where needed, with embedded quotes doubled.

    ``''`` reads back as null unless ``keep_empty`` is set, which writes it as ``""``. Nested values
    are serialized as JSON. Writes use LF line endings. Reads accept LF or CRLF per record, and the
    final line ending is optional. Set ``only_line_feeds`` for faster reads of LF-only files.
    """

    separator: str = ","
    header: bool = True
    bom: bool = False
    encoding: str = "UTF-8"
    keep_empty: bool = False
    only_line_feeds: bool = False

    @property
    def _options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "header": self.header,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if nested_columns := [name for name, dtype in df.dtypes if _is_nested(dtype)]:
            df = df.withColumns({name: F.to_json(name) for name in nested_columns})
        if self.bom:
            first_column = df.columns[0]
            df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        return df.write.format("csv").options(
            emptyValue='""' if self.keep_empty else "",
            maxRecordsPerFile=CSV_ROWS_PER_FILE,
            **self._options,
        )

    def read_text(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read all fields as strings, named positionally by ``columns`` or else by the header."""
        # With any other lineSep, Spark would also rewrite the line breaks inside values.
        reader = spark.read.options(multiLine=True, lineSep="\n", **self._options)
        # This option defaults to NUL, which would strip that character from quoted values.
        reader = reader.option("charToEscapeQuoteEscaping", '"')
        if self.keep_empty:
            # Stop quoted empty fields from being read as null. Unquoted ones are null regardless.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        if columns is None:
            columns = [
                name.removesuffix("\r") for name in reader.csv(list(paths)).columns
            ]
        if self.only_line_feeds:
            return reader.csv(list(paths), to_ddl(dict.fromkeys(columns, "string")))
        return self._with_any_line_ends(reader, paths, len(columns)).toDF(*columns)

    def _with_any_line_ends(
        self, reader: DataFrameReader, paths: Sequence[str], width: int
    ) -> DataFrame:
        """Read ``width`` fields, stripping the CR of a CRLF line ending from the last one.

        Only the raw record distinguishes that CR from a quoted one. Spark exposes it as a corrupt
        record when the field count is wrong, so the schema has an extra field, which the optimizer
        barrier protects from column pruning. If a record does have that field, the CR ends up there.
        """
        fields = [f"field_{index}" for index in range(width + 1)]
        schema = to_ddl(dict.fromkeys([*fields, "record"], "string"))
        df = reader.csv(list(paths), schema, columnNameOfCorruptRecord="record")
        record, cells = F.col("record"), F.col("cells")
        reparsed = F.when(
            record.contains("\r"), csv_cells(record, self.separator, self.keep_empty)
        )

        def get_field(index: int) -> Column:
            field = F.col(fields[index])
            return (
                F.when(cells.isNotNull(), F.get(cells, index))
                .when(field.endswith("\r") & record.isNotNull(), _drop_last_char(field))
                .otherwise(field)
            )

        non_empty = add_optimizer_barrier(df.withColumn("cells", reparsed)).filter(
            ~record.eqNullSafe("")
        )
        return non_empty.select(*map(get_field, range(width)))

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: Schema
    ) -> DataFrame:
        """Read columns by position and cast them to ``schema``. Failed casts yield null."""
        return self.read_text(spark, paths, list(schema)).selectExpr(
            *(
                (
                    f"from_json(`{name}`, '{dtype}') AS `{name}`"
                    if _is_nested(dtype)
                    else f"try_cast(`{name}` AS {dtype}) AS `{name}`"
                )
                for name, dtype in schema.items()
            )
        )


def _drop_last_char(text: Column) -> Column:
    """Remove the last character of a string, returning null if the result is empty."""
    return F.nullif(F.left(text, F.length(text) - 1), F.lit(""))


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array<", "map<", "struct<"))


Format = Parquet | JsonLines | Csv

PARQUET = Parquet()
JSON_LINES = JsonLines()
COMMA = Csv()
COMMA_BOM = Csv(bom=True)
SEMICOLON_BOM = Csv(";", bom=True)
COMMA_LOSSLESS = Csv(keep_empty=True, only_line_feeds=True)
REGISTRY_CSV = Csv(";", header=False, encoding="ISO-8859-1")
