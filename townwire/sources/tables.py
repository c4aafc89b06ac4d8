"""Readers for the input tables, stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession

from townwire.schemas import INPUT_TABLES, to_ddl, empty_table
from townwire.session import configure
from townwire.sources.paths import HadoopFileSystem
from townwire.sources.store import Store


def _resolve_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    path = f"{data_dir}/{name}.parquet"
    return (
        [path]
        if HadoopFileSystem(spark, path).exists(path)
        else Store(spark, data_dir).paths(name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema.

    Uses ``<data_dir>/<name>.parquet`` (file or folder), or else the table committed by an import.
    """
    reader = configure(spark).read.schema(to_ddl(INPUT_TABLES[name]))
    return reader.parquet(
        *_resolve_table_paths(spark, data_dir, name) or [f"{data_dir}/{name}.parquet"]
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if _resolve_table_paths(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return empty_table(spark, INPUT_TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
