import uuid

import hypothesis
import pyarrow.parquet as pq
import pytest

from tests.support import (
    data_dir,
    local_session,
    table,
    values,
    write_dirty_tables,
    write_empty_tables,
)
from townwire.schemas import INPUT_TABLES

hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the original, deliberately corrupted and empty input tables."""
    return {
        "given": data_dir(),
        "damaged": write_dirty_tables(
            data_dir("sf0.001"), tmp_path_factory.mktemp("damaged")
        ),
        "empty": write_empty_tables(
            data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop's mount table can resolve."""
    mount_id = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.m{mount_id}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.parent.as_uri())
    return f"viewfs://m{mount_id}/data/{tmp_path.name}"


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns sorted tuples. Unspecified input tables are empty."""

    def run_query(query, *columns: str, **tables: list) -> list:
        for name, schema in INPUT_TABLES.items():
            input_df = table(spark, schema, tables.get(name, []))
            pq.write_table(input_df.toArrow(), tmp_path / f"{name}.parquet")
        result = query(spark, str(tmp_path))
        return values(result, *columns or result.columns)

    return run_query
