"""Helpers for streaming from an input directory and starting checkpointed, resumable queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from townwire.schemas import Schema, to_ddl
from townwire.session import configure
from townwire.sources.store import Store, Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_SETTINGS = {
    # IDs are retained indefinitely, so state must be stored on disk and checkpointed incrementally.
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` recursively as a stream.

    For jobs that require complete runs, move each finished run into ``input_dir`` as a single
    folder and leave ``files_per_batch`` unset.
    """
    reader = (
        configure(spark)
        .readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def _start_query(
    df: DataFrame, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    if (
        df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    ):
        configure(df.sparkSession, STATE_SETTINGS)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/_progress")
        .trigger(**trigger)
        .start()
    )


def append_to_files(
    df: DataFrame, table: Table, output: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet folder ``<output>/<table>`` with exactly-once semantics."""
    writer = df.select(*table.schema).writeStream.format("parquet")
    return _start_query(
        df, writer.option("path", f"{output}/{table.name}"), output, interval
    )


def read_appended(spark: SparkSession, table: Table, output: str) -> DataFrame:
    """Read the rows of all batches committed by ``append_to_files``."""
    return table.format.read(spark, [f"{output}/{table.name}"], table.schema)


def commit_each_batch(
    df: DataFrame,
    process_batch: Callable[[Store, DataFrame], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, passing it the store at ``output``.

    Spark may replay the last batch after a restart. Check ``Store.is_replay`` to detect this.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(
            Store(batch.sparkSession, output, f"{query_id}/{batch_id}"), batch
        )

    return _start_query(
        df, df.writeStream.outputMode(mode).foreachBatch(on_batch), output, interval
    )
