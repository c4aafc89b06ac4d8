"""Session configuration, shared scratch storage, and helpers for running Spark actions."""

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from townwire.sources.paths import ScratchFolder

T = TypeVar("T")

SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects with duplicate keys are still valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default launches one listing task per folder, however small, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Delete shuffle files when an action ends instead of waiting for garbage collection. Intended for
# jobs that pass results between actions only through checkpoints and tables.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Staging folder for the current step of ``run_in_steps``.
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def configure(spark: SparkSession, settings: dict[str, str] = SETTINGS) -> SparkSession:
    """Apply the settings that the jobs rely on without overriding user-set values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[SparkSession]:
    """Apply ``configure`` for the duration of a ``with`` block."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        yield configure(spark, settings)
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. Master, memory and folders come from ``spark-submit``."""
    defaults = {
        "spark.app.name": "townwire",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression slows plan building severalfold.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single ingest generates more classes than fit in the default 100-entry codegen cache.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return configure(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_folder(spark: SparkSession) -> str:
    """Return the application's folder under ``spark.checkpoint.dir``, shared by all executors.

    If none is configured, only local mode falls back to a temporary folder, deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="townwire-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_step_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and give Spark accurate size statistics.

    Use this instead of ``checkpoint`` in loops. A checkpoint inherits its plan's size estimate and
    every join multiplies estimates, so they can grow to millions of digits and stall the planner.
    """
    staging_path = work_folder(rows.sparkSession, "stage")
    rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def run_in_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps sequentially, staging each result as the input to the next step.

    Once a result is written, the previous result and the step's intermediate data are deleted, so
    the shared folder holds at most two results regardless of the number of steps.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        output_folder = ScratchFolder(spark, shared_folder(spark))
        with closing(ScratchFolder(spark, shared_folder(spark))) as temp_folder:
            rows = _run_step_in_folder(
                output_folder, stage, _run_step_in_folder(temp_folder, step, rows)
            )
        if previous_folder:
            previous_folder.close()
        previous_folder = output_folder
    return rows


def _run_step_in_folder(
    folder: ScratchFolder, step: Callable, rows: DataFrame
) -> DataFrame:
    token = _step_folder.set(folder.path)
    try:
        return step(rows)
    finally:
        _step_folder.reset(token)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
