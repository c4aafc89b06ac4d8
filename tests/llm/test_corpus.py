import time
from pathlib import Path

from tests.support import values
from townwire.llm.corpus import stage_and_clean_shuffle
from townwire.session import stage


def list_shuffle_files(spark) -> set[Path]:
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in manager.localDirsString()
        for file in Path(root).glob("*/shuffle*")
    }


def test_stage_and_clean_shuffle_keeps_rows_and_removes_shuffle_files(spark):
    counts = spark.range(1000).selectExpr("id % 2 AS parity").groupBy("parity").count()
    files_before = list_shuffle_files(spark)
    staged = stage_and_clean_shuffle(counts)
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files(spark) <= files_before
    assert values(staged, "parity", "count") == [(0, 500), (1, 500)]
    stage(counts)
    assert list_shuffle_files(spark) - files_before
