"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, so
extra columns pass through regardless of name. All columns are nullable, texts are never
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py data/ out/
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.llm.corpus import read_corpus_table
from townwire.llm.decontamination import drop_contaminated, find_leaks
from townwire.llm.jaccard_join import drop_near_duplicates
from townwire.llm.packing import pack_documents
from townwire.llm.queries import PACKING_END_ID, SHARDS, piece_report, training_labels
from townwire.llm.secret_scan import MASK, find_secrets, redact_secrets
from townwire.llm.sharding import shuffle_into_shards, write_shards
from townwire.llm.toxicity import drop_toxic, fit_toxicity
from townwire.session import build_session, run_in_steps, stage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled rows and drop toxic rows. Keep all if there are no labels.

    Predictions depend only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Identical rows are deduplicated. Texts with no words and distinct texts sharing an id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows containing a benchmark passage, including duplicates. Empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live secrets and update ``n_chars``, preserving all rows and null values.

    Requires the ``source`` column, which identifies each row's owner, and ``n_chars``.
    """
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs, find_secrets(docs)).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. An empty text yields only the end token."""
    return piece_report(pack_documents(docs, PACKING_END_ID))


STAGES: list[Stage] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def _apply(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    steps = [partial(step, spark, sf_dir=sf_dir) for _, step in stages]
    return run_in_steps(read_corpus_table(spark, sf_dir, "documents"), steps)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    return _apply(STAGES, spark, sf_dir)


def write_training_shards(
    spark: SparkSession, sf_dir: str, output: str, shards: int
) -> None:
    """Run the stages, and write the sequences themselves to a new folder as shuffled shards."""
    sequences = pack_documents(
        _apply(STAGES[:-1], spark, sf_dir), PACKING_END_ID
    ).sequences()
    write_shards(
        shuffle_into_shards(stage(sequences), shards, key="sequence_id"), output
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write_training_shards.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument("--shards", type=int, default=SHARDS)
    arguments = parser.parse_args()
    write_training_shards(
        build_session(), arguments.data, arguments.output, arguments.shards
    )
