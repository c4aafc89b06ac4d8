"""Corpus table schemas and helpers shared by several operators."""

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.llm.tasks import SETTINGS
from townwire.operators.joins import broadcast_if_small
from townwire.session import configure, stage

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Prevents a race in which two threads override the config and each restores the other's value.
_SHUFFLE_CLEANUP_LOCK = Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (file or directory) with its predefined schema."""
    reader = configure(configure(spark), SETTINGS).read.schema(TABLES[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out from training. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key that uses a text hash to distinguish null or duplicate IDs."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small, to avoid shuffling text."""
    return broadcast_if_small(stage(df))


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame with ``stage`` and delete its shuffle files eagerly.

    The files would otherwise fill executor disks until a later garbage collection. Downstream
    steps read only the staged table, even after an executor is lost.
    """
    conf = df.sparkSession.conf
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return stage(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks of about ``block_bytes`` of text.

    Returns a DataFrame of ``doc_id``, ``text`` and ``block``, and the number of blocks. Assignments
    are stable across recomputation. If there are duplicate IDs (including multiple nulls), the rows
    are first staged with surrogate keys.
    """
    keyed_docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("ticket"))
    n_bytes, n_duplicates = keyed_docs.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*) * 8",
        "count(*) - count(DISTINCT ticket)",
    ).first()
    if n_duplicates:
        keyed_docs = stage(
            keyed_docs.withColumn("ticket", F.xxhash64(F.monotonically_increasing_id()))
        )
    n_blocks = n_bytes // block_bytes + 1
    return (
        keyed_docs.select("doc_id", "text", F.pmod("ticket", n_blocks).alias("block")),
        n_blocks,
    )


def split_by_id_uniqueness(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those with a unique ``doc_id`` and those with a null or duplicate one.

    The second result is ``None`` if there are no such rows. Only IDs are shuffled to find them.
    """
    ambiguous_id_counts = (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if ambiguous_id_counts.count() == 0:
        return docs, None
    ambiguous_ids = materialize_lookup(ambiguous_id_counts.select("doc_id"))
    condition = docs["doc_id"].eqNullSafe(ambiguous_ids["doc_id"])
    return docs.join(ambiguous_ids, condition, "left_anti"), docs.join(
        ambiguous_ids, condition, "left_semi"
    )
