"""Queries that run each operator over a full corpus with its production settings.

Every query takes a session and the directory containing the corpus tables (see ``TABLES``).
Large outputs, such as texts or token ids, are reported as checksums.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.llm import merkle, secret_scan
from townwire.llm.corpus import materialize_lookup, held_out, read_corpus_table
from townwire.llm.decontamination import find_leaks, leaks_per_document
from townwire.llm.importance import resample
from townwire.llm.jaccard_join import jaccard_join
from townwire.llm.language_model import score_documents, train_language_model
from townwire.llm.packing import Packing, pack_documents
from townwire.llm.quality_rules import fit_bands, evaluate_quality
from townwire.llm.sharding import shuffle_into_shards
from townwire.llm.token_files import read_token_files, write_token_files
from townwire.llm.toxicity import fit_toxicity, score_toxicity
from townwire.llm.vector_codes import compress_vectors
from townwire.llm.warc import write_warc
from townwire.operators.joins import skew_join
from townwire.session import stage, work_folder

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2
SHARDS = 8
# One in this many documents is verified against the manifest with a tampered ``n_chars``.
TAMPERING_FOLDS = 7


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_spans(spans: Column, name: str) -> Column:
    """Format spans as comma-separated ``name:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets by kind, with counts of live secrets and common examples."""

    def count_spans(field: str, value: str) -> Column:
        matching = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching).cast("bigint").alias(f"n_{value}")

    docs = _read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: secret_scan.is_base(span["kind"]))
    return secret_scan.secrets_per_document(
        docs, secret_scan.find_secrets(docs)
    ).select(
        "doc_id",
        *(count_spans("kind", pattern.kind) for pattern in secret_scan.BASE_PATTERNS),
        F.sha2(_format_spans(base_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
        F.array_join("spans.verdict", ",").alias("verdicts"),
        F.array_max("spans.n_repositories").alias("max_repositories"),
        F.array_max("spans.n_owners").alias("max_owners"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with spans as ``item_id:start:end``."""
    docs = _read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return leaks_per_document(docs, leaks).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_leaks"),
        _format_spans(F.col("leaks"), "item_id").alias("spans"),
    )


def piece_report(packing: Packing) -> DataFrame:
    """Report each piece's source and packed position, with a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.placed("doc_id", "start", "length", checksum, "doc_tokens")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    return piece_report(
        pack_documents(_read_documents(spark, data_dir), PACKING_END_ID)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity model's training labels, holding out one fifth for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(TOXICITY_FOLDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document positions in eight shuffled shards whose row counts differ by at most one."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    return shuffle_into_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a bigram model trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(LANGUAGE_MODEL_FOLDS)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether it is sampled.

    The target set is the documents labelled high quality. The sampling fraction equals their
    proportion of all labelled documents.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    high_quality_ids = materialize_lookup(labels.filter("quality = 1").select("doc_id"))
    fraction = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()[0]
    sample = resample(
        docs,
        docs.join(high_quality_ids, "doc_id", "left_semi"),
        round(fraction * docs.count()),
    )
    return sample.select(
        "doc_id", "kept", "log_weight", "n_features", "sample_key", "draw"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by word trigram Jaccard similarity >= 0.9."""
    return jaccard_join(
        _read_documents(spark, data_dir), width=3, threshold=0.9
    ).components()


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids, then read the files back and report each document."""
    output_dir = work_folder(spark, "token-files")
    write_token_files(_read_documents(spark, data_dir), output_dir, TOKEN_FILE_END_ID)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, compression ratios and quality verdict.

    The compression bands are fitted on all documents labelled high quality.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    high_quality_ids = materialize_lookup(labels.filter("quality = 1").select("doc_id"))
    return evaluate_quality(
        docs, fit_bands(docs.join(high_quality_ids, "doc_id", "left_semi"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read the archives back and report each page."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"), work_folder(spark, "warc")
    )
    return archives.pages().selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "original_id AS refers_to",
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus Merkle tree and verify each document's inclusion proof against the root.

    To demonstrate tamper detection, some proofs start from a leaf with ``n_chars`` increased by 1.
    """
    n_chars = F.col("n_chars").cast("decimal(20)") + held_out(TAMPERING_FOLDS).cast(
        "int"
    )
    candidate_leaf = merkle.leaf_digest(
        *(n_chars if field == "n_chars" else field for field in merkle.FIELDS)
    )
    manifest = merkle.build_manifest(
        _read_documents(spark, data_dir), note=candidate_leaf
    )
    return manifest.entries.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
        merkle.fold_proof(F.col("note"), F.col("path"), F.col("siblings")).alias(
            "folded_root"
        ),
    ).withColumn("verified", F.expr("folded_root = root"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's four-byte code and squared error, plus its label's total error."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    compressed = compress_vectors(vectors, keep=("vec_id", "label"))
    codes = stage(compressed.codes)
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel()))
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return skew_join(codes, label_errors, "label", nulls_match=True).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )
