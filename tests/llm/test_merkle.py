"""Test the manifest against a reference Merkle tree. All documents, even tampered ones, are synthetic."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, given, edge_case_rows, get_physical_plan
from tests.support import data_dir, describe_row_diff, collect_row_counts, table, values
from townwire.llm import merkle, queries
from townwire.llm.queries_sql import MANIFEST_PROOFS


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    fields = (doc.get(name) for name in merkle.FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof as (left, right) siblings per level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> level
            proof.append(
                (nodes[index & ~1 : index], nodes[index + 1 : (index | 1) + 1])
            )
        nodes, level = [
            digest(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(docs: list[dict]) -> list[tuple]:
    """Return a (document, leaf, subroot, root, proof) tuple for each document."""
    by_lang = defaultdict(list)
    for doc in sorted(
        docs, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_of(row))
    ):
        by_lang[doc["lang"]].append(doc)
    groups = [
        by_lang[lang]
        for lang in sorted(by_lang, key=lambda lang: (lang is not None, lang))
    ]
    subtrees = [tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees])
    return [
        (doc, leaf_of(doc), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]


def concat_siblings(proof: list) -> str:
    return "".join(sibling for left, right in proof for sibling in left + right)


def test_query_matches_reference_tree(spark):
    expected = Counter()
    for doc, leaf, subroot, root, proof in reference_manifest(given()):
        is_tampered = zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 0
        computed_root = leaf_of(doc | {"n_chars": doc["n_chars"] + is_tampered})
        for left, right in proof:
            computed_root = digest(*left, computed_root, *right)
        proof_digest = digest(concat_siblings(proof))
        expected[
            doc["doc_id"],
            leaf,
            subroot,
            root,
            proof_digest,
            computed_root,
            not is_tampered,
        ] += 1
    result_df = queries.manifest_proofs(spark, data_dir())
    assert Counter(map(tuple, result_df.collect())) == expected
    assert not {"Python", "Window", "SinglePartition"} & set(
        get_physical_plan(result_df).split()
    )


LANGS = [None, "", "en", "\U0001f600", "Ａ", "en", "en"]
CORPORA = {
    "odd": [(*row, LANGS[n % 7]) for n, row in enumerate(edge_case_rows() * 2)],
    "lone leaf": [(1, None, None)],
    "one full group": [(n, "a", "en") for n in range(16)],
    "groups of all sizes": [
        (-n, "a", str(size)) for size in (*range(10), 70) for n in range(size)
    ],
}


@pytest.mark.parametrize("name", CORPORA)
def test_proofs_match_reference_across_tree_shapes(spark, name):
    manifest = merkle.build_manifest(documents(spark, CORPORA[name]), levels_per_pass=3)
    expected = reference_manifest(
        [dict(zip(("doc_id", "text", "lang"), row)) for row in CORPORA[name]]
    )
    root_col = merkle.fold_proof(F.col("leaf"), F.col("path"), F.col("siblings"))
    actual_df = manifest.entries.select(
        "doc_id", "leaf", "subroot", root_col, F.lower(F.hex("siblings"))
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (doc["doc_id"], *digests, concat_siblings(proof))
        for doc, *digests, proof in expected
    )
    assert manifest.root == expected[0][3]


def test_query_matches_duckdb_sql(spark, tmp_path):
    char_counts = [None, 0, 2**63 - 1]
    edge_case_docs = [
        dict(doc_id=doc_id, text=text, lang=LANGS[n % 7], n_chars=char_counts[n % 3])
        for n, (doc_id, text) in enumerate(
            edge_case_rows() * 2 + [(-n, "é") for n in range(60)]
        )
    ]
    pq.write_table(
        pa.Table.from_pylist(given() + edge_case_docs), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet'")
        expected = collect_row_counts(pa.table(conn.sql(MANIFEST_PROOFS)))
    assert (
        describe_row_diff(
            collect_row_counts(queries.manifest_proofs(spark, tmp_path)), expected
        )
        == ""
    )


def test_modified_and_added_rows_fail_verification_despite_forged_entries(spark):
    rows = [(n, f"text {n}", "en") for n in range(5)]
    manifest = merkle.build_manifest(documents(spark, rows))
    modified_row = (1, "text l", "en")
    forged_leaf = leaf_of(dict(zip(("doc_id", "text", "lang"), modified_row)))
    forged_df = manifest.entries.withColumn(
        "leaf", F.expr(f"if(doc_id = 1, '{forged_leaf}', leaf)")
    )
    docs_df = documents(
        spark, [rows[0], rows[0], modified_row, (2, None, "en"), (9, "new", "en")]
    )
    result_df = merkle.verify_documents(
        docs_df, merkle.Manifest(manifest.root, forged_df)
    )
    assert values(result_df, "doc_id", "verified") == list(
        zip([0, 0, 1, 2, 9], [1, 1, 0, 0, 0])
    )


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> merkle.Manifest:
    manifest_dir = tmp_path_factory.mktemp("manifest")
    merkle.build_manifest(documents(spark, CORPORA["odd"])).write(manifest_dir)
    return merkle.read_manifest(spark, manifest_dir)


def test_read_manifest_validates_against_published_root(spark, saved, mounted):
    saved.write(mounted)
    reloaded = merkle.read_manifest(spark, mounted, saved.root)
    assert collect_row_counts(reloaded.entries) == collect_row_counts(saved.entries)
    assert merkle.is_complete(reloaded)
    with pytest.raises(ValueError):
        merkle.read_manifest(spark, mounted, digest("another"))


def test_is_complete_detects_missing_duplicate_and_forged_entries(saved):
    others_df = saved.entries.filter("NOT doc_id <=> 4")
    entry_df = saved.entries.filter("doc_id = 4")
    forged_df = entry_df.withColumn("leaf", F.sha2("leaf", 256))
    for invalid_df in (
        others_df,
        saved.entries.union(entry_df),
        others_df.union(forged_df),
        others_df.limit(0),
    ):
        assert not merkle.is_complete(merkle.Manifest(saved.root, invalid_df))
    assert merkle.is_complete(merkle.Manifest(None, others_df.limit(0)))


def test_is_complete_rejects_internal_node_masking_missing_leaves(spark):
    a, b, c, d = map(digest, "abcd")
    left, right = digest(a, b), digest(c, d)
    proofs = [(a, "rr", b + right), (b, "lr", a + right), (left, "r", right)]
    entries_df = table(spark, "leaf string, path string, siblings string", proofs)
    entries_df = entries_df.withColumn("siblings", F.unhex("siblings"))
    assert not merkle.is_complete(merkle.Manifest(digest(left, right), entries_df))


def test_changes_since_reports_added_removed_and_changed_documents(spark, saved):
    rows = CORPORA["odd"]
    edited_rows = [
        (4, "Two", lang) if doc_id == 4 else (doc_id, text, lang)
        for doc_id, text, lang in rows
    ]
    current_rows = [row for row in edited_rows[1:] if row[0] is not None] + [
        rows[1],
        (99, None, None),
    ]
    assert values(
        merkle.changes_since(documents(spark, current_rows), saved), "doc_id", "change"
    ) == [
        (None, "removed"),
        (1, "removed"),
        (2, "added"),
        (4, "changed"),
        (99, "added"),
    ]
    assert merkle.changes_since(documents(spark, rows), saved).isEmpty()
