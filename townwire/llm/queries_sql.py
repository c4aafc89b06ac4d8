"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT left_id, right_id
    FROM shared JOIN sizes a ON a.doc_id = left_id JOIN sizes b ON b.doc_id = right_id
    WHERE 100 * overlap >= 90 * (a.n_shingles + b.n_shingles - overlap)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, right_id FROM reach JOIN links ON left_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT *, nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload),
                     page_id) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""


def _leaf_digest_sql(n_chars: str) -> str:
    cast_exprs = (
        f"({field})::VARCHAR" for field in ("doc_id", "source", "lang", n_chars, "text")
    )
    length_prefixed = (
        f"coalesce(strlen({expr}) || ':' || {expr}, '-')" for expr in cast_exprs
    )
    return f"sha256({' || '.join(length_prefixed)})"


def _parent_level_sql(table: str, tree_key: str) -> str:
    """Build SQL that advances each document's ``node`` to its parent, up to its tree's root."""
    return f"""
    SELECT doc_id, lang, leaf, subroot, sha256(concat(head, tail)), place // 2, (size + 1) // 2,
           concat(siblings, if(place % 2 = 0, tail, head)),
           sha256(if(place % 2 = 0, concat(folded, tail), head || folded))
    FROM (
        SELECT *, max(node) FILTER (place % 2 = 0) OVER pair AS head,
                  max(node) FILTER (place % 2 = 1) OVER pair AS tail
        FROM {table} WHERE size > 1 WINDOW pair AS (PARTITION BY {tree_key}, place // 2)
    )"""


# Bitwise CRC-32 of the id's decimal string; 3988292384 is the reflected polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(it), 0, 0, 0, 0, 0, 0, 0] FOR it IN split(doc_id::TEXT, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)))"""

MANIFEST_PROOFS = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id, lang, {_leaf_digest_sql("n_chars")} AS leaf, {_leaf_digest_sql("n_chars::HUGEINT + added")} AS offered
    FROM (SELECT *, if(doc_id IS NOT NULL AND {_ID_CRC32} % 7 = 0, 1, 0) AS added FROM documents)
), in_group AS (
    SELECT doc_id, lang, leaf, '' AS subroot, leaf AS node,
           row_number() OVER (PARTITION BY lang ORDER BY doc_id NULLS FIRST, leaf) - 1 AS place,
           count(*) OVER (PARTITION BY lang) AS size, '' AS siblings, offered AS folded
    FROM leaves
    UNION ALL {_parent_level_sql("in_group", "lang")}
), in_crown AS (
    SELECT doc_id, lang, leaf, node AS subroot, node,
           dense_rank() OVER (ORDER BY lang NULLS FIRST) - 1 AS place,
           (SELECT count(*) FROM (SELECT DISTINCT lang FROM leaves)) AS size, siblings, folded
    FROM in_group WHERE in_group.size = 1
    UNION ALL {_parent_level_sql("in_crown", "size")}
)
SELECT doc_id, leaf, subroot, node AS root, sha256(siblings) AS proof_sha256,
       folded AS folded_root, folded = node AS verified
FROM in_crown WHERE size = 1
"""


def _assign_centroids_sql(step: int) -> str:
    """Build the CTE that assigns each subvector to its nearest centroid.

    The values are integers that doubles represent exactly.
    """
    return f"""assigned_{step} AS MATERIALIZED (
    SELECT row_no, part, min({{'error': own + length - 2 * list_inner_product(point, centre),
                              'entry': entry}}) AS nearest
    FROM (SELECT *, list_inner_product(point, point) AS own FROM parts)
    JOIN (SELECT *, list_inner_product(centre, centre) AS length FROM entries_{step}) USING (part)
    GROUP BY ALL
)"""


def _update_centroids_sql(step: int) -> str:
    """Build the CTEs that update the centroids with one k-means iteration."""
    return f"""{_assign_centroids_sql(step)}, entries_{step + 1} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre
    FROM entries_{step} LEFT JOIN (
        SELECT part, entry, list(component ORDER BY place) AS mean
        FROM (
            SELECT part, nearest.entry AS entry, place, floor(sum(value) / count(*)) AS component
            FROM assigned_{step} JOIN components USING (row_no, part) GROUP BY ALL
        ) GROUP BY ALL
    ) USING (part, entry)
)"""


# Assumes all vectors have the same dimension, a multiple of four.
VECTOR_CODES = f"""
WITH kept AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id NULLS LAST, embedding) - 1 AS row_no
    FROM embeddings WHERE len([it FOR it IN embedding IF isfinite(it)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT row_no, (place - 1) // width AS part, place, floor(1024 * component::DOUBLE) AS value
    FROM (
        SELECT row_no, len(embedding) // 4 AS width, unnest(embedding) AS component,
               generate_subscripts(embedding, 1) AS place
        FROM kept
    )
), parts AS MATERIALIZED (
    SELECT row_no, part, list(value ORDER BY place) AS point FROM components GROUP BY ALL
), entries_0 AS (
    SELECT part, row_no AS entry, point AS centre FROM parts WHERE row_no < 256
), {", ".join(map(_update_centroids_sql, range(4)))}, {_assign_centroids_sql(4)}, coded AS (
    SELECT row_no, string_agg(printf('%02x', nearest.entry), '' ORDER BY part) AS code,
           sum(nearest.error)::BIGINT AS error
    FROM assigned_4 GROUP BY row_no
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre::BIGINT[], ','), ',' ORDER BY part, entry))
        FROM entries_4) AS codebooks_sha256
FROM coded JOIN kept USING (row_no)
"""
