"""Naive DuckDB reference implementations of some of the ``queries``."""

_COMPONENTS_CTE = """reach AS (
    SELECT id, id AS reached FROM nodes
    UNION SELECT reach.id, other FROM reach JOIN links ON links.id = reached
), linked AS (
    SELECT id, min(reached) AS component_id,
        (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), nodes AS (
    SELECT id, list_distinct(list_transform(
        range(greatest(len(w) - 2, least(len(w), 1))),
        lambda i: array_to_string(w[i + 1:i + 3], ' '))) AS shingles
    FROM words
), postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.id, b.id AS other FROM postings a JOIN postings b USING (shingle) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN linked USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS (
    FROM nodes WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
), {_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM linked"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)]), '')
        AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_MATCHES = f"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL
), totals AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM uses),
lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * n_docs // n_terms AS m
    FROM uses, totals GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, totals GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} FROM benchmark)
    JOIN uses USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
