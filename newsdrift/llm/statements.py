"""Brute-force DuckDB reference SQL for the `queries` columns expressible in SQL. Tests validate the queries against it."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

LONGEST_MATCHING_RULES_SQL = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

CONTAINED_ITEMS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_replace(' ' || replace(lower(text), 'ß', 'ss') || ' ', '[^\pL\pN\pM]+', ' ', 'g') AS words
    FROM documents
), items AS MATERIALIZED (
    SELECT item_id, regexp_replace(' ' || replace(lower(text), 'ß', 'ss') || ' ', '[^\pL\pN\pM]+', ' ', 'g') AS words
    FROM benchmark
)
SELECT doc_id, item_id FROM docs JOIN items ON contains(docs.words, items.words)
"""

DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"
)

PLAINTEXT_SECRET_COUNTS_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents), assignments AS (
    SELECT *, regexp_extract_all(
        text, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1) AS assigned
    FROM texts
)
SELECT doc_id,
       len([one FOR one IN assigned IF length(one) >= 6]) AS n_assign,
       len([one FOR one IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(one) >= 20]) AS n_access,
       len([one FOR one IN regexp_extract_all(text, '[0-9a-f]+') IF length(one) >= 24]) AS n_hex
FROM assignments
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

TOP_BM25_SCORES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), counted AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, (sum(tf) OVER (PARTITION BY id))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * impact)::BIGINT AS score
    FROM counted JOIN impacts USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
