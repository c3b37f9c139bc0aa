-- uses: ticker_mentions
WITH names AS MATERIALIZED (
    SELECT ticker, regexp_replace(' ' || lower(nfc_normalize(name)) || ' ', '[^\pL\pN_]+', ' ', 'g') AS name
    FROM ticker_names
), texts AS MATERIALIZED (
    SELECT article_id, regexp_replace(' ' || search_text || ' ', '[^\pL\pN_]+', ' ', 'g') AS words
    FROM normalize_search_text
)
SELECT article_id, ticker, bool_or(is_strict) AS found_strictly
FROM (
    SELECT article_id, ticker, true AS is_strict FROM ticker_mentions
    UNION ALL
    SELECT article_id, ticker, false FROM texts JOIN names ON name <> ' ' AND contains(words, name)
)
GROUP BY ALL
