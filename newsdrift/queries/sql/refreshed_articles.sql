-- The article store after a refresh, without ids. `input` tells where a new article came from.
-- uses: unseen_articles, marked_phrases
WITH loaded AS (
    SELECT * EXCLUDE (id) FROM articles
    UNION ALL BY NAME
    SELECT *, '' AS tickers FROM unseen_articles QUALIFY row_number() OVER (PARTITION BY url ORDER BY input) = 1
), untagged AS MATERIALIZED (
    SELECT url, regexp_replace(regexp_replace(
        lower(translate(nfc_normalize(concat_ws(' ', title, summary, text)), '‘’“”–—', '''''""--')),
        '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g') AS marked
    FROM loaded
    WHERE coalesce(tickers, '') = ''
), tagged AS (
    SELECT url, string_agg(DISTINCT ticker, ',' ORDER BY ticker) AS mentioned
    FROM untagged JOIN marked_phrases ON contains(marked, pattern)
    GROUP BY url
)
SELECT input, url, source, title, summary, published_at, coalesce(mentioned, tickers) AS tickers
FROM loaded LEFT JOIN tagged USING (url)
