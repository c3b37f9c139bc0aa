-- The tickers that each article of the landed entries mentions, if it is not stored yet, with its sentiment.
-- uses: unseen_articles, marked_phrases
WITH fresh AS MATERIALIZED (
    SELECT url, published_at, title || ' ' || summary AS wording,
           regexp_replace(regexp_replace(lower(translate(nfc_normalize(wording), '‘’“”–—', '''''""--')),
               '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g') AS marked
    FROM unseen_articles
    WHERE input = 'entries'
), sums AS (
    SELECT url, sum(valence) AS s
    FROM (SELECT url, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
          FROM fresh, unnest(regexp_extract_all(wording, '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS pieces(piece))
    JOIN lexicon ON token = lower(if(length(stripped) < 3, piece, stripped))
    GROUP BY url
)
SELECT DISTINCT url, ticker, published_at, coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0.0 AS sentiment
FROM fresh JOIN marked_phrases ON contains(marked, pattern) LEFT JOIN sums USING (url)
