-- Every phrase that matches an article, found by trying them all.
-- uses: normalize_search_text, marked_phrases
WITH marked AS MATERIALIZED (
    SELECT article_id,
           regexp_replace(search_text, '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g') AS whole,
           regexp_replace(short_text, '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g') AS short
    FROM normalize_search_text
)
SELECT article_id, ticker, kind, phrase, contains(short, pattern) AS without_body
FROM marked JOIN marked_phrases ON contains(whole, pattern)
