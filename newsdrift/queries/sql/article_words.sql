-- Every word of the scored texts, with its position and its lower-case form.
-- uses: scorable_articles
SELECT article_id, position, if(length(stripped) < 3, piece, stripped) AS written, lower(written) AS token
FROM (
    SELECT article_id, position, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
    FROM scorable_articles,
         unnest(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+')) WITH ORDINALITY AS pieces(piece, position)
)
