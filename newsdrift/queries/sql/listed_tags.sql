-- Every trimmed, non-empty piece of every stored tag list.
SELECT id AS article_id, row_number() OVER (PARTITION BY id ORDER BY position)::INT AS tag_no,
       ticker, published_at, published_at::DATE AS day
FROM (
    SELECT id, published_at, position,
           regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS ticker
    FROM articles, unnest(string_split(tickers, ',')) WITH ORDINALITY AS pieces(piece, position)
)
WHERE ticker <> ''
