-- The tagged and dated articles with the text that is scored.
SELECT id AS article_id, title, summary, tickers, published_at,
       regexp_replace(concat(title, ' ', summary),
                      '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
FROM articles
WHERE tickers <> '' AND published_at IS NOT NULL
