SELECT id, published_at AS published_before, date_trunc('second', published_at) - INTERVAL 1 DAY AS published_after,
       tickers, left(coalesce(title, ''), 50) AS title_preview
FROM articles
WHERE tickers <> '' AND published_at IS NOT NULL
ORDER BY published_at DESC, id
LIMIT 5
