SELECT id, published_at, tickers, title, count(*) FILTER (tickers <> '') OVER () AS n_tagged
FROM articles
ORDER BY id DESC
LIMIT 10
