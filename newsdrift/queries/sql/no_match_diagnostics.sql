WITH examples AS (
    SELECT row_number() OVER (ORDER BY published_at DESC, id) AS example_no, id AS article_id,
           published_at::DATE AS published_day, tickers, left(coalesce(title, ''), 60) AS title_preview
    FROM articles
    WHERE tickers <> '' AND published_at IS NOT NULL
), summary AS (
    SELECT count(*) - count(published_at) AS n_missing_time, count(published_at) AS n_articles,
           count(published_at) FILTER (tickers <> '') AS n_tagged,
           min(published_at)::DATE AS first_article_day, max(published_at)::DATE AS last_article_day,
           (SELECT min(date)::DATE FROM prices) AS first_price_day,
           (SELECT max(date)::DATE FROM prices) AS last_price_day
    FROM articles
)
SELECT examples.* REPLACE (coalesce(example_no, 0)::INT AS example_no), summary.*
FROM summary LEFT JOIN examples ON example_no <= 3
