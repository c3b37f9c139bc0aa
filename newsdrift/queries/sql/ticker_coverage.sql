-- uses: closes_around_articles
WITH news AS (
    SELECT ticker, count(*) AS n_articles, min(published_at) AS first_published, max(published_at) AS last_published,
           count(*) FILTER (outcome = 'ok') AS n_with_returns
    FROM distinct_tags JOIN closes_around_articles USING (article_id, ticker)
    GROUP BY ticker
), history AS (
    SELECT ticker, count(*) AS n_bars, min(date) AS first_bar, max(date) AS last_bar FROM prices GROUP BY ticker
)
SELECT ticker, coalesce(configured, false) AS in_universe,
       coalesce(n_articles, 0) AS n_articles, first_published, last_published,
       coalesce(n_bars, 0) AS n_bars, first_bar, last_bar, coalesce(n_with_returns, 0) AS n_with_returns
FROM (SELECT DISTINCT ticker, true AS configured FROM universe)
FULL JOIN news USING (ticker)
FULL JOIN history USING (ticker)
