-- uses: distinct_tags
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM distinct_tags)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_together, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM counted a JOIN counted b ON a.article_id = b.article_id AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.n, b.n
