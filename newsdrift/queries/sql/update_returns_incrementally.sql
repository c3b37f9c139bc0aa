-- uses: build_returns_dataset, distinct_tags, prices_after_downloads
WITH bars AS (FROM prices_after_downloads WHERE isfinite(close))
SELECT DISTINCT t.article_id, t.ticker, p0.date AS p0_date, p1.date AS p1_date, p2.date AS p2_date, p5.date AS p5_date,
       (p1.close - p0.close) / p0.close AS ret_1d,
       (p2.close - p0.close) / p0.close AS ret_2d,
       (p5.close - p0.close) / p0.close AS ret_5d,
       CASE
           WHEN old.article_id IS NULL THEN 'inserted'
           WHEN [old.p0_date, old.p1_date, old.p2_date, old.p5_date]
               IS DISTINCT FROM [p0.date, p1.date, p2.date, p5.date] THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM distinct_tags t
ASOF JOIN bars p0 ON p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
ASOF JOIN bars p1 ON p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
ASOF LEFT JOIN bars p2 ON p2.ticker = t.ticker AND p2.date >= t.day + INTERVAL 2 DAY
ASOF LEFT JOIN bars p5 ON p5.ticker = t.ticker AND p5.date >= t.day + INTERVAL 5 DAY
LEFT JOIN build_returns_dataset old ON old.article_id = t.article_id AND old.ticker = t.ticker
WHERE p0.close <> 0 AND t.day IS NOT NULL
