-- uses: refreshed_tags, refreshed_prices
WITH bars AS (FROM refreshed_prices WHERE isfinite(close))
SELECT url, t.ticker, title, summary, published_at,
       p0.date AS p0_date, p1.date AS p1_date, p2.date AS p2_date, p5.date AS p5_date,
       (p1.close - p0.close) / p0.close AS ret_1d,
       (p2.close - p0.close) / p0.close AS ret_2d,
       (p5.close - p0.close) / p0.close AS ret_5d,
       sentiment, input IS NOT NULL AS is_new
FROM refreshed_tags t
ASOF JOIN bars p0 ON p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
ASOF JOIN bars p1 ON p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
ASOF LEFT JOIN bars p2 ON p2.ticker = t.ticker AND p2.date >= t.day + INTERVAL 2 DAY
ASOF LEFT JOIN bars p5 ON p5.ticker = t.ticker AND p5.date >= t.day + INTERVAL 5 DAY
WHERE p0.close <> 0
