-- Every listed tag of a dated article with its base bar and the bars of the three horizons, where they exist.
-- uses: listed_tags
WITH bars AS (FROM prices WHERE isfinite(close))
SELECT t.*, p0, p1, p2, p5
FROM (FROM listed_tags WHERE day IS NOT NULL) t
ASOF LEFT JOIN bars p0 ON p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
ASOF LEFT JOIN bars p1 ON p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
ASOF LEFT JOIN bars p2 ON p2.ticker = t.ticker AND p2.date >= t.day + INTERVAL 2 DAY
ASOF LEFT JOIN bars p5 ON p5.ticker = t.ticker AND p5.date >= t.day + INTERVAL 5 DAY
