-- Whether each mention in the landed entries was followed by a gain, as far as the landed prices tell.
-- uses: unseen_entry_mentions, prices_after_downloads
WITH bars AS (FROM prices_after_downloads WHERE isfinite(close))
SELECT t.day, sentiment, (p1.close - p0.close) / nullif(p0.close, 0) > 0 AS went_up
FROM (SELECT *, published_at::DATE AS day FROM unseen_entry_mentions) t
ASOF LEFT JOIN bars p0 ON p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
ASOF LEFT JOIN bars p1 ON p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
