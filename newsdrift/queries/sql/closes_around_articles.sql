-- uses: bars_around_tags, distinct_tags
SELECT DISTINCT article_id, ticker, p0.date AS p0_date, p0.close AS p0_close, p1.date AS p1_date, p1.close AS p1_close,
       CASE
           WHEN distinct_tags.day IS NULL THEN 'no_time'
           WHEN ticker NOT IN (SELECT ticker FROM prices WHERE isfinite(close)) THEN 'no_prices'
           WHEN p0_date IS NULL THEN 'no_earlier_close'
           WHEN p0_close = 0 THEN 'zero_base'
           WHEN p1_date IS NULL THEN 'no_later_close'
           ELSE 'ok'
       END AS outcome
FROM distinct_tags LEFT JOIN bars_around_tags USING (article_id, ticker)
