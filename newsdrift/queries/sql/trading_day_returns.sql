-- uses: distinct_tags, daily_closes
SELECT article_id, t.ticker, b.day AS base_day,
       (c1.close - b.close) / b.close AS ret_1t,
       (c2.close - b.close) / b.close AS ret_2t,
       (c5.close - b.close) / b.close AS ret_5t
FROM distinct_tags t
ASOF JOIN daily_closes b ON b.ticker = t.ticker AND b.day <= t.day
JOIN daily_closes c1 ON c1.ticker = t.ticker AND c1.day_no = b.day_no + 1
LEFT JOIN daily_closes c2 ON c2.ticker = t.ticker AND c2.day_no = b.day_no + 2
LEFT JOIN daily_closes c5 ON c5.ticker = t.ticker AND c5.day_no = b.day_no + 5
WHERE b.close <> 0 AND t.day IS NOT NULL
