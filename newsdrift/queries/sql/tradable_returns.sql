-- uses: bars_around_tags
SELECT DISTINCT article_id, ticker, p1.date AS entry_date,
       if(isfinite(p1.open) AND p1.open <> 0, p1.open, NULL) AS entry_open,
       (entry_open - p0.close) / p0.close AS gap_return,
       (p1.close - entry_open) / entry_open AS open_ret_1d,
       (p2.close - entry_open) / entry_open AS open_ret_2d,
       (p5.close - entry_open) / entry_open AS open_ret_5d
FROM bars_around_tags
WHERE p0.close <> 0 AND p1.date IS NOT NULL
