-- uses: bars_around_tags
SELECT DISTINCT article_id, ticker, (p1.close - p0.close) / p0.close AS ret_1d,
       if(isfinite(p1.adj_close), (p1.adj_close - a0) / a0, NULL) AS adj_ret_1d,
       if(isfinite(p2.adj_close), (p2.adj_close - a0) / a0, NULL) AS adj_ret_2d,
       if(isfinite(p5.adj_close), (p5.adj_close - a0) / a0, NULL) AS adj_ret_5d,
       (ret_1d > 0) <> (adj_ret_1d > 0) AS direction_differs
FROM (SELECT *, if(isfinite(p0.adj_close) AND p0.adj_close <> 0, p0.adj_close, NULL) AS a0 FROM bars_around_tags)
WHERE p0.close <> 0 AND p1.date IS NOT NULL
