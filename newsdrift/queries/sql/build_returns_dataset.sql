-- uses: bars_around_tags
SELECT article_id, ticker, title, summary, articles.published_at,
       p0.date AS p0_date, p1.date AS p1_date, p2.date AS p2_date, p5.date AS p5_date,
       (p1.close - p0.close) / p0.close AS ret_1d,
       (p2.close - p0.close) / p0.close AS ret_2d,
       (p5.close - p0.close) / p0.close AS ret_5d
FROM bars_around_tags JOIN articles ON id = article_id
WHERE p0.close <> 0 AND coalesce(ret_1d, ret_2d, ret_5d) IS NOT NULL
