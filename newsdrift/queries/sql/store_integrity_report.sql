-- uses: repair_tag_lists
WITH failed AS (
    SELECT 'missing_time' AS fault, id FROM articles WHERE published_at IS NULL
    UNION SELECT 'no_wording', id FROM articles
          WHERE regexp_full_match(concat(title, summary), '[\pZ\t-\r\x1c-\x1f\x85]*')
    UNION SELECT 'irregular_tag_list', id FROM repair_tag_lists WHERE changed
    UNION SELECT 'unknown_tag', article_id FROM distinct_tags ANTI JOIN universe USING (ticker)
    UNION SELECT 'tag_without_prices', article_id FROM distinct_tags ANTI JOIN prices USING (ticker)
    UNION SELECT 'bad_close', id FROM prices WHERE close <= 0 OR NOT isfinite(close)
    UNION SELECT 'high_below_low', id FROM prices WHERE high < low AND NOT isnan(low)
    UNION SELECT 'close_outside_range', id FROM prices
          WHERE (close < low AND NOT isnan(low)) OR (close > high AND NOT isnan(close))
    UNION SELECT 'negative_volume', id FROM prices WHERE volume < 0
    UNION SELECT 'not_midnight', id FROM prices WHERE date::TIME <> TIME '00:00:00'
), checked AS (
    SELECT unnest(['missing_time', 'no_wording', 'irregular_tag_list', 'unknown_tag', 'tag_without_prices']) AS fault,
           (SELECT count(*) FROM articles) AS n_checked
    UNION ALL
    SELECT unnest(['bad_close', 'high_below_low', 'close_outside_range', 'negative_volume', 'not_midnight']),
           (SELECT count(*) FROM prices)
)
SELECT fault, n_checked, count(id) AS n_failed, min(id) AS first_id
FROM checked LEFT JOIN failed USING (fault)
GROUP BY ALL
