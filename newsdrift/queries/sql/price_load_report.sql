-- uses: prices_after_downloads
WITH lines AS (
    SELECT ticker, count(*) AS n_lines, count(*) FILTER (verdict = 'ok') AS n_ok,
           count(*) FILTER (verdict = 'ok' AND line.close <> held.close) AS n_restated
    FROM checked_lines line LEFT JOIN prices_after_downloads held USING (ticker, date)
    GROUP BY ticker
    UNION ALL
    SELECT DISTINCT ticker, 0, 0, 0 FROM universe ANTI JOIN price_downloads USING (ticker)
), held AS (
    SELECT ticker, count(*) FILTER (is_new) AS n_new, max(date) AS last_date FROM prices_after_downloads GROUP BY ticker
)
SELECT ticker, n_lines, n_lines - n_ok AS n_rejected, coalesce(n_new, 0) AS n_inserted,
       n_ok - n_inserted AS n_ignored, n_restated, last_date
FROM lines LEFT JOIN held USING (ticker)
