-- uses: checked_lines
SELECT ticker, date, open, high, low, adj_close, close, volume
FROM checked_lines ANTI JOIN prices USING (ticker, date)
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, download_id, line_no) = 1
