-- uses: check_price_frames, price_frame_bars
WITH judged AS (
    SELECT *, CASE WHEN NOT coalesce(date < fetched_at AND date >= fetched_at - INTERVAL 365 DAY, false) THEN 'outside'
                   WHEN list_count([open, high, low, close]) < 4 THEN 'missing' ELSE 'ok' END AS verdict
    FROM price_frame_bars SEMI JOIN universe USING (ticker)
), ranked AS (
    SELECT judged.*, prices.id IS NULL AND verdict = 'ok'
           AND row_number() OVER (PARTITION BY ticker, date, verdict ORDER BY fetched_at, frame_id, bar_no) = 1 AS wins
    FROM judged LEFT JOIN prices USING (ticker, date)
), frames AS (
    SELECT frame_id, ticker,
           CASE WHEN configured IS NULL THEN 'unknown_ticker'
                WHEN layout = 'empty' THEN 'no_data'
                WHEN layout = 'unexpected' THEN 'bad_shape'
                WHEN NOT accepted THEN 'missing_columns' ELSE 'loaded' END AS outcome,
           if(outcome = 'missing_columns', missing_fields, NULL) AS missing_fields, n_bars
    FROM check_price_frames
    JOIN (SELECT frame_id, coalesce(len(bars), 0) AS n_bars FROM inspected_frames) USING (frame_id)
    LEFT JOIN (SELECT DISTINCT ticker, true AS configured FROM universe) USING (ticker)
)
SELECT frames.*, count(*) FILTER (verdict = 'outside') AS n_outside_window,
       count(*) FILTER (verdict = 'missing') AS n_missing_ohlc, count(*) FILTER (wins) AS n_inserted,
       count(*) FILTER (verdict = 'ok' AND NOT wins) AS n_ignored,
       arg_min(date, bar_no) FILTER (verdict = 'missing') AS first_missing_date
FROM frames LEFT JOIN ranked USING (frame_id)
GROUP BY ALL
