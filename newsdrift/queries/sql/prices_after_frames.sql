-- The price store after loading the frames, without ids.
-- uses: price_frame_bars
SELECT * EXCLUDE (id), false AS is_new FROM prices
UNION ALL
SELECT ticker, date, open, high, low, coalesce(adj_close, close), close,
       coalesce(try_cast(trunc(volume) AS BIGINT), 0), true
FROM price_frame_bars SEMI JOIN universe USING (ticker) ANTI JOIN prices USING (ticker, date)
WHERE date < fetched_at AND date >= fetched_at - INTERVAL 365 DAY AND list_count([open, high, low, close]) = 4
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, frame_id, bar_no) = 1
