-- The closes in the price store after a refresh.
-- uses: prices_after_frames, stream_load_prices
SELECT ticker, date, close FROM prices_after_frames
UNION ALL
SELECT ticker, date, close FROM stream_load_prices ANTI JOIN prices_after_frames USING (ticker, date)
