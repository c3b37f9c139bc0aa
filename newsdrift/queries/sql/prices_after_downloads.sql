-- The price store after loading the downloads, without ids.
-- uses: stream_load_prices
SELECT * EXCLUDE (id), false AS is_new FROM prices
UNION ALL
SELECT *, true FROM stream_load_prices
