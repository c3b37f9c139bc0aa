-- The last finite close of every ticker and trading day, with the day's number in the ticker's history.
SELECT ticker, date::DATE AS day, arg_max(close, date) AS close,
       row_number() OVER (PARTITION BY ticker ORDER BY day) AS day_no
FROM prices
WHERE isfinite(close)
GROUP BY ticker, day
