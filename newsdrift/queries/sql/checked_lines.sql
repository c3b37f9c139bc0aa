-- The distinct price lines, typed, with their verdicts.
WITH typed AS (
    SELECT DISTINCT download_id, line_no, ticker, fetched_at,
           try_strptime(regexp_extract(date, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$'),
                        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS date,
           list_transform([open, high, low, close, adj_close, volume], lambda cell: try_cast(
               regexp_extract(cell, '(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)) *$', 1) AS DOUBLE
           )) AS cells
    FROM price_downloads
)
SELECT download_id, line_no, ticker, fetched_at, date,
       cells[1] AS open, cells[2] AS high, cells[3] AS low, cells[4] AS close,
       coalesce(cells[5], cells[4]) AS adj_close, coalesce(try_cast(trunc(cells[6]) AS BIGINT), 0) AS volume,
       CASE
           WHEN ticker NOT IN (SELECT ticker FROM universe) THEN 'unknown_ticker'
           WHEN date IS NULL THEN 'bad_date'
           WHEN date >= fetched_at OR date < fetched_at - INTERVAL 365 DAY THEN 'outside_window'
           WHEN list_count(cells[1:4]) < 4 THEN 'missing_ohlc'
           ELSE 'ok'
       END AS verdict
FROM typed
