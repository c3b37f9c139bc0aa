-- uses: ticker_names
SELECT *
FROM (
    SELECT ticker, 'symbol' AS kind, lower(ticker) AS phrase FROM universe
    UNION
    SELECT ticker, kind, trim(regexp_replace(lower(name), '[^\pL\pN_'']+', ' ', 'g')) FROM ticker_names
)
WHERE phrase <> ''
