-- uses: checked_lines
WITH old AS (
    SELECT ticker, date, struct_pack(open, high, low, adj_close, close, volume) AS stored FROM prices
), new AS (
    SELECT ticker, date, struct_pack(open, high, low, adj_close, close, volume) AS latest
    FROM checked_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, download_id DESC, line_no DESC) = 1
)
SELECT ticker, date, unnest(coalesce(latest, stored)),
       CASE WHEN stored IS NULL THEN 'inserted' WHEN latest <> stored THEN 'updated' ELSE 'unchanged' END AS outcome,
       stored.close AS previous_close
FROM old FULL JOIN new USING (ticker, date)
