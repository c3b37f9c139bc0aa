WITH nulls AS (
    UNPIVOT (SELECT 'articles' AS store_name, count(*) AS n_rows, count(*) - count(COLUMNS(*)) AS "\0" FROM articles)
    ON COLUMNS(* EXCLUDE (store_name, n_rows)) INTO NAME column_name VALUE n_null
    UNION ALL
    UNPIVOT (SELECT 'prices' AS store_name, count(*) AS n_rows, count(*) - count(COLUMNS(*)) AS "\0" FROM prices)
    ON COLUMNS(* EXCLUDE (store_name, n_rows)) INTO NAME column_name VALUE n_null
), described AS (
    SELECT 'articles' AS store_name, *, row_number() OVER () AS column_no FROM (DESCRIBE articles)
    UNION ALL
    SELECT 'prices', *, row_number() OVER () FROM (DESCRIBE prices)
)
SELECT store_name, column_name, column_no::INT AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
           AS data_type,
       n_rows, n_null
FROM nulls JOIN described USING (store_name, column_name)
