-- uses: build_returns_dataset
SELECT DISTINCT article_id, ticker, horizon, p0_date AS base_date, end_date, forward_return
FROM (
    SELECT *, unnest([1, 2, 5]) AS horizon, unnest([p1_date, p2_date, p5_date]) AS end_date,
           unnest([ret_1d, ret_2d, ret_5d]) AS forward_return
    FROM build_returns_dataset
)
WHERE forward_return IS NOT NULL
