-- uses: build_model_dataset
WITH votes AS (
    SELECT ticker, p1_date AS date, sign(count(*) FILTER (sentiment > 0) - count(*) FILTER (sentiment < 0)) AS side
    FROM (SELECT DISTINCT article_id, ticker, p1_date, sentiment FROM build_model_dataset)
    GROUP BY ALL
), trade_days AS (
    SELECT date::DATE AS trade_day, count(*) FILTER (side > 0) AS n_long, count(*) FILTER (side < 0) AS n_short,
           avg(side * (close - open) / open) AS day_return,
           sum(day_return) OVER (ORDER BY trade_day) AS cumulative_return
    FROM votes JOIN prices USING (ticker, date)
    WHERE side <> 0 AND isfinite(open) AND open > 0
    GROUP BY trade_day
)
SELECT *, greatest(max(cumulative_return) OVER (ORDER BY trade_day), 0) - cumulative_return AS drawdown
FROM trade_days
