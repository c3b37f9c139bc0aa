-- uses: outcomes, daily_closes
WITH daily AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS previous,
           (close - previous) / nullif(previous, 0) AS own
    FROM daily_closes
), adjusted AS (
    SELECT ticker, day_no, own - avg(own) OVER (PARTITION BY day) AS abnormal FROM daily
), events AS (
    SELECT DISTINCT article_id, ticker, label, published_at::DATE AS day FROM outcomes
)
SELECT label, (a.day_no - base.day_no)::INT AS day_offset, count(*) AS n, avg(abnormal) AS mean_abnormal,
       sum(avg(abnormal)) OVER (PARTITION BY label ORDER BY day_offset) AS cumulative_abnormal
FROM events e
ASOF JOIN daily_closes base ON base.ticker = e.ticker AND base.day <= e.day
JOIN adjusted a ON a.ticker = e.ticker AND a.day_no BETWEEN base.day_no - 5 AND base.day_no + 5
WHERE abnormal IS NOT NULL
GROUP BY label, day_offset
