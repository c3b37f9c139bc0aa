-- uses: outcomes
WITH lines AS (
    SELECT horizon, count(*) AS n, regr_slope(forward_return, sentiment) AS slope,
           regr_intercept(forward_return, sentiment) AS intercept, min(sentiment) AS low, max(sentiment) AS high
    FROM outcomes
    GROUP BY horizon
    HAVING count(DISTINCT sentiment) > 1
)
SELECT horizon, point_no::INT AS point_no, n, slope, intercept,
       low + (high - low) * point_no / 99 AS x, slope * x + intercept AS y
FROM lines, range(100) AS points(point_no)
