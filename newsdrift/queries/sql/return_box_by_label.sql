-- uses: all_groups
WITH quartiles AS (
    SELECT horizon, label, count(forward_return) AS n, quantile_cont(forward_return, 0.25) AS q1,
           quantile_cont(forward_return, 0.5) AS median, quantile_cont(forward_return, 0.75) AS q3
    FROM all_groups
    GROUP BY ALL
)
SELECT horizon, label, n, q1, median, q3,
       least(q1, min(forward_return) FILTER (forward_return >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(forward_return) FILTER (forward_return <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM quartiles JOIN all_groups USING (horizon, label)
GROUP BY horizon, label, n, q1, median, q3
