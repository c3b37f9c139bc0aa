-- uses: all_groups
SELECT horizon, label, count(forward_return) AS n, avg(forward_return) AS mean_return,
       1.96 * stddev_samp(forward_return) / sqrt(n) AS ci_half_width
FROM all_groups
GROUP BY horizon, label
