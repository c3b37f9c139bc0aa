-- uses: distinct_tags
SELECT strftime(day, '%Y-%m') AS news_month,
       row_number() OVER (PARTITION BY news_month ORDER BY count(*) DESC, ticker)::INT AS place,
       ticker, count(*) AS approx_count, sum(count(*)) OVER (PARTITION BY news_month)::BIGINT AS n_mentions
FROM distinct_tags
WHERE day IS NOT NULL
GROUP BY news_month, ticker
QUALIFY place <= 10
