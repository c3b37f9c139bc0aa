-- uses: distinct_tags
WITH bar_days AS (
    SELECT DISTINCT ticker, date::DATE AS day FROM prices
), steps AS (
    SELECT ticker, day AS from_day, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS to_day FROM bar_days
), gaps AS (
    SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days
    FROM steps JOIN (SELECT DISTINCT day FROM bar_days) ON day > from_day AND day < to_day
    GROUP BY ticker, from_day
)
SELECT *, (SELECT count(*) FROM distinct_tags WHERE ticker = gaps.ticker AND day BETWEEN gap_start AND gap_end)
              AS n_articles
FROM gaps
