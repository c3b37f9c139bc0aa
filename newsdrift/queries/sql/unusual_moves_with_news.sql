-- uses: daily_closes, scored_tags
WITH day_returns AS (
    SELECT today.ticker, today.day AS trading_day, before.day AS previous_day,
           (today.close - before.close) / before.close AS day_return
    FROM daily_closes AS today
    JOIN daily_closes AS before ON before.ticker = today.ticker AND before.day_no = today.day_no - 1
    WHERE before.close <> 0
), histories AS (
    SELECT *, list(day_return) OVER last_20 AS earlier
    FROM day_returns
    WINDOW last_20 AS (PARTITION BY ticker ORDER BY trading_day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), moves AS (
    SELECT * EXCLUDE (earlier), (day_return - list_avg(earlier)) / list_stddev_samp(earlier) AS z_score
    FROM histories
    WHERE len(earlier) = 20 AND list_min(earlier) < list_max(earlier) AND abs(round(z_score, 9)) > 3
)
SELECT moves.*, count(article_id) AS n_articles, count(*) FILTER (day < trading_day) AS n_before,
       round(avg(sentiment), 12) AS mean_sentiment
FROM moves LEFT JOIN scored_tags ON scored_tags.ticker = moves.ticker AND day BETWEEN previous_day AND trading_day
GROUP BY ALL
