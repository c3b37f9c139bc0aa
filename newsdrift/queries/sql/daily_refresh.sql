-- Both stores and all datasets are built twice, without and with the last day's raw rows, and then compared.
-- uses: timed_entries, checked_lines, price_frame_bars, marked_phrases
WITH last_day AS (
    SELECT max(fetched_at)::DATE AS day
    FROM (SELECT fetched_at FROM feed_documents UNION ALL SELECT fetched_at FROM feed_entries
          UNION ALL SELECT fetched_at FROM price_frames UNION ALL SELECT fetched_at FROM price_downloads)
), loaded AS (
    SELECT url, title, summary, text, published_at, tickers, false AS is_late FROM articles
    UNION ALL
    SELECT left(coalesce(link, ''), 1024) AS cut_url, left(title, 1024), summary, '', published_at, '',
           fetched_at >= (FROM last_day) AS is_late
    FROM timed_entries SEMI JOIN feeds USING (feed_seq)
    WHERE cut_url NOT IN (SELECT url FROM articles)
    QUALIFY row_number() OVER (
        PARTITION BY cut_url ORDER BY fetched_at >= (FROM last_day), input, fetched_at, feed_seq, poll_id, entry_seq
    ) = 1
), untagged AS MATERIALIZED (
    SELECT url, regexp_replace(regexp_replace(
        lower(translate(nfc_normalize(concat_ws(' ', title, summary, text)), '‘’“”–—', '''''""--')),
        '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g') AS marked
    FROM loaded
    WHERE coalesce(tickers, '') = ''
), mentions AS (
    SELECT url, string_agg(DISTINCT ticker, ',' ORDER BY ticker) AS mentioned
    FROM untagged JOIN marked_phrases ON contains(marked, pattern)
    GROUP BY url
), sums AS (
    SELECT url, sum(valence) AS s
    FROM (SELECT url, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
          FROM loaded,
               unnest(regexp_extract_all(concat_ws(' ', title, summary), '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS pieces(piece))
    JOIN lexicon ON token = lower(if(length(stripped) < 3, piece, stripped))
    GROUP BY url
), news AS MATERIALIZED (
    SELECT is_after, url, published_at, coalesce(mentioned, tickers) AS tickers,
           coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment
    FROM loaded LEFT JOIN mentions USING (url) LEFT JOIN sums USING (url)
    JOIN (VALUES (false), (true)) AS sides(is_after) ON is_after >= is_late
), offered AS (
    SELECT ticker, date, close, fetched_at, 0 AS turn, frame_id AS request, bar_no AS place
    FROM price_frame_bars SEMI JOIN universe USING (ticker)
    WHERE date < fetched_at AND date >= fetched_at - INTERVAL 365 DAY AND list_count([open, high, low, close]) = 4
    UNION ALL
    SELECT ticker, date, close, fetched_at, 1, download_id, line_no FROM checked_lines WHERE verdict = 'ok'
), bars AS MATERIALIZED (
    SELECT is_after, ticker, date, close
    FROM (
        SELECT ticker, date, close, false AS is_late FROM prices
        UNION ALL
        SELECT ticker, date, close, fetched_at >= (FROM last_day)
        FROM offered ANTI JOIN prices USING (ticker, date)
        QUALIFY row_number() OVER (
            PARTITION BY ticker, date ORDER BY fetched_at >= (FROM last_day), turn, fetched_at, request, place) = 1
    ) JOIN (VALUES (false), (true)) AS sides(is_after) ON is_after >= is_late
), usable AS (
    FROM bars WHERE isfinite(close)
), tags AS (
    SELECT news.*, published_at::DATE AS day,
           regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS ticker
    FROM news, unnest(string_split(tickers, ',')) AS pieces(piece)
    WHERE ticker <> '' AND published_at IS NOT NULL
), returns AS (
    SELECT t.*, (p1.close - p0.close) / p0.close AS ret_1d, [p0.date, p1.date, p2.date, p5.date]::VARCHAR AS content
    FROM tags t
    ASOF JOIN usable p0 ON p0.is_after = t.is_after AND p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
    ASOF JOIN usable p1 ON p1.is_after = t.is_after AND p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
    ASOF LEFT JOIN usable p2 ON p2.is_after = t.is_after AND p2.ticker = t.ticker AND p2.date >= t.day + INTERVAL 2 DAY
    ASOF LEFT JOIN usable p5 ON p5.is_after = t.is_after AND p5.ticker = t.ticker AND p5.date >= t.day + INTERVAL 5 DAY
    WHERE p0.close <> 0
), everything AS (
    SELECT 'articles' AS dataset, is_after, [url] AS key, published_at AS time, '' AS content,
           NULL::DOUBLE AS sentiment, NULL::DOUBLE AS ret_1d
    FROM news
    UNION ALL SELECT 'prices', is_after, [ticker, date::VARCHAR], date, '', NULL, NULL FROM bars
    UNION ALL SELECT 'returns', is_after, [url, ticker], published_at, content, NULL, ret_1d FROM returns
    UNION ALL SELECT 'model', is_after, [url, ticker], published_at, content, sentiment, ret_1d FROM returns
    UNION ALL SELECT 'sentiment', is_after, [url], published_at, '', sentiment, NULL FROM news
              WHERE tickers <> '' AND published_at IS NOT NULL
), periods AS MATERIALIZED (
    SELECT *, coalesce(strftime(time, '%Y-%m'), 'none') AS period FROM everything
), changes AS (
    SELECT dataset, period, count(*) FILTER (old IS NULL) AS n_inserted, count(*) FILTER (old <> new) AS n_updated,
           count(*) FILTER (new IS NULL) AS n_removed
    FROM (SELECT dataset, period, key, max(content) FILTER (NOT is_after) AS old, max(content) FILTER (is_after) AS new
          FROM periods GROUP BY ALL)
    GROUP BY ALL
), totals AS (
    SELECT dataset, period, count(*) FILTER (is_after) AS n_rows,
           round(avg(sentiment) FILTER (is_after), 12) AS mean_sentiment,
           round(avg(ret_1d) FILTER (is_after), 12) AS mean_ret_1d
    FROM periods
    GROUP BY ALL
)
SELECT *, n_inserted + n_updated + n_removed = 0 AS untouched FROM changes JOIN totals USING (dataset, period)
