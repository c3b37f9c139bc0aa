-- The model dataset, built whole from the articles with their corrected times.
-- uses: apply_date_fixes, listed_tags
WITH words AS (
    SELECT id, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
    FROM articles,
         unnest(regexp_extract_all(concat_ws(' ', title, summary), '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS pieces(piece)
), sums AS (
    SELECT id, sum(valence) AS s
    FROM words JOIN lexicon ON token = lower(if(length(stripped) < 3, piece, stripped))
    GROUP BY id
), tags AS (
    SELECT id, ticker, title, summary, fixed.published_at, fixed.published_at::DATE AS day,
           coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0.0 AS sentiment,
           fixed.published_at IS DISTINCT FROM published_before AS is_redated
    FROM apply_date_fixes AS fixed JOIN articles USING (id) LEFT JOIN sums USING (id)
    JOIN listed_tags ON article_id = id
    WHERE fixed.published_at IS NOT NULL
), bars AS (FROM prices WHERE isfinite(close))
SELECT t.id AS article_id, t.ticker, title, summary, published_at,
       p0.date AS p0_date, p1.date AS p1_date, p2.date AS p2_date, p5.date AS p5_date,
       (p1.close - p0.close) / p0.close AS ret_1d,
       (p2.close - p0.close) / p0.close AS ret_2d,
       (p5.close - p0.close) / p0.close AS ret_5d,
       sentiment, is_redated
FROM tags t
ASOF JOIN bars p0 ON p0.ticker = t.ticker AND p0.date <= t.day::TIMESTAMP
ASOF JOIN bars p1 ON p1.ticker = t.ticker AND p1.date >= t.day + INTERVAL 1 DAY
ASOF LEFT JOIN bars p2 ON p2.ticker = t.ticker AND p2.date >= t.day + INTERVAL 2 DAY
ASOF LEFT JOIN bars p5 ON p5.ticker = t.ticker AND p5.date >= t.day + INTERVAL 5 DAY
WHERE p0.close <> 0
