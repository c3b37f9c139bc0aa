-- Every listed tag of the refreshed articles, with the article's sentiment.
-- uses: refreshed_articles
WITH words AS (
    SELECT url, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
    FROM refreshed_articles,
         unnest(regexp_extract_all(concat_ws(' ', title, summary), '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS pieces(piece)
), sums AS (
    SELECT url, sum(valence) AS s
    FROM words JOIN lexicon ON token = lower(if(length(stripped) < 3, piece, stripped))
    GROUP BY url
)
SELECT refreshed_articles.*,
       regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS ticker,
       coalesce(round(s / sqrt(s * s + 15), 4), 0) AS sentiment, published_at::DATE AS day
FROM refreshed_articles LEFT JOIN sums USING (url), unnest(string_split(tickers, ',')) AS pieces(piece)
WHERE ticker <> '' AND published_at IS NOT NULL
