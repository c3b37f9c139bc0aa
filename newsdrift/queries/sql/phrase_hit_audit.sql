-- uses: phrase_matches
WITH dictionary AS (
    SELECT *, count(*) OVER (PARTITION BY phrase) AS n_tickers
    FROM (SELECT DISTINCT ticker, phrase FROM ticker_phrases)
), hits AS (
    SELECT *, count(*) OVER (PARTITION BY article_id, ticker) AS n_phrases
    FROM (SELECT DISTINCT article_id, ticker, phrase FROM phrase_matches)
)
SELECT ticker, phrase, count(article_id) AS n_articles, count(*) FILTER (n_phrases = 1) AS n_only_evidence, n_tickers
FROM dictionary LEFT JOIN hits USING (ticker, phrase)
GROUP BY ALL
