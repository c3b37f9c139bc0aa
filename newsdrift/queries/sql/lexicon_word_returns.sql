-- uses: build_model_dataset
WITH usage AS (
    SELECT token, valence, count(article_id) AS n_occurrences, count(DISTINCT article_id) AS n_articles
    FROM lexicon LEFT JOIN article_words USING (token)
    GROUP BY ALL
)
SELECT usage.*, count(ret_1d) AS n_rows, avg(ret_1d) AS mean_ret_1d, avg((ret_1d > 0)::INT) AS share_up
FROM usage
LEFT JOIN (SELECT DISTINCT article_id, token FROM article_words) USING (token)
LEFT JOIN build_model_dataset USING (article_id)
GROUP BY ALL
