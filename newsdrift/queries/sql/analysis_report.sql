-- uses: build_model_dataset
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       min(published_at) AS first_published, max(published_at) AS last_published,
       count(ret_1d) AS n_1d, if(n_1d > 2, nullif(corr(sentiment, ret_1d), 'NaN'), NULL) AS corr_1d,
       count(ret_2d) AS n_2d, if(n_2d > 2, nullif(corr(sentiment, ret_2d), 'NaN'), NULL) AS corr_2d,
       count(ret_5d) AS n_5d, if(n_5d > 2, nullif(corr(sentiment, ret_5d), 'NaN'), NULL) AS corr_5d,
       count(*) FILTER (sentiment < 0) AS n_negative, count(*) FILTER (sentiment = 0) AS n_neutral,
       count(*) FILTER (sentiment > 0) AS n_positive
FROM build_model_dataset
