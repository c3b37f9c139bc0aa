-- uses: retag_all_articles
SELECT id, CASE WHEN processed THEN tickers ELSE old_tickers END AS tickers, processed, processed AND changed AS changed
FROM (SELECT *, coalesce(old_tickers, '') = '' AS processed FROM retag_all_articles)
