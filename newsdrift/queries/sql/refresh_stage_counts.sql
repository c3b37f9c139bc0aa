-- uses: refresh_all
WITH untagged AS (FROM refreshed_articles ANTI JOIN (FROM articles WHERE tickers <> '') USING (url))
SELECT 'ingest_documents' AS stage, 'inserted' AS metric, count(*) AS n
FROM refreshed_articles WHERE input = 'documents'
UNION ALL SELECT 'ingest_entries', 'inserted', count(*) FROM refreshed_articles WHERE input = 'entries'
UNION ALL SELECT 'tag', 'processed', count(*) FROM untagged
UNION ALL SELECT 'tag', 'updated', count(*) FROM untagged WHERE tickers <> ''
UNION ALL SELECT 'load_frames', 'inserted', count(*) FROM prices_after_frames WHERE is_new
UNION ALL SELECT 'load_frames', 'skipped_frames', count(*) FROM check_price_frames WHERE NOT accepted
UNION ALL SELECT 'load_downloads', 'inserted', count(*)
          FROM refreshed_prices ANTI JOIN prices_after_frames USING (ticker, date)
UNION ALL SELECT 'returns', 'rows', count(*) FROM refresh_all
UNION ALL SELECT 'returns', 'missing_time', count(*) FROM refreshed_articles WHERE published_at IS NULL
UNION ALL SELECT 'sentiment', 'scored', count(published_at) FROM refreshed_articles WHERE tickers <> ''
UNION ALL SELECT 'model', 'kept', count(ret_1d) FROM refresh_all
UNION ALL SELECT 'model', 'dropped', count(*) - count(ret_1d) FROM refresh_all
