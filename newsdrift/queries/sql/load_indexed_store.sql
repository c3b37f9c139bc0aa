-- The stored article of every url of the entries, after these were loaded.
-- uses: articles_after_entries, candidate_articles
SELECT url, source, title, published_at, is_new
FROM articles_after_entries
WHERE url IN (SELECT url FROM candidate_articles WHERE input = 'entries')
