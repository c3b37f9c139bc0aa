-- The article store after loading the documents, without ids.
-- uses: unseen_articles
SELECT * EXCLUDE (id), false AS is_new FROM articles
UNION ALL
SELECT * EXCLUDE (input, feed_seq), '', '', true FROM unseen_articles WHERE input = 'documents'
