-- uses: unseen_articles
WITH entries AS (FROM timed_entries WHERE input = 'documents'), counted AS (
    SELECT feed_seq, name,
           (SELECT count(DISTINCT document_id) FROM feed_documents WHERE feed_seq = f.feed_seq) AS n_documents,
           (SELECT count(*) FROM readable_documents WHERE feed_seq = f.feed_seq) AS n_readable,
           (SELECT count(*) FROM entries WHERE feed_seq = f.feed_seq) AS n_entries,
           (SELECT count(*) FROM entries WHERE feed_seq = f.feed_seq AND link IS NULL) AS n_without_link,
           (SELECT count(*) FROM entries WHERE feed_seq = f.feed_seq AND time_from = 'fetched_at') AS n_without_time,
           (SELECT count(*) FROM unseen_articles WHERE feed_seq = f.feed_seq AND input = 'documents') AS n_inserted,
           (SELECT max(fetched_at) FROM readable_documents WHERE feed_seq = f.feed_seq) AS last_readable_at
    FROM feeds f
)
SELECT feed_seq, name, n_documents, n_documents - n_readable AS n_unreadable, n_entries, n_without_link,
       n_without_time, n_inserted, n_entries - n_inserted AS n_ignored, last_readable_at
FROM counted
