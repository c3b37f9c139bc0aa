-- The article of each entry of a configured feed, with its turn among the entries of its url and input.
-- uses: timed_entries
SELECT input, feed_seq, name AS source, left(coalesce(link, ''), 1024) AS url, left(coalesce(title, ''), 1024) AS title,
       published_at, left(coalesce(author, ''), 256) AS author, coalesce(summary, '') AS summary,
       row_number() OVER (same_url ORDER BY fetched_at, feed_seq, poll_id, entry_seq) AS turn,
       count(*) OVER same_url AS n_turns
FROM timed_entries JOIN feeds USING (feed_seq)
WINDOW same_url AS (PARTITION BY input, left(coalesce(link, ''), 1024))
