-- Every article once for each of its distinct tags.
-- uses: listed_tags
SELECT DISTINCT article_id, ticker, published_at, day FROM listed_tags
