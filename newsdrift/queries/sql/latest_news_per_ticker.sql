-- uses: scored_tags
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id)::INT AS place,
       article_id, published_at, sentiment, left(coalesce(title, ''), 60) AS title_preview
FROM scored_tags
QUALIFY place <= 3
