-- uses: build_returns_dataset
SELECT * FROM build_returns_dataset ORDER BY ticker, published_at, article_id LIMIT 15
