-- uses: refreshed_tags
SELECT url, ticker, source, published_at, sentiment, ['Negative', 'Neutral', 'Positive'][sign(sentiment) + 2] AS label
FROM refreshed_tags
WHERE input = 'documents'
