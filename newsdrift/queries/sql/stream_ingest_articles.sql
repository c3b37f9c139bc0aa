-- uses: unseen_articles
SELECT url, source, title, published_at, author, summary FROM unseen_articles WHERE input = 'entries'
