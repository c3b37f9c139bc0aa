SELECT source, count(*) AS n_articles, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS place
FROM articles
GROUP BY source
