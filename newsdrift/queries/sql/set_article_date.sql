SELECT id, if(id = 10, TIMESTAMP '2025-10-02 12:00:00', published_at) AS published_at, id = 10 AS updated
FROM articles
