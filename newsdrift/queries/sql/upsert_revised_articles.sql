-- uses: articles_after_entries
WITH compared AS (
    SELECT old.*, new,
           new.url IS NOT NULL AND [new.title, new.author, new.summary]
               <> [coalesce(old.title, ''), coalesce(old.author, ''), coalesce(old.summary, '')] AS differs
    FROM articles_after_entries old
    LEFT JOIN (FROM candidate_articles WHERE input = 'entries' AND turn = n_turns) new ON new.url = old.url
)
SELECT url, source, published_at,
       if(differs, new.title, title) AS title,
       if(differs, new.author, author) AS author,
       if(differs, new.summary, summary) AS summary,
       CASE WHEN is_new THEN 'inserted' WHEN differs THEN 'updated' ELSE 'unchanged' END AS outcome
FROM compared
