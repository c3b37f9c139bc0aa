-- uses: phrase_matches
SELECT article_id, ticker, bool_or(kind = 'symbol') AS by_symbol, bool_or(kind = 'official') AS by_official,
       bool_or(kind = 'alias') AS by_alias, bool_or(without_body) AS without_body
FROM phrase_matches
GROUP BY ALL
