-- uses: listed_tags
SELECT article_id, tag_no, ticker,
       tag_no > min(tag_no) OVER (PARTITION BY article_id, ticker) AS is_repeat,
       ticker IN (SELECT ticker FROM universe) AS in_universe
FROM listed_tags
