-- uses: backdate_with_audit
SELECT id, if(moved, published_at - INTERVAL 1 DAY, published_at) AS published_at, moved
FROM (SELECT *, id IN (SELECT id FROM backdate_with_audit) AS moved FROM articles)
