WITH winners AS (
    SELECT article_id, fix_id, try_cast(rtrim(new_time, 'Z') AS TIMESTAMP) AS fixed_time
    FROM date_fixes
    WHERE regexp_full_match(new_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?)?')
      AND fixed_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY entered_at DESC, fix_id DESC) = 1
)
SELECT id, published_at AS published_before, coalesce(fixed_time, published_at) AS published_at, fix_id
FROM articles LEFT JOIN winners ON article_id = id
