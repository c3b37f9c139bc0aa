-- The distinct entries of both inputs with their publication times.
-- uses: parse_feed_documents
WITH entries AS (
    SELECT DISTINCT 'entries' AS input, * FROM feed_entries
    UNION ALL BY NAME
    SELECT 'documents' AS input, * RENAME (document_id AS poll_id) FROM parse_feed_documents
), parts AS (
    SELECT text,
           regexp_extract(text, '^\s*(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*$',
                          ['date', 'clock', 'zone']) AS iso,
           regexp_extract(text, '^\s*(?:[A-Za-z]+, *)?(\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d(?::\d\d)?) '
                                || '([+-]\d{4}|GMT|UTC?|Z|[ECMP][SD]T)\s*$', ['time', 'zone']) AS mail,
           replace(iso['zone'] || mail['zone'], ':', '') AS zone_text
    FROM (SELECT DISTINCT unnest([published, updated]) AS text FROM entries)
), times AS (
    SELECT text,
           coalesce(try_strptime(trim(iso.date || ' ' || iso.clock), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']),
                    try_strptime(mail.time, ['%d %b %Y %H:%M:%S', '%d %b %Y %H:%M']))
           - to_minutes(CASE
               WHEN zone_text[1] IN ('+', '-')
                   THEN (zone_text[1] || '1')::INT * (60 * zone_text[2:3]::INT + zone_text[4:5]::INT)
               WHEN zone_text SIMILAR TO '[ECMP][SD]T'
                   THEN -60 * (4 + instr('ECMP', zone_text[1]) - (zone_text[2] = 'D')::INT)
               ELSE 0
           END) AS time
    FROM parts
)
SELECT entries.*, coalesce(p.time, u.time, fetched_at) AS published_at,
       CASE WHEN p.time IS NOT NULL THEN 'published' WHEN u.time IS NOT NULL THEN 'updated' ELSE 'fetched_at' END
           AS time_from
FROM entries LEFT JOIN times p ON p.text = published LEFT JOIN times u ON u.text = updated
