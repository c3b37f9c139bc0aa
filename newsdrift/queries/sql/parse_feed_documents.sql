-- uses: readable_documents
WITH entries AS (
    SELECT document_id, entry_seq::INT AS entry_seq, feed_seq, fetched_at, entry
    FROM readable_documents,
         unnest(regexp_extract_all(body, '(?s)<item>.*?</item>|<entry>.*?</entry>'))
             WITH ORDINALITY AS found(entry, entry_seq)
), raw AS (
    SELECT *, [
        regexp_extract(entry, '(?s)<link>(.*?)</link>', 1),
        regexp_extract(entry, '<link (?:rel="alternate" )?href="([^"]*)"(?: rel="alternate")?/>', 1),
        regexp_extract(entry, '(?s)<title>(.*?)</title>', 1),
        regexp_extract(entry, '(?s)<(?:pubDate|published)>(.*?)</', 1),
        regexp_extract(entry, '(?s)<(?:dc:date|updated)>(.*?)</', 1),
        regexp_extract(entry, '(?s)<author>(?:<name>)?(.*?)(?:</name>)?</author>', 1),
        regexp_extract(entry, '(?s)<dc:creator>(.*?)</dc:creator>', 1),
        regexp_extract(entry, '(?s)<(?:description|summary)>(.*?)</(?:description|summary)>', 1)
    ] AS fields
    FROM entries
), decoded AS (
    SELECT * REPLACE (list_transform(fields, lambda field: nullif(regexp_replace(
        array_to_string(list_transform(
            regexp_extract_all(field, '(?s)<!\[CDATA\[.*?\]\]>|&[^;]+;|[^<&]+'),
            lambda piece: CASE
                WHEN piece LIKE '<%' THEN piece[10:-4]
                WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT)
                WHEN piece LIKE '&%' THEN MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': ''''}[piece[2:-2]]
                ELSE piece
            END), ''),
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')) AS fields)
    FROM raw
)
SELECT document_id, entry_seq, feed_seq, fetched_at, coalesce(fields[1], fields[2]) AS link, fields[3] AS title,
       fields[4] AS published, fields[5] AS updated, coalesce(fields[6], fields[7]) AS author, fields[8] AS summary
FROM decoded
