SELECT id AS article_id,
       trim(regexp_replace(
           lower(translate(nfc_normalize(concat_ws(' ', title, summary, text)), '‘’“”–—', '''''""--')),
           '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS search_text,
       trim(regexp_replace(
           lower(translate(nfc_normalize(concat_ws(' ', title, summary)), '‘’“”–—', '''''""--')),
           '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS short_text
FROM articles
