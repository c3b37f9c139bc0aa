-- The distinct documents that open and close as a feed and have no stray ampersand. SQL has no XML parser,
-- so this knows only the ways in which polled documents break in practice.
SELECT DISTINCT *
FROM feed_documents
WHERE regexp_full_match(body, '(?s)(<\?xml[^>]*>)?\s*(<rss[\s>].*</rss>|<feed[\s>].*</feed>)\s*')
  AND NOT contains(
      regexp_replace(body, '(?s)<!\[CDATA\[.*?\]\]>|&(amp|lt|gt|quot|apos|#\d+|#x[0-9a-fA-F]+);', '', 'g'), '&')
