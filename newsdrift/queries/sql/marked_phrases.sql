-- The phrases with a line break at each end and at each word boundary within. A text that is marked at its
-- word boundaries in the same way contains such a pattern exactly where the phrase matches.
-- uses: ticker_phrases
SELECT *,
       chr(10) || trim(regexp_replace(phrase, '[\pL\pN_]+', chr(10) || '\0' || chr(10), 'g'), chr(10)) || chr(10)
           AS pattern
FROM ticker_phrases
