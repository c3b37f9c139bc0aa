-- uses: article_words
WITH words AS (
    SELECT article_id, position, token, valence, kind,
           regexp_matches(written, '\p{Lu}') AND NOT regexp_matches(written, '\p{Ll}') AS is_upper,
           CASE WHEN valence IS NULL AND kind = 'booster' THEN 0.293
                WHEN valence IS NULL AND kind = 'dampener' THEN -0.293 ELSE 0 END::DOUBLE AS push,
           if(valence IS NULL AND kind = 'negation', -0.74, 1)::DOUBLE AS factor
    FROM article_words LEFT JOIN lexicon USING (token) LEFT JOIN rule_words ON word = token
), context AS (
    SELECT *, NOT bool_and(is_upper) OVER whole AS mixed_case,
           min(position) FILTER (token = 'but') OVER whole AS but_position,
           [lag(push, 1, 0) OVER in_order, lag(push, 2, 0) OVER in_order, lag(push, 3, 0) OVER in_order] AS pushes,
           [lag(factor, 1, 1) OVER in_order, lag(factor, 2, 1) OVER in_order, lag(factor, 3, 1) OVER in_order]
               AS factors
    FROM words
    WINDOW whole AS (PARTITION BY article_id), in_order AS (PARTITION BY article_id ORDER BY position)
), valued AS (
    SELECT article_id,
           valence + sign(valence) * if(is_upper AND mixed_case, 0.733, 0) AS v0,
           (v0 + sign(v0) * pushes[1]) * factors[1] AS v1,
           (v1 + sign(v1) * pushes[2] * 0.95) * factors[2] AS v2,
           (v2 + sign(v2) * pushes[3] * 0.9) * factors[3] AS v3,
           v3 * CASE WHEN position < but_position THEN 0.5 WHEN position > but_position THEN 1.5 ELSE 1 END AS value
    FROM context
    WHERE valence IS NOT NULL AND coalesce(kind, '') NOT IN ('booster', 'dampener')
), sums AS (
    SELECT article_id, round(coalesce(sum(value), 0), 10) AS plain,
           len(regexp_extract_all(text, '!')) AS exclamations, len(regexp_extract_all(text, '\?')) AS questions
    FROM scorable_articles LEFT JOIN valued USING (article_id)
    GROUP BY article_id, text
)
SELECT article_id, round(s / sqrt(s * s + 15), 4) + 0.0 AS sentiment
FROM (
    SELECT article_id, plain + sign(plain) * (0.292 * least(exclamations, 4)
           + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS s
    FROM sums
)
