WITH RECURSIVE given AS (
    SELECT {is_opinion: is_opinion, article_id: id} AS article, concat_ws(' ', title, summary) AS wording
    FROM (SELECT false AS is_opinion, * FROM articles UNION ALL SELECT true, * FROM opinion_articles)
    WHERE tickers <> '' AND published_at IS NOT NULL
), texts AS MATERIALIZED (
    SELECT article, string_agg(coalesce(' ' || description || ' ', run), '' ORDER BY place) AS text
    FROM (SELECT article, run, place
          FROM given,
               unnest(regexp_extract_all(wording || ' ', '(?s)[A-Za-z ]+|.')) WITH ORDINALITY AS runs(run, place))
    LEFT JOIN emoji ON symbol = run
    GROUP BY article
), pieces AS MATERIALIZED (
    SELECT article, position, if(length(stripped) < 3, piece, stripped) AS written
    FROM (SELECT article, position, piece, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS stripped
          FROM texts,
               unnest(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+')) WITH ORDINALITY AS cut(piece, position))
), phrases AS (
    SELECT *, len(string_split(phrase, ' ')) AS size
    FROM (SELECT phrase, valence, NULL AS kind FROM idioms
          UNION ALL SELECT unnest(['kind of', 'sort of', 'just enough']), NULL, 'dampener')
), matches AS MATERIALIZED (
    SELECT article, position - place + 1 AS start, size, phrase
    FROM pieces
    JOIN (SELECT phrase, size, token, place
          FROM phrases, unnest(string_split(phrase, ' ')) WITH ORDINALITY AS parts(token, place))
        ON token = lower(written)
    GROUP BY ALL
    HAVING count(*) = size
), chosen AS (
    SELECT DISTINCT article, 0::BIGINT AS start, 1::BIGINT AS size, '' AS phrase FROM matches
    UNION ALL
    SELECT matches.*
    FROM chosen JOIN matches ON matches.article = chosen.article AND matches.start >= chosen.start + chosen.size
    QUALIFY row_number() OVER (PARTITION BY matches.article ORDER BY matches.start, matches.size DESC) = 1
), fused AS (
    SELECT pieces.article, coalesce(start, position) AS first_position, phrase,
           string_agg(written, ' ' ORDER BY position) AS whole
    FROM pieces LEFT JOIN chosen ON chosen.article = pieces.article AND position >= start AND position < start + size
    GROUP BY ALL
), words AS (
    SELECT article, first_position AS position, lower(whole) AS token,
           regexp_matches(whole, '\p{Lu}') AND NOT regexp_matches(whole, '\p{Ll}') AS is_upper,
           if(phrase IS NULL, lexicon.valence, phrases.valence) AS valence,
           if(phrase IS NULL, coalesce(rule_words.kind, if(contains(lower(whole), 'n''t'), 'negation', NULL)),
              phrases.kind) AS kind
    FROM fused
    LEFT JOIN phrases USING (phrase)
    LEFT JOIN lexicon ON lexicon.token = lower(whole)
    LEFT JOIN rule_words ON word = lower(whole)
), acting AS (
    SELECT *, {
        token: token,
        is_lexical: valence IS NOT NULL,
        negates: valence IS NULL AND kind IS NOT DISTINCT FROM 'negation',
        push: CASE WHEN valence IS NOT NULL THEN 0 WHEN kind = 'booster' THEN 1
                   WHEN kind = 'dampener' THEN -1 ELSE 0 END
              * if(is_upper AND mixed_case, 1.026, 0.293)::DOUBLE
    } AS actor
    FROM (SELECT *, NOT bool_and(is_upper) OVER (PARTITION BY article) AS mixed_case FROM words)
), context AS (
    SELECT *, min(position) FILTER (token = 'but') OVER (PARTITION BY article) AS but_position,
           lag(actor, 1) OVER in_order AS w1, lag(actor, 2) OVER in_order AS w2, lag(actor, 3) OVER in_order AS w3
    FROM acting
    WINDOW in_order AS (PARTITION BY article ORDER BY position)
), valued AS (
    SELECT article,
           valence * if('no' IN (w1.token, w2.token) OR (w3.token = 'no' AND w1.token IN ('or', 'nor')), -0.74, 1)
               AS base,
           base + sign(base) * if(is_upper AND mixed_case, 0.733, 0) AS v0,
           (v0 + sign(v0) * coalesce(w1.push, 0)) * if(w1.negates, -0.74, 1) AS v1,
           (v1 + sign(v1) * coalesce(w2.push, 0) * 0.95) * CASE
               WHEN w2.negates IS NOT TRUE OR (w2.token = 'without' AND w1.token = 'doubt') THEN 1
               WHEN w2.token = 'never' AND w1.token IN ('so', 'this') THEN 1.25
               ELSE -0.74
           END AS v2,
           (v2 + sign(v2) * coalesce(w3.push, 0) * 0.9) * CASE
               WHEN w3.negates IS NOT TRUE OR (w3.token = 'without' AND 'doubt' IN (w1.token, w2.token)) THEN 1
               WHEN w3.token = 'never' AND list_has_any([w1.token, w2.token], ['so', 'this']) THEN 1.25
               ELSE -0.74
           END AS v3,
           v3 * if(w1.token = 'least' AND NOT w1.is_lexical AND coalesce(w2.token, '') NOT IN ('at', 'very'), -0.74, 1)
              * CASE WHEN position < but_position THEN 0.5 WHEN position > but_position THEN 1.5 ELSE 1 END AS value
    FROM context
    WHERE valence IS NOT NULL AND coalesce(kind, '') NOT IN ('booster', 'dampener')
), sums AS (
    SELECT article, round(coalesce(total, 0), 10) AS plain,
           len(regexp_extract_all(text, '!')) AS exclamations, len(regexp_extract_all(text, '\?')) AS questions,
           plain + sign(plain) * (0.292 * least(exclamations, 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS s
    FROM texts LEFT JOIN (SELECT article, sum(value) AS total FROM valued GROUP BY article) USING (article)
)
SELECT article.is_opinion, article.article_id, round(s / sqrt(s * s + 15), 4) + 0.0 AS sentiment FROM sums
