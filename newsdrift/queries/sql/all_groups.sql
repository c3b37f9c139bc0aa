-- The outcomes, and a row of nulls for each horizon and label without any.
-- uses: outcomes
SELECT *
FROM (FROM unnest([1, 2, 5]) AS horizons(horizon), unnest(['Negative', 'Neutral', 'Positive']) AS labels(label))
LEFT JOIN outcomes USING (horizon, label)
