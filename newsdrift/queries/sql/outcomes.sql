-- The rows of the model dataset once for each horizon at which they have a return, with their label.
-- uses: build_model_dataset
SELECT *
FROM (
    SELECT unnest([1, 2, 5]) AS horizon, ['Negative', 'Neutral', 'Positive'][sign(sentiment) + 2] AS label,
           article_id, ticker, published_at, sentiment, unnest([ret_1d, ret_2d, ret_5d]) AS forward_return
    FROM build_model_dataset
)
WHERE forward_return IS NOT NULL
