-- uses: build_model_dataset
SELECT round(threshold * 10000)::INT AS threshold_bp,
       count(*) FILTER (sentiment >= threshold AND ret_1d > 0) AS true_pos,
       count(*) FILTER (sentiment >= threshold AND ret_1d <= 0) AS false_pos,
       true_pos / nullif(count(*) FILTER (ret_1d > 0), 0) AS tpr,
       false_pos / nullif(count(*) FILTER (ret_1d <= 0), 0) AS fpr,
       avg(((sentiment >= threshold) = (ret_1d > 0))::INT) AS accuracy
FROM (SELECT DISTINCT sentiment AS threshold FROM build_model_dataset), build_model_dataset
GROUP BY threshold
