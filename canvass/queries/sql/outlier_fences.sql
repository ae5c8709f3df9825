SELECT
    feature, count(number) AS value_count,
    quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM model_features
LEFT JOIN (SELECT feature, number FROM feature_cells WHERE side = 'training') USING (feature)
WHERE kind = 'numeric'
GROUP BY feature
