SELECT
    feature, level_text, count(*) AS contacts, sum(target)::BIGINT AS responders,
    avg(target) AS response_rate,
    avg(target) / nullif((SELECT avg(target) FROM training_features), 0) AS lift
FROM feature_cells
WHERE side = 'training' AND kind = 'indicator'
GROUP BY feature, level_text
