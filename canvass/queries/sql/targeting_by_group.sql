WITH used AS (
    SELECT
        run_name, sex, religion, race, native_country, (score > 0.5)::INT AS predicted,
        avg(predicted) OVER (PARTITION BY run_name) AS overall
    FROM past_scores JOIN mortgage USING (mortgage_id)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT
    run_name, feature, level_text, count(*) AS scored, sum(predicted)::BIGINT AS targeted,
    avg(predicted) AS target_rate, avg(predicted) / nullif(max(overall), 0) AS rate_ratio
FROM used UNPIVOT INCLUDE NULLS (level_text FOR feature IN (sex, religion, race, native_country))
GROUP BY ALL
