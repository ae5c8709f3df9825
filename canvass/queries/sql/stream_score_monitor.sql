SELECT
    run_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS scored,
    count(*) FILTER (score > 0.5) AS targeted, avg(score) AS mean_score,
    count(*) FILTER (outcome IN (0, 1)) AS labelled,
    avg(((score > 0.5)::INT = outcome)::INT) FILTER (outcome IN (0, 1)) AS accuracy
FROM past_scores
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY ALL
