-- By the rank-sum formula, with tied rows sharing the mean of their ranks.
WITH ranked AS (
    SELECT
        run_name, sample_name, outcome,
        rank() OVER (PARTITION BY run_name, sample_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, sample_name, score) - 1) / 2 AS by_score,
        rank() OVER (PARTITION BY run_name, sample_name ORDER BY predicted)
            + (count(*) OVER (PARTITION BY run_name, sample_name, predicted) - 1) / 2 AS by_label
    FROM labelled_scores
)
SELECT
    run_name, sample_name, sum(outcome)::BIGINT AS positives, sum(1 - outcome)::BIGINT AS negatives,
    (avg(by_score) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc_score,
    (avg(by_label) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc_label
FROM ranked
GROUP BY run_name, sample_name
