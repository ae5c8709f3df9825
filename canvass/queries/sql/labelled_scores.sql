-- The logged scores that are probabilities and have a clear outcome.
SELECT run_name, sample_name, score_id, score, outcome, (score > 0.5)::INT AS predicted
FROM past_scores
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND outcome IN (0, 1)
