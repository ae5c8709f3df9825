SELECT
    run_name, sample_name, count(*) AS row_count, avg(outcome) AS class_prior,
    coalesce(avg(outcome) FILTER (predicted = 1), 0) AS precision_rate,
    coalesce(avg(predicted) FILTER (outcome = 1), 0) AS recall_rate,
    avg((predicted = outcome)::INT) AS accuracy
FROM labelled_scores
GROUP BY ALL
