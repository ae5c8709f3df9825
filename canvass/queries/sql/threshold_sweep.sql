SELECT
    run_name, sample_name, pct::INT AS threshold_pct,
    count(*) FILTER (score > pct / 100) AS targeted,
    count(*) FILTER (score > pct / 100 AND outcome = 1) AS responders,
    coalesce(responders / nullif(targeted, 0), 0) AS precision_rate,
    coalesce(responders / nullif(sum(outcome), 0), 0) AS recall_rate
FROM labelled_scores, range(5, 100, 5) AS cutoffs (pct)
GROUP BY run_name, sample_name, pct
