WITH placed AS (
    SELECT
        *,
        1 + 10 * (row_number() OVER (list ORDER BY score DESC, score_id) - 1) // count(*) OVER list
            AS decile,
        nullif(avg(outcome) OVER list, 0) AS base_rate,
        nullif(sum(outcome) OVER list, 0) AS all_responders,
        sum(outcome) OVER (list ORDER BY score DESC, score_id) AS captured
    FROM labelled_scores
    WINDOW list AS (PARTITION BY run_name, sample_name)
)
SELECT
    run_name, sample_name, decile::INT AS decile, count(*) AS row_count,
    sum(outcome)::BIGINT AS responders, avg(outcome) / max(base_rate) AS lift,
    max(captured) / max(all_responders) AS captured_share
FROM placed
GROUP BY ALL
