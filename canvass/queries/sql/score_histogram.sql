WITH valid AS (
    SELECT run_name, score FROM past_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
), spans AS (
    SELECT
        run_name, if(min(score) = max(score), 0.5, 0) AS padding,
        min(score) - padding AS low, max(score) + padding AS high, (high - low) / 10 AS width
    FROM valid GROUP BY run_name
), bins AS (
    SELECT
        run_name, n::INT AS bin_no, low + (n - 1) * width AS lower_edge,
        if(n = 10, high, low + n * width) AS upper_edge
    FROM spans, range(1, 11) AS numbers (n)
)
SELECT bins.*, count(score) AS row_count
FROM bins LEFT JOIN valid
    ON bins.run_name = valid.run_name
    AND score >= lower_edge AND (score < upper_edge OR bin_no = 10)
GROUP BY ALL
