SELECT
    run_name, count(valid) AS scored, count(*) - count(valid) AS rejected,
    count(*) FILTER (valid > 0.5) AS targeted,
    max(valid) AS max_score, printf('%.6f', abs(max(valid))) AS max_text
FROM (SELECT run_name, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS valid FROM past_scores)
GROUP BY run_name
