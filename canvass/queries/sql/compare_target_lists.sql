WITH scored AS (
    SELECT
        campaign_id, p.predicted AS previous_response, c.predicted AS current_response,
        p.probability AS previous_probability, c.probability AS current_probability
    FROM saved_model_scores AS p
    JOIN saved_model_scores AS c USING (side, row_id, is_whole)
    JOIN link_for_scoring ON row_id = mortgage_id
    WHERE p.model_name = 'previous' AND c.model_name = 'current' AND side = 'scoring' AND is_whole
)
SELECT
    previous_response, current_response,
    count(current_probability) AS customers, count(campaign_id) AS linked,
    avg(previous_probability) AS mean_previous, avg(current_probability) AS mean_current
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS combinations (previous_response, current_response)
LEFT JOIN scored USING (previous_response, current_response)
GROUP BY ALL
