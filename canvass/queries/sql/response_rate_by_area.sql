SELECT
    area_c, count(*) AS contacts, count(mortgage_id) AS linked,
    count(*) FILTER (target = 1) AS responders,
    count(*) FILTER (target = 0) AS refusers,
    avg(target) FILTER (target >= 0) AS response_rate
FROM link_for_training
GROUP BY ALL
