SELECT
    town, customers, count(post_town) AS lookup_rows, count(DISTINCT postcode_area) AS areas,
    CASE
        WHEN areas = 1 THEN 'one_area'
        WHEN areas > 1 THEN 'several_areas'
        WHEN upper(trim(town, ' ')) IN (
            SELECT post_town FROM post_towns WHERE postcode_area IS NOT NULL
        ) THEN 'spelling'
        ELSE 'unknown'
    END AS status
FROM (SELECT town, count(*) AS customers FROM mortgage GROUP BY ALL)
LEFT JOIN post_towns ON town = post_town
GROUP BY town, customers
