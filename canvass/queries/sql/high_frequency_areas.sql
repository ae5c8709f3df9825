WITH places AS (
    SELECT area_c, row_number() OVER (ORDER BY count(*) DESC, area_c)::INT AS place
    FROM prepare_campaign WHERE area_c IS NOT NULL GROUP BY area_c QUALIFY place <= 10
)
SELECT
    if(place IS NULL, 'Others', area_c) AS area_group, place, count(*) AS contacts,
    count(*) / (SELECT count(*) FROM campaign) AS contact_share
FROM prepare_campaign LEFT JOIN places USING (area_c)
GROUP BY 1, 2
