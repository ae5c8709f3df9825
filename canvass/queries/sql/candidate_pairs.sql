WITH pairs AS (
    SELECT DISTINCT
        campaign_id, mortgage_id, area_c AS area,
        abs(m.age::BIGINT - c.age) AS age_diff,
        if(m.name_title = c.name_title, 1, 0) AS title_match_flag
    FROM campaign AS c
    JOIN prepare_campaign USING (campaign_id)
    JOIN prepare_mortgage AS m
        ON c.first_name = m.first_name AND c.last_name = m.last_name AND area_c = postcode_area
)
SELECT *, row_number() OVER (
    PARTITION BY campaign_id ORDER BY age_diff, title_match_flag DESC, mortgage_id
)::INT AS choice_no
FROM pairs
