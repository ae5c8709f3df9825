WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY campaign_id IS NULL, age_diff, title_match_flag DESC, postcode_area, mortgage_id,
            campaign_id
    ) AS place
    FROM scoring_link_steps
), kept AS (
    SELECT * FROM placed QUALIFY place = min(place) OVER (PARTITION BY full_name, birth_date)
), judged AS (
    SELECT *, place = min(place) OVER (PARTITION BY first_name, last_name, company_email) AS wins
    FROM kept
)
SELECT
    mortgage_id, CASE WHEN wins THEN campaign_id END AS campaign_id, postcode_area,
    CASE
        WHEN judged.campaign_id IS NULL THEN 'no_candidate'
        WHEN wins THEN 'linked'
        ELSE 'lost_contact'
    END AS link_status
FROM judged
