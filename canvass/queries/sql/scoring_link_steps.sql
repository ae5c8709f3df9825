-- Every starting row of the scoring link, with its rank among the rows of its mortgage key and,
-- for the first of those, the customer who keeps its contact.
WITH starts AS (
    SELECT
        a.mortgage_id, p.campaign_id, postcode_area, age_diff,
        coalesce(title_match_flag, 0) AS title_match_flag
    FROM (SELECT DISTINCT mortgage_id, postcode_area FROM prepare_mortgage) AS a
    LEFT JOIN candidate_pairs AS p ON a.mortgage_id = p.mortgage_id AND postcode_area = area
), choices AS (
    SELECT
        starts.*, full_name, birth_date, first_name, last_name, company_email,
        row_number() OVER customer AS key_rank,
        first_value(mortgage_id) OVER customer AS key_winner
    FROM starts JOIN mortgage_keys USING (mortgage_id) LEFT JOIN campaign USING (campaign_id)
    WINDOW customer AS (
        PARTITION BY full_name, birth_date
        ORDER BY postcode_area, age_diff, title_match_flag DESC, mortgage_id, campaign_id
    )
)
SELECT
    *,
    first_value(mortgage_id) OVER (
        PARTITION BY key_rank, first_name, last_name, company_email
        ORDER BY postcode_area, age_diff, title_match_flag DESC, mortgage_id, campaign_id
    ) AS claim_winner,
    key_rank = 1 AND (campaign_id IS NULL OR claim_winner = mortgage_id) AS survives
FROM choices
