-- Every starting row of the training link, with its rank among the rows of its campaign key and,
-- for the first of those, among the claims on its customer.
WITH choices AS (
    SELECT
        campaign_id, mortgage_id, area_c, age_diff, target, created_account, full_name, birth_date,
        coalesce(title_match_flag, 0) AS title_match_flag,
        row_number() OVER (
            PARTITION BY first_name, last_name, company_email
            ORDER BY area_c, age_diff, coalesce(title_match_flag, 0) DESC, campaign_id, mortgage_id
        ) AS key_rank
    FROM campaign
    JOIN prepare_campaign USING (campaign_id)
    LEFT JOIN candidate_pairs USING (campaign_id)
    LEFT JOIN mortgage_keys USING (mortgage_id)
)
SELECT
    *,
    key_rank = 1 AND (mortgage_id IS NULL OR row_number() OVER (
        claims ORDER BY area_c, age_diff, title_match_flag DESC, campaign_id, mortgage_id
    ) = 1) AS survives,
    count(*) OVER claims AS claim_count
FROM choices
WINDOW claims AS (PARTITION BY key_rank, mortgage_id IS NULL, full_name, birth_date)
