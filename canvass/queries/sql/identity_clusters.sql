WITH RECURSIVE across AS (
    SELECT campaign_id, mortgage_id FROM candidate_pairs WHERE age_diff <= 1
), ties (from_table, from_id, to_table, to_id) AS (
    SELECT 'campaign', a.campaign_id, 'campaign', b.campaign_id
    FROM campaign AS a JOIN campaign AS b USING (first_name, last_name, company_email)
    UNION ALL
    SELECT 'mortgage', a.mortgage_id, 'mortgage', b.mortgage_id
    FROM mortgage_keys AS a JOIN mortgage_keys AS b USING (full_name, birth_date)
    UNION ALL
    SELECT 'campaign', campaign_id, 'mortgage', mortgage_id FROM across
    UNION ALL
    SELECT 'mortgage', mortgage_id, 'campaign', campaign_id FROM across
), reach (source_table, row_id, from_table, from_id) AS (
    (
        SELECT 'campaign', campaign_id, 'campaign', campaign_id FROM campaign
        UNION ALL
        SELECT 'mortgage', mortgage_id, 'mortgage', mortgage_id FROM mortgage
    )
    UNION
    SELECT source_table, row_id, to_table, to_id FROM reach JOIN ties USING (from_table, from_id)
)
SELECT
    source_table, row_id,
    min(from_id) FILTER (from_table = 'campaign') AS first_campaign_id,
    min(from_id) FILTER (from_table = 'mortgage') AS first_mortgage_id,
    count(*) AS cluster_size
FROM reach
GROUP BY ALL
