SELECT
    'campaign' AS source_table, min(campaign_id) AS first_id, max(campaign_id) AS last_id,
    count(*) AS row_count, count(DISTINCT version) AS versions
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (campaign_id, contacted_at))) AS version FROM campaign)
GROUP BY first_name, last_name, company_email
HAVING count(*) > 1
UNION ALL
SELECT 'mortgage', min(mortgage_id), max(mortgage_id), count(*), count(DISTINCT version)
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (mortgage_id, recorded_at))) AS version FROM mortgage)
JOIN parse_birth_dates USING (mortgage_id)
GROUP BY full_name, birth_date
HAVING count(*) > 1
