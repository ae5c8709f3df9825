WITH incomplete AS (
    SELECT feed FROM check_file_columns WHERE stage = 'score' AND missing_columns <> ''
), counts (check_name, violations) AS (
    SELECT 'campaign_columns', count(*) FROM incomplete WHERE feed = 'campaign'
    UNION ALL
    SELECT 'mortgage_columns', count(*) FROM incomplete WHERE feed = 'mortgage'
    UNION ALL
    SELECT 'campaign_key', count(*) - count(DISTINCT (first_name, last_name, company_email))
    FROM campaign
    UNION ALL
    SELECT 'mortgage_key', count(*) - count(DISTINCT (full_name, birth_date)) FROM mortgage_keys
    UNION ALL
    SELECT 'no_response_column', count(*) FROM check_file_columns WHERE leaks_response
    UNION ALL
    SELECT 'matrix_parity', count(*) FROM check_matrix_parity WHERE status <> 'same'
    UNION ALL
    SELECT 'no_missing_values', count(*)
    FROM feature_cells WHERE side = 'scoring' AND kind = 'numeric' AND is_missing
)
SELECT *, violations = 0 AS passed FROM counts
