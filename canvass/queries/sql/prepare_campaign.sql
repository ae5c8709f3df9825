WITH codes AS (
    SELECT
        *,
        regexp_replace(postcode, '[\t-\r\x{85}\p{Z}]', '', 'g') AS compact,
        regexp_full_match(compact, '[A-Za-z]{1,2}[0-9][A-Za-z0-9]?[0-9][A-Za-z]{2}') AS is_valid,
        CASE WHEN is_valid THEN upper(compact) END AS code
    FROM campaign
)
SELECT
    campaign_id, first_name AS first_name_c, last_name AS last_name_c,
    regexp_extract(code, '[A-Z]+') AS area_c,
    code[:-4] AS outer_code_c,
    CASE created_account WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 ELSE -1 END AS target
FROM codes
