-- DuckDB's edit distance counts bytes, so a single edit is spelt out in characters.
WITH contacts AS (
    SELECT
        campaign_id, age, area_c AS area,
        nullif(lower(nfc_normalize(trim(first_name, ' '))), '') AS given,
        nullif(lower(nfc_normalize(trim(last_name, ' '))), '') AS a
    FROM campaign JOIN prepare_campaign USING (campaign_id)
    ANTI JOIN candidate_pairs USING (campaign_id)
), customers AS (
    SELECT DISTINCT
        mortgage_id, age, postcode_area AS area,
        nullif(lower(nfc_normalize(trim(first_name, ' '))), '') AS given,
        nullif(lower(nfc_normalize(trim(last_name, ' '))), '') AS b
    FROM prepare_mortgage
)
SELECT
    campaign_id, mortgage_id, (a <> b)::INT AS edits,
    abs(customers.age::BIGINT - contacts.age) AS age_diff
FROM contacts JOIN customers USING (area, given)
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (
        substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2)
    )
    FOR i IN range(length(a) + 1)
])
