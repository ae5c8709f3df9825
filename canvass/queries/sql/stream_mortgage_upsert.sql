SELECT mortgage_id, full_name, birth_date, town, salary_band, count(*) OVER customer AS rows_seen
FROM mortgage JOIN parse_birth_dates USING (mortgage_id)
WINDOW customer AS (PARTITION BY full_name, birth_date)
QUALIFY row_number() OVER (customer ORDER BY recorded_at DESC NULLS LAST, mortgage_id DESC) = 1
