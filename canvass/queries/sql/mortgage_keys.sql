-- The natural key of each mortgage row.
SELECT mortgage_id, full_name, birth_date
FROM mortgage JOIN parse_birth_dates USING (mortgage_id)
