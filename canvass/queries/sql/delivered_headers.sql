-- Each delivered file with the names in its header and the standard names of its feed.
SELECT
    file_id, feed, stage,
    CASE WHEN regexp_full_match(header_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] ELSE [] END AS names,
    CASE feed WHEN 'mortgage' THEN [
        'full_name', 'dob', 'town', 'salary_band', 'years_with_employer',
        'months_with_employer', 'hours_per_week', 'demographic_characteristic', 'capital_gain',
        'capital_loss', 'sex', 'religion', 'race', 'native_country', 'workclass', 'relationship'
    ] ELSE [
        'name_title', 'first_name', 'last_name', 'company_email', 'postcode', 'age',
        'marital_status', 'education', 'job_title', 'interested_insurance', 'occupation_level',
        'education_num', 'familiarity_fb', 'view_fb', 'created_account'
    ] END AS standard
FROM csv_files
WHERE feed IN ('mortgage', 'campaign')
