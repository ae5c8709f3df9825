SELECT
    line_id, file_id, status,
    cells['name_title'] AS name_title_c,
    cells['first_name'] AS first_name_c,
    cells['last_name'] AS last_name_c,
    cells['company_email'] AS company_email_c,
    cells['postcode'] AS postcode_c,
    cells['age']::INT AS age_c,
    cells['marital_status'] AS marital_status_c,
    cells['education'] AS education_c,
    cells['job_title'] AS job_title_c,
    cells['interested_insurance']::INT AS interested_insurance_c,
    cells['occupation_level']::INT AS occupation_level_c,
    cells['education_num']::INT AS education_num_c,
    cells['familiarity_fb']::INT AS familiarity_fb_c,
    cells['view_fb']::INT AS view_fb_c,
    cells['created_account'] AS created_account_c
FROM delivered_lines
WHERE feed = 'campaign' AND status <> 'blank'
