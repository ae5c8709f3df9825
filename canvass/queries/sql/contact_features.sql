-- The lists are the preset's kept areas, education groups and flagged job titles.
SELECT
    campaign_id,
    if(area_c IN ('EH', 'SN', 'LS', '148', 'OX', 'BS', 'S', 'LE', 'SR', 'WLN'), area_c, 'Others')
        AS area_group_c,
    if(marital_status NOT LIKE 'Married%', 0, 1) AS married_flg1,
    CASE
        WHEN education IN (
            'Preschool', 'SN', '1st-4th', '5th-6th', '7th-8th', '9th', '10th', '11th',
            'Prof-school', 'WLN'
        ) THEN 'some_school'
        WHEN education IN ('Assoc-voc', 'Assoc-acdm') THEN 'assoc'
        ELSE education
    END AS edu_group_c,
    if(education IN ('HS-grad', 'Masters', 'Doctorate'), 1, 0) AS edu_grad_plus_fg,
    if(education IN ('Masters', 'Doctorate'), 1, 0) AS edu_pgrad_plus_fg,
    if(job_title IN (
        'Animator', 'Associate Professor', 'Chief Technology Officer', 'Department Chair',
        'Forensic psychologist', 'Head of Data Services', 'Investment banker, operational',
        'Lead Data Scientist', 'Multimedia specialist', 'Osteopath', 'Personnel officer',
        'President', 'Prime Minister', 'Scientist, research (medical)', 'Sub'
    ), 1, 0) AS job_title_imp
FROM campaign JOIN prepare_campaign USING (campaign_id)
