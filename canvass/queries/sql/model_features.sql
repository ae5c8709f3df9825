-- The features in the order of the matrix.
SELECT feature, position, CASE WHEN position <= 11 THEN 'numeric' ELSE 'indicator' END AS kind
FROM unnest([
    'age_c', 'hours_per_week', 'demographic_characteristic', 'capital_gain', 'capital_loss',
    'occupation_level_c', 'education_num_c', 'familiarity_fb_c', 'view_fb_c', 'time_curr_emp',
    'salary_calculated', 'sex', 'religion', 'race', 'native_country', 'workclass',
    'marital_status_c', 'relationship', 'married_flg1', 'interested_insurance_c', 'area_c',
    'area_group_c', 'post_town', 'postcode_area', 'native_uk', 'edu_group_c', 'education_c',
    'edu_grad_plus_fg', 'edu_pgrad_plus_fg', 'job_title_imp', 'tenure_range1',
    'capital_gain_flg', 'capital_loss_flg', 'currency_pound_fg', 'salary_frequency'
]) WITH ORDINALITY AS listed (feature, position)
