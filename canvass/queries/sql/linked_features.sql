-- The features of the rows of both links.
WITH links AS (
    SELECT
        'training' AS side, campaign_id, mortgage_id, target, age AS age_c, town AS post_town,
        CASE WHEN mortgage_id IS NOT NULL THEN area_c END AS postcode_area
    FROM link_for_training JOIN campaign USING (campaign_id) LEFT JOIN mortgage USING (mortgage_id)
    WHERE target >= 0
    UNION ALL
    SELECT 'scoring', campaign_id, mortgage_id, NULL, age, post_town, postcode_area
    FROM link_for_scoring
    JOIN (SELECT DISTINCT mortgage_id, age, post_town FROM prepare_mortgage) USING (mortgage_id)
)
SELECT
    side, campaign_id, mortgage_id, links.target,
    sex, religion, race, native_country, workclass,
    marital_status AS marital_status_c,
    relationship,
    coalesce(married_flg1, 1) AS married_flg1,
    interested_insurance AS interested_insurance_c,
    area_c,
    coalesce(area_group_c, 'Others') AS area_group_c,
    post_town, postcode_area,
    coalesce(native_uk, 0) AS native_uk,
    edu_group_c,
    education AS education_c,
    coalesce(edu_grad_plus_fg, 0) AS edu_grad_plus_fg,
    coalesce(edu_pgrad_plus_fg, 0) AS edu_pgrad_plus_fg,
    coalesce(job_title_imp, 0) AS job_title_imp,
    tenure_range1,
    coalesce(capital_gain_flg, 0) AS capital_gain_flg,
    coalesce(capital_loss_flg, 0) AS capital_loss_flg,
    coalesce(currency_pound_fg, 0) AS currency_pound_fg,
    coalesce(salary_frequency, 'Annual') AS salary_frequency,
    age_c::DOUBLE AS age_c,
    hours_per_week::DOUBLE AS hours_per_week,
    demographic_characteristic::DOUBLE AS demographic_characteristic,
    if(isnan(capital_gain), NULL, capital_gain) AS capital_gain,
    if(isnan(capital_loss), NULL, capital_loss) AS capital_loss,
    occupation_level::DOUBLE AS occupation_level_c,
    education_num::DOUBLE AS education_num_c,
    familiarity_fb::DOUBLE AS familiarity_fb_c,
    view_fb::DOUBLE AS view_fb_c,
    time_curr_emp,
    coalesce(salary_calculated, 0) AS salary_calculated
FROM links
LEFT JOIN campaign USING (campaign_id)
LEFT JOIN prepare_campaign USING (campaign_id)
LEFT JOIN contact_features USING (campaign_id)
LEFT JOIN mortgage USING (mortgage_id)
LEFT JOIN customer_features USING (mortgage_id)
LEFT JOIN parse_salaries USING (mortgage_id)
