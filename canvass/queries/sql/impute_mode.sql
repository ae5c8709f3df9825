WITH modes AS (
    SELECT feature, level_text AS fill
    FROM feature_cells
    WHERE side = 'training' AND level_text IS NOT NULL
    GROUP BY feature, level_size, level_text
    QUALIFY row_number() OVER (
        PARTITION BY feature ORDER BY count(*) DESC, level_size, level_text
    ) = 1
)
SELECT * EXCLUDE (filled_count) REPLACE (
    married_flg1::INT AS married_flg1,
    interested_insurance_c::INT AS interested_insurance_c,
    native_uk::INT AS native_uk,
    edu_grad_plus_fg::INT AS edu_grad_plus_fg,
    edu_pgrad_plus_fg::INT AS edu_pgrad_plus_fg,
    job_title_imp::INT AS job_title_imp,
    capital_gain_flg::INT AS capital_gain_flg,
    capital_loss_flg::INT AS capital_loss_flg,
    currency_pound_fg::INT AS currency_pound_fg
), filled_count FROM (
    SELECT
        mortgage_id, feature, coalesce(level_text, fill) AS filled,
        count(fill) FILTER (is_missing) OVER (PARTITION BY mortgage_id)::INT AS filled_count
    FROM feature_cells LEFT JOIN modes USING (feature)
    WHERE side = 'scoring'
) PIVOT (max(filled) FOR feature IN (
    sex, religion, race, native_country, workclass, marital_status_c, relationship,
    married_flg1, interested_insurance_c, area_c, area_group_c, post_town, postcode_area,
    native_uk, edu_group_c, education_c, edu_grad_plus_fg, edu_pgrad_plus_fg, job_title_imp,
    tenure_range1, capital_gain_flg, capital_loss_flg, currency_pound_fg, salary_frequency
))
