SELECT * FROM (
    SELECT mortgage_id, feature, CASE
        WHEN number > upper_fence THEN upper_fence
        WHEN number < lower_fence THEN lower_fence
        ELSE number
    END AS capped
    FROM feature_cells JOIN outlier_fences USING (feature)
    WHERE side = 'scoring'
) PIVOT (max(capped) FOR feature IN (
    age_c, hours_per_week, demographic_characteristic, capital_gain, capital_loss,
    occupation_level_c, education_num_c, familiarity_fb_c, view_fb_c, time_curr_emp,
    salary_calculated
))
