WITH medians AS (
    SELECT feature, median(number) AS fill FROM feature_cells WHERE side = 'training' GROUP BY ALL
)
SELECT * EXCLUDE (filled_count), filled_count FROM (
    SELECT
        mortgage_id, feature, coalesce(number, fill) AS filled,
        count(fill) FILTER (is_missing) OVER (PARTITION BY mortgage_id)::INT AS filled_count
    FROM feature_cells LEFT JOIN medians USING (feature)
    WHERE side = 'scoring'
) PIVOT (max(filled) FOR feature IN (
    age_c, hours_per_week, demographic_characteristic, capital_gain, capital_loss,
    occupation_level_c, education_num_c, familiarity_fb_c, view_fb_c, time_curr_emp,
    salary_calculated
))
