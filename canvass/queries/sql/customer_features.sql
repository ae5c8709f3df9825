SELECT
    mortgage_id,
    list_sum([years_with_employer, round_even(months_with_employer / 12 * 10, 0) / 10])
        AS time_curr_emp,
    CASE
        WHEN time_curr_emp < 0 THEN NULL
        WHEN time_curr_emp <= 2 THEN 'Lt2'
        WHEN time_curr_emp <= 5 THEN '2_5'
        WHEN time_curr_emp <= 10 THEN '5_7'
        WHEN time_curr_emp <= 65 THEN '7_10'
        WHEN time_curr_emp <= 75 THEN 'MT10'
    END AS tenure_range1,
    if(native_country = 'United Kingdom', 1, 0) AS native_uk,
    if(capital_gain > 0 AND NOT isnan(capital_gain), 1, 0) AS capital_gain_flg,
    if(capital_loss > 0 AND NOT isnan(capital_loss), 1, 0) AS capital_loss_flg
FROM mortgage
