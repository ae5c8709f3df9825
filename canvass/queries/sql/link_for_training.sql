SELECT campaign_id, mortgage_id, area_c, age_diff, title_match_flag, target
FROM training_link_steps
WHERE survives AND created_account IS NOT NULL
