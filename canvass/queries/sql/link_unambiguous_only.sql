SELECT campaign_id, mortgage_id, age_diff, title_match_flag, target
FROM training_link_steps
WHERE key_rank = 1 AND mortgage_id IS NOT NULL AND claim_count = 1 AND created_account IS NOT NULL
