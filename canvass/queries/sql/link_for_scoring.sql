SELECT mortgage_id, campaign_id, postcode_area, age_diff, title_match_flag
FROM scoring_link_steps
WHERE survives
