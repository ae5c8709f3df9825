SELECT DISTINCT mortgage_id, 'repeated_key' AS reason, key_winner AS displaced_by
FROM scoring_link_steps
WHERE key_winner <> mortgage_id
UNION ALL
SELECT mortgage_id, 'lost_contact', claim_winner
FROM scoring_link_steps
WHERE key_rank = 1 AND NOT survives
