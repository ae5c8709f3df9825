SELECT mortgage_id, * EXCLUDE (side, mortgage_id, target)
FROM linked_features
WHERE side = 'scoring'
