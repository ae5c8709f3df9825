-- The sparse matrix of every linked row under every saved encoder.
SELECT
    model_name, side, if(side = 'training', campaign_id, mortgage_id) AS row_id, slot,
    if(s.kind = 'numeric', s.feature, s.feature || '_' || coalesce(s.level_text, 'nan'))
        AS column_name,
    if(s.kind = 'numeric', number, 1) AS slot_value
FROM feature_cells AS c
JOIN saved_columns AS s ON c.feature = s.feature AND c.level_text IS NOT DISTINCT FROM s.level_text
