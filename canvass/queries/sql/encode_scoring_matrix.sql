SELECT row_id AS mortgage_id, slot, column_name, slot_value
FROM saved_matrices
WHERE model_name = 'current' AND side = 'scoring'
