WITH matrix_columns AS (
    SELECT * FROM model_features WHERE kind = 'numeric'
    UNION BY NAME
    SELECT feature, position, kind, level_size, level_text
    FROM feature_cells WHERE side = 'training'
)
SELECT
    (row_number() OVER (ORDER BY position, level_size, level_text) - 1)::INT AS slot,
    feature, kind, level_text,
    if(kind = 'numeric', feature, feature || '_' || coalesce(level_text, 'nan')) AS column_name
FROM matrix_columns
