SELECT
    coalesce(f.feature, s.feature) AS feature, coalesce(f.kind, s.kind) AS kind,
    coalesce(f.level_text, s.level_text) AS level_text, f.slot AS fresh_slot, s.slot AS saved_slot,
    CASE
        WHEN f.slot = s.slot THEN 'same'
        WHEN f.slot <> s.slot THEN 'moved'
        WHEN s.slot IS NULL THEN 'fresh_only'
        ELSE 'saved_only'
    END AS status
FROM fit_encoder AS f
FULL JOIN (SELECT * FROM saved_columns WHERE model_name = 'current') AS s
    ON f.feature = s.feature AND f.kind = s.kind AND f.level_text IS NOT DISTINCT FROM s.level_text
