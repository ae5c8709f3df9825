-- One row per linked row and feature: a number, or the text of a level.
SELECT
    side, campaign_id::BIGINT AS campaign_id, mortgage_id::BIGINT AS mortgage_id,
    target::INT AS target, feature, kind, position,
    CASE WHEN kind = 'numeric' THEN text::DOUBLE END AS number,
    CASE WHEN kind = 'indicator' THEN text END AS level_text,
    CASE WHEN feature = 'interested_insurance_c' THEN text::INT END AS level_size,
    text IS NULL AS is_missing
FROM (SELECT COLUMNS(*)::VARCHAR FROM linked_features)
UNPIVOT INCLUDE NULLS (text FOR feature IN (* EXCLUDE (side, campaign_id, mortgage_id, target)))
JOIN model_features USING (feature)
