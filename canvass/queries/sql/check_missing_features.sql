SELECT
    coalesce(feature, 'total') AS feature, count(side) AS cells,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (is_missing AND campaign_id IS NULL) AS missing_unlinked,
    missing = 0 AS passed
FROM model_features LEFT JOIN (SELECT * FROM feature_cells WHERE side = 'scoring') USING (feature)
GROUP BY ROLLUP (model_features.feature)
