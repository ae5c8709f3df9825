WITH counts AS (
    SELECT
        feature, kind, is_missing, level_text, round(number, 6) AS rounded,
        count(*) FILTER (side = 'training') AS train, count(*) FILTER (side = 'scoring') AS score
    FROM model_features LEFT JOIN feature_cells USING (feature, kind)
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        train / nullif(sum(train) OVER whole, 0) - score / nullif(sum(score) OVER whole, 0)
            AS share_gap,
        sum(train) OVER (known ORDER BY rounded) / nullif(sum(train) OVER known, 0)
            - sum(score) OVER (known ORDER BY rounded) / nullif(sum(score) OVER known, 0)
            AS cdf_gap,
        rounded BETWEEN min(rounded) FILTER (train > 0) OVER whole
            AND max(rounded) FILTER (train > 0) OVER whole AS in_range
    FROM counts
    WINDOW whole AS (PARTITION BY feature), known AS (PARTITION BY feature, is_missing)
)
SELECT
    feature,
    sum(if(is_missing, train, 0)) / nullif(sum(train), 0) AS train_null_share,
    sum(if(is_missing, score, 0)) / nullif(sum(score), 0) AS score_null_share,
    if(kind = 'numeric', max(abs(cdf_gap)) FILTER (NOT is_missing), sum(abs(share_gap)) / 2)
        AS distance,
    sum(
        if(if(kind = 'numeric', NOT is_missing AND in_range IS NOT true, train = 0), score, 0)
    )::BIGINT AS unseen_rows
FROM gaps
GROUP BY feature, kind
