WITH ranked AS (
    SELECT
        model_name, trees, target, predicted, probability,
        rank() OVER (PARTITION BY model_name, trees ORDER BY log_odds)
            + (count(*) OVER (PARTITION BY model_name, trees, log_odds) - 1) / 2 AS mid_rank
    FROM training_features JOIN saved_model_scores ON row_id = campaign_id AND side = 'training'
)
SELECT
    model_name, trees, count(*) AS row_count, sum(predicted)::BIGINT AS targeted,
    avg((predicted = target)::INT) AS accuracy,
    avg(-ln(if(target = 1, probability, 1 - probability))) AS log_loss,
    (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0)
        AS auc_score
FROM ranked
GROUP BY model_name, trees
