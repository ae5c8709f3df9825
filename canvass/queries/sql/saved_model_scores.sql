-- The score of every linked row under every saved model, after each fifty trees and after all.
WITH RECURSIVE walk AS (
    SELECT
        model_name, side, if(side = 'training', campaign_id, mortgage_id) AS row_id,
        tree_no, node_no
    FROM linked_features, saved_trees
    WHERE node_no = 0
    UNION ALL
    SELECT model_name, side, row_id, tree_no, if(
        coalesce(
            if(kind = 'numeric', slot_value, coalesce(slot_value, 0)) < threshold, missing_left
        ),
        left_no,
        right_no
    )
    FROM walk
    JOIN saved_trees USING (model_name, tree_no, node_no)
    JOIN saved_columns USING (model_name, slot)
    LEFT JOIN saved_matrices USING (model_name, side, row_id, slot)
), stages AS (
    SELECT
        model_name, tree_no + 1 AS trees,
        tree_no = max(tree_no) OVER (PARTITION BY model_name) AS is_whole
    FROM saved_trees
    WHERE node_no = 0
    QUALIFY is_whole OR trees % 50 = 0
)
SELECT
    model_name, side, row_id, trees, is_whole,
    ln(base_score / (1 - base_score)) + sum(leaf_value ORDER BY tree_no) AS log_odds,
    1 / (1 + exp(-log_odds)) AS probability,
    (probability > 0.5)::INT AS predicted
FROM walk
JOIN saved_trees USING (model_name, tree_no, node_no)
JOIN saved_models USING (model_name)
JOIN stages USING (model_name)
WHERE slot = -1 AND tree_no < trees
GROUP BY model_name, side, row_id, trees, is_whole, base_score
