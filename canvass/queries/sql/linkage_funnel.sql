WITH stages (direction, stage, stage_no) AS (
    VALUES
        ('training', 'candidates', 0), ('training', 'best_per_key', 1),
        ('training', 'claimed_once', 2), ('training', 'answered', 3),
        ('scoring', 'candidates', 0), ('scoring', 'best_per_key', 1), ('scoring', 'claimed_once', 2)
), progress AS (
    SELECT
        'training' AS side, mortgage_id AS partner_id, age_diff, title_match_flag,
        (key_rank = 1)::INT + survives::INT + (survives AND created_account IS NOT NULL)::INT
            AS reached
    FROM training_link_steps
    UNION ALL
    SELECT 'scoring', campaign_id, age_diff, title_match_flag, (key_rank = 1)::INT + survives::INT
    FROM scoring_link_steps
)
SELECT
    direction, stage, count(side) AS row_count, count(partner_id) AS linked_rows,
    count(*) FILTER (age_diff = 0 AND title_match_flag = 1) AS perfect_rows
FROM stages LEFT JOIN progress ON direction = side AND stage_no <= reached
GROUP BY ALL
UNION ALL
SELECT 'training', 'input', count(*), 0, 0 FROM campaign
UNION ALL
SELECT 'scoring', 'input', count(*), 0, 0 FROM mortgage
