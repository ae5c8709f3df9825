WITH training AS (
    SELECT campaign_id, mortgage_id, true AS trained
    FROM training_link_steps WHERE survives AND mortgage_id IS NOT NULL
), scoring AS (
    SELECT campaign_id, mortgage_id, true AS scored
    FROM link_for_scoring WHERE campaign_id IS NOT NULL
), areas AS (
    SELECT mortgage_id, count(DISTINCT postcode_area)::INT AS town_areas
    FROM prepare_mortgage GROUP BY ALL
)
SELECT
    campaign_id, mortgage_id,
    if(trained, if(scored, 'both', 'training_only'), 'scoring_only') AS found_in,
    town_areas
FROM training FULL JOIN scoring USING (campaign_id, mortgage_id) JOIN areas USING (mortgage_id)
