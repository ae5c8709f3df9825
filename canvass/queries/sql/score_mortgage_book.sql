SELECT
    mortgage_id, campaign_id, probability AS probability_response, predicted AS predicted_response
FROM link_for_scoring JOIN saved_model_scores ON row_id = mortgage_id
WHERE model_name = 'current' AND side = 'scoring' AND is_whole
