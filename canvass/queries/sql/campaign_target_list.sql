SELECT mortgage_id, campaign_id, full_name, birth_date, town, company_email, probability_response
FROM score_mortgage_book
JOIN mortgage USING (mortgage_id)
JOIN parse_birth_dates USING (mortgage_id)
LEFT JOIN campaign USING (campaign_id)
WHERE predicted_response = 1
