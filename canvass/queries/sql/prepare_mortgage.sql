SELECT parsed.*, birth_date, age, post_town, postcode_area
FROM mortgage
JOIN parse_customer_names AS parsed USING (mortgage_id)
JOIN parse_birth_dates USING (mortgage_id)
LEFT JOIN post_towns ON town = post_town
