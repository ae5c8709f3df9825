SELECT
    replied_at::DATE AS reply_day, count(*) AS replies,
    count(*) FILTER (created_account = 'Yes') AS yes_replies,
    count(*) FILTER (created_account = 'No') AS no_replies,
    yes_replies / nullif(yes_replies + no_replies, 0) AS response_rate
FROM (SELECT DISTINCT * FROM campaign_replies)
GROUP BY reply_day
