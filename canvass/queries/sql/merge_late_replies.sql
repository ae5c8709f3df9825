SELECT
    campaign_id, coalesce(r.created_account, c.created_account) AS created_account, reply_id,
    CASE
        WHEN reply_id IS NOT NULL AND c.created_account IS NULL THEN 'filled'
        WHEN r.created_account <> c.created_account THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind
FROM campaign AS c
LEFT JOIN (SELECT * FROM campaign_replies WHERE created_account IN ('Yes', 'No')) AS r
    USING (first_name, last_name, company_email)
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY replied_at DESC NULLS LAST, reply_id DESC
) = 1
