WITH titles AS (
    SELECT
        job_title, count(*) AS contacts, count(*) FILTER (created_account = 'Yes') AS responders,
        responders / contacts AS response_rate, max(job_title_imp) = 1 AS flagged_now
    FROM campaign JOIN contact_features USING (campaign_id)
    WHERE created_account IN ('Yes', 'No') AND job_title IS NOT NULL
    GROUP BY job_title
    HAVING count(*) >= 20
)
SELECT row_number() OVER (ORDER BY response_rate DESC, contacts DESC, job_title)::INT AS place, *
FROM titles
QUALIFY place <= 15
