SELECT
    row_number() OVER (ORDER BY count(*) DESC, first_name, last_name, area)::INT AS place,
    first_name, last_name, area,
    count(DISTINCT campaign_id) AS contacts, count(DISTINCT mortgage_id) AS customers,
    count(*) AS pairs, count(*) / sum(count(*)) OVER () AS pair_share
FROM candidate_pairs JOIN campaign USING (campaign_id)
GROUP BY first_name, last_name, area
QUALIFY place <= 100
