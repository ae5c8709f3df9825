WITH parts AS (
    SELECT
        mortgage_id,
        regexp_extract_all(regexp_replace(salary_band, '[^0-9.-]', '', 'g'), '[^-]+') AS pieces,
        [try_cast(piece AS DOUBLE) FOR piece IN pieces] AS figures,
        regexp_replace(coalesce(salary_band, ''), '[0-9.,-]', '', 'g') AS wording,
        -- The words that are no part of the currency.
        regexp_replace(
            wording, 'annual|pw|yearly|year|week|monthly|month|per week|per month|SOS|range|\t|" "',
            '', 'g'
        ) AS remainder
    FROM mortgage
)
SELECT
    mortgage_id,
    CASE WHEN list_count(figures) = len(pieces) THEN list_avg(figures) END AS amount,
    CASE
        WHEN wording LIKE '%year%' THEN 'Annual'
        WHEN wording LIKE '%month%' THEN 'Monthly'
        WHEN wording LIKE '%week%' OR wording LIKE '%pw%' THEN 'Weekly'
        ELSE 'Annual'
    END AS salary_frequency,
    coalesce(amount, 0)
        * CASE salary_frequency WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52.14 ELSE 1 END
        AS salary_calculated,
    regexp_replace(remainder, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS currency,
    (currency = '£')::INT AS currency_pound_fg
FROM parts
