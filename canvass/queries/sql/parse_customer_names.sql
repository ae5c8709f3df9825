WITH words AS (
    SELECT
        mortgage_id, word_no, regexp_extract(token, '[^,\t-\r\x{85}\p{Z}]+') AS word,
        token LIKE '%,%' AS has_comma,
        lower(replace(word, '.', '')) AS bare,
        bare IN ('mr', 'mrs', 'ms', 'miss', 'mx', 'dr', 'prof', 'rev', 'sir') AS is_title,
        bare IN ('jr', 'sr', 'ii', 'iii', 'iv', 'phd', 'md') AS is_suffix,
        bare IN ('van', 'von', 'de', 'der', 'la', 'le', 'du') AS is_particle
    FROM mortgage, unnest(
        regexp_extract_all(full_name, '[^,\t-\r\x{85}\p{Z}]+[,\t-\r\x{85}\p{Z}]*')
    ) WITH ORDINALITY AS tokens (token, word_no)
), ends AS (
    SELECT
        *,
        min(word_no) FILTER (NOT is_title) OVER person AS first_no,
        max(word_no) FILTER (NOT is_suffix) OVER person AS last_no
    FROM words WINDOW person AS (PARTITION BY mortgage_id)
), marks AS (
    SELECT
        *,
        min(word_no) FILTER (has_comma AND word_no BETWEEN first_no AND last_no - 1)
            OVER person AS comma_no,
        min(word_no) FILTER (is_particle AND word_no BETWEEN first_no + 1 AND last_no)
            OVER person AS particle_no
    FROM ends WINDOW person AS (PARTITION BY mortgage_id)
), parts AS (
    SELECT
        *,
        min(word_no) FILTER (NOT is_title AND word_no > comma_no) OVER person AS given_no,
        CASE
            WHEN first_no IS NULL OR word_no < first_no THEN 'title'
            WHEN last_no IS NULL OR word_no > last_no THEN 'suffix'
            WHEN word_no <= comma_no THEN 'last'
            WHEN word_no = given_no THEN 'first'
            WHEN word_no > given_no THEN 'middle'
            WHEN comma_no IS NOT NULL THEN 'title'
            WHEN word_no = first_no THEN 'first'
            WHEN word_no >= coalesce(particle_no, last_no) THEN 'last'
            ELSE 'middle'
        END AS part
    FROM marks WINDOW person AS (PARTITION BY mortgage_id)
)
SELECT
    mortgage_id,
    coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (part = 'title'), blank) AS name_title,
    coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (part = 'first'), blank) AS first_name,
    coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (part = 'middle'), blank) AS middle_name,
    coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (part = 'last'), blank) AS last_name
FROM (SELECT mortgage_id, CASE WHEN full_name IS NOT NULL THEN '' END AS blank FROM mortgage)
LEFT JOIN parts USING (mortgage_id)
GROUP BY mortgage_id, blank
