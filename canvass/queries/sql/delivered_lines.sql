-- Each delivered line with its status and its readable cells by column name.
WITH split AS (
    SELECT
        line_id, file_id, feed, stage, raw_line, names, standard,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields,
        coalesce(len(fields) = len(names), false) AS well_shaped
    FROM csv_lines JOIN delivered_headers USING (file_id)
), named AS (
    SELECT *, unnest(standard) AS name FROM split
), judged AS (
    SELECT
        *,
        CASE WHEN well_shaped THEN fields[list_position(names, name)] END AS raw,
        -- The spellings of a missing value.
        CASE WHEN (raw <> '?' OR feed = 'campaign') AND raw NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN raw END AS cell,
        CASE
            WHEN cell IS NULL THEN true
            WHEN name IN (
                'years_with_employer', 'months_with_employer', 'hours_per_week',
                'demographic_characteristic', 'age', 'interested_insurance', 'occupation_level',
                'education_num', 'familiarity_fb', 'view_fb'
            ) THEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS INT) IS NOT NULL
            WHEN name IN ('capital_gain', 'capital_loss') THEN
                regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
            ELSE true
        END AS readable
    FROM named
)
SELECT
    line_id, file_id, feed, stage,
    CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN NOT bool_and(readable) THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    map_from_entries(list((name, CASE WHEN readable THEN cell END))) AS cells
FROM judged
GROUP BY line_id, file_id, feed, stage, raw_line, well_shaped
